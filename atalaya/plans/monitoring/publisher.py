"""Publish sensor readings to a topic as JSON messages keyed by event type."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.functions.temporal import from_epoch_micros
from atalaya.operators.messages import encode_messages
from atalaya.plans.monitoring.events import TIME_COLUMN
from atalaya.schemas import SENSOR_PAYLOAD_SCHEMA
from atalaya.sources.topics import Topic
from atalaya.streaming.feeds import ROW_TRIGGER_INTERVAL, Feed

log = logging.getLogger(__name__)

# Maps reading columns to payload fields where the names differ.
_PAYLOAD_FIELD_NAMES = {"event_epoch": "timestamp", "event_datetime": "datetime"}


def to_messages(readings: DataFrame, replay: bool = False) -> DataFrame:
    """Serialize each reading as a message.

    With ``replay``, the record timestamp is set to the event time, so messages fall into their
    original windows. Readings without an event time cannot be replayed and are dropped. Only a
    ``FolderTopic`` accepts replayed messages.
    """
    if replay:
        record_time = from_epoch_micros(F.try_multiply("event_epoch", F.lit(1_000_000)))
        readings = readings.withColumn(TIME_COLUMN, record_time).filter(
            F.isnotnull(TIME_COLUMN)
        )
    payloads = readings.withColumnsRenamed(_PAYLOAD_FIELD_NAMES)
    return encode_messages(
        payloads,
        "tipo_evento",
        SENSOR_PAYLOAD_SCHEMA.names,
        [TIME_COLUMN] if replay else [],
    )


def publish_readings(readings: DataFrame, topic: Topic, replay: bool = False) -> int:
    """Publish the readings to the topic, and return the message count once all are delivered."""
    sent_count = topic.publish(to_messages(readings, replay))
    log.info("messages sent: %d", sent_count)
    return sent_count


def publishing_feed(readings: DataFrame, topic: Topic, replay: bool = False) -> Feed:
    """Publish a stream of readings with at-least-once delivery: the last batch is resent after a crash."""
    writer = readings.writeStream.foreachBatch(
        lambda batch_df, _: publish_readings(batch_df, topic, replay)
    )
    return Feed(readings.sparkSession, "publisher", writer, ROW_TRIGGER_INTERVAL)
