"""Decoding, alert filtering and validation of sensor messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atalaya.functions.text import has_text
from atalaya.operators.cleaning import first_failed_check
from atalaya.operators.messages import decode_messages, may_contain_any
from atalaya.plans.domain import (
    ALERT_LEVELS,
    NORMAL_RANGES,
    RISK_LEVELS,
    in_normal_range,
    is_alert,
)
from atalaya.schemas import MESSAGE_SCHEMA, SENSOR_PAYLOAD_SCHEMA
from atalaya.streaming.feeds import Feed, append_feed

TIME_COLUMN = "kafka_timestamp"
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
EVENT_COLUMNS = ("event_key", TIME_COLUMN, *SENSOR_PAYLOAD_SCHEMA.names)

_RAW_COLUMNS = ("msg_key", "msg_value")


def decode(
    messages: DataFrame, fields: Sequence[str] = SENSOR_PAYLOAD_SCHEMA.names
) -> DataFrame:
    """Add the given payload fields and ``event_key``, the key as a string. No rows are dropped."""
    schema = StructType(
        [field for field in SENSOR_PAYLOAD_SCHEMA if field.name in fields]
    )
    key = F.make_valid_utf8(F.col("msg_key").cast("string"))
    return decode_messages(messages, schema).withColumn("event_key", key)


def decode_alerts(
    messages: DataFrame, fields: Sequence[str] = SENSOR_PAYLOAD_SCHEMA.names
) -> DataFrame:
    """Decode like ``decode``, but return only alerts and always include the risk level."""
    candidates = messages.filter(may_contain_any(ALERT_LEVELS))
    return decode(candidates, [*fields, "nivel_riesgo"]).filter(is_alert())


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages and add ``verdict``: the name of the first failed check, or ``ok``."""
    has_labels = (
        has_text("departamento") & has_text("tipo_evento") & has_text("nivel_riesgo")
    )
    failure_conditions = {
        "empty": F.zeroifnull(F.length("msg_value")) == 0,
        "unreadable": ~F.col("readable"),
        "incomplete": F.isnull("sensor_id") | ~has_labels,
        "wrong_key": ~F.col("event_key").eqNullSafe(F.col("tipo_evento")),
        "unknown_risk": ~F.col("nivel_riesgo").isin(*RISK_LEVELS),
        "out_of_range": ~F.least(*map(in_normal_range, NORMAL_RANGES)),
    }
    return decode(messages).withColumn(
        "verdict", first_failed_check(failure_conditions, "ok")
    )


def events_feed(messages: DataFrame, output: str) -> Feed:
    """Append every message, decoded into flat typed columns."""
    return append_feed(
        "events", decode(messages).select(*MESSAGE_ID_COLUMNS, *EVENT_COLUMNS), output
    )


def validation_feed(messages: DataFrame, output: str) -> Feed:
    """Append valid messages as decoded events; quarantine the rest with their raw bytes and verdict.

    The table is partitioned by verdict, so one write commits valid and invalid rows together.
    ``get_valid_events`` and ``get_quarantined_messages`` each read only their own partitions.
    """
    raw_if_invalid = {
        name: F.expr(f"IF(verdict = 'ok', NULL, {name})") for name in _RAW_COLUMNS
    }
    validated = validate_messages(messages).withColumns(raw_if_invalid)
    output_df = validated.select(
        *MESSAGE_ID_COLUMNS, *EVENT_COLUMNS, *_RAW_COLUMNS, "verdict"
    )
    return append_feed("validation", output_df, output, partition_by=["verdict"])


def get_valid_events(validated: DataFrame) -> DataFrame:
    """Return the valid events from a batch or streaming read of the ``validation_feed`` table."""
    return validated.filter("verdict = 'ok'").select(
        *MESSAGE_ID_COLUMNS, *EVENT_COLUMNS
    )


def get_quarantined_messages(validated: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with their verdict."""
    return validated.filter("verdict != 'ok'").select(*MESSAGE_SCHEMA.names, "verdict")
