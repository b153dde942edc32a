"""Entry points that run the sensor topic jobs on the tables in a data directory.

The ``sensor_messages`` table simulates the topic. Each streaming query processes the whole table,
writes output and checkpoints to a new directory under ``spark.checkpoint.dir``, and returns the
stored result.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from atalaya.plans.incidents.preparation import kept
from atalaya.plans.monitoring import (
    alerts,
    audit,
    backfill,
    events,
    fleet,
    monitor,
    publisher,
    statistics,
)
from atalaya.plans.monitoring.events import MESSAGE_ID_COLUMNS, TIME_COLUMN
from atalaya.sources.scratch import scratch_folder
from atalaya.sources.tables import read_table, table_path
from atalaya.sources.topics import FolderTopic
from atalaya.streaming.feeds import Feed, run_feeds


def _open_sensor_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "sensor_messages"))


def _run_feed_and_read(
    spark: SparkSession, topic: FolderTopic, build: Callable[[DataFrame, str], Feed]
) -> DataFrame:
    output = scratch_folder(spark, "stream")
    checkpoint_dir = f"{output}/progress"
    feed = build(topic.subscribe(spark, checkpoint_dir), output)
    run_feeds([feed], checkpoint_dir)
    return feed.read()


# Publisher and monitor


def sensor_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored readings as keyed JSON messages, and return the topic's keys and values."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    publisher.publish_readings(read_table(spark, data_dir, "sensor_readings"), topic)
    return topic.read(spark).selectExpr("string(msg_key)", "string(msg_value)")


def sensor_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor's three feeds concurrently, and return a per-minute summary of their output."""
    output = scratch_folder(spark, "monitor")
    feeds = monitor.run_monitor(
        spark, _open_sensor_topic(data_dir), f"{output}/progress", output
    )
    return monitor.monitor_overview(feeds)


def sensor_live_topic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the live monitor at a topic's latest offsets, and republish all recorded messages to it.

    The original offsets are preserved, so the monitor encounters every offset gap.
    """
    output = scratch_folder(spark, "live")
    topic = FolderTopic(f"{output}/topic", starting_offsets="latest")
    topic.create(spark)
    with monitor.live_monitor(
        spark, topic, f"{output}/progress", output, "0.2 seconds"
    ) as feeds:
        topic.publish(_open_sensor_topic(data_dir).read(spark))
    return monitor.monitor_overview(feeds)


def sensor_publish_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored readings through a topic, and compute per-minute statistics and alert counts."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    publisher.publish_readings(
        read_table(spark, data_dir, "sensor_readings"), topic, replay=True
    )
    return _run_feed_and_read(spark, topic, statistics.alerts_by_type_feed).drop(
        "window_end"
    )


def sensor_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream department statistics starting at 2024-12-21 00:00:30, then backfill earlier messages."""
    topic = _open_sensor_topic(data_dir)
    output = scratch_folder(spark, "backfill")
    checkpoint_dir = f"{output}/progress"
    start = datetime(2024, 12, 21, 0, 0, 30)
    table = backfill.DepartmentStatisticsTable(spark, f"{output}/statistics", start)
    run_feeds([table.live_feed(topic.subscribe(spark, checkpoint_dir))], checkpoint_dir)
    table.backfill(topic.read(spark))
    return table.read()


# Events


def stream_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into a stored table of flat typed events."""
    return _run_feed_and_read(spark, _open_sensor_topic(data_dir), events.events_feed)


def stream_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages, quarantine the invalid ones, and return each message's verdict."""
    validated = _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), events.validation_feed
    )
    return validated.select(*MESSAGE_ID_COLUMNS, "verdict")


# Windows


def stream_window_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's event count and mean temperature per minute."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), statistics.by_department_feed
    )


def stream_window_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean temperature and humidity per minute."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), statistics.by_sensor_feed
    )


def stream_window_finalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute's statistics by event type once, using a two-minute watermark."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), statistics.finalized_feed
    )


def stream_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-minute statistics by event type into a stored table."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), statistics.by_type_feed
    )


def stream_sliding_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's alert rate over a five-minute sliding window."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), statistics.alert_rate_feed
    )


def stream_approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active sensors per minute and event type."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), statistics.active_sensors_feed
    ).drop("window_end")


# Alerts


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit every high or critical risk event, in full, as it arrives."""
    return _run_feed_and_read(spark, _open_sensor_topic(data_dir), monitor.alerts_feed)


def stream_deduplicated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts, dropping the duplicates that producers resend."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), alerts.distinct_alerts_feed
    )


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's alerts into episodes, so that responders see one case per burst."""
    return _run_feed_and_read(spark, _open_sensor_topic(data_dir), alerts.episodes_feed)


def stream_alert_corroboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit critical events corroborated within two minutes by another sensor in the same place."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), alerts.corroboration_feed
    ).drop("nivel_riesgo")


def stream_alerts_with_theft_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its municipality's id and theft history to support triage."""
    reports = kept(read_table(spark, data_dir, "theft_reports"))
    history = alerts.summarize_theft_history(
        reports, read_table(spark, data_dir, "municipalities")
    )
    build_feed = partial(alerts.prioritised_alerts_feed, history=history)
    return _run_feed_and_read(spark, _open_sensor_topic(data_dir), build_feed)


def stream_top_alert_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten municipalities by alert count for each hour."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), alerts.top_municipalities_feed
    )


# Per-sensor monitoring


def stream_sensor_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest place, risk level and measurements into a stored table."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), fleet.latest_state_feed
    )


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors that are inactive for more than two hours, and when they resume."""
    return _run_feed_and_read(spark, _open_sensor_topic(data_dir), fleet.silences_feed)


def stream_risk_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors whose risk increases across three consecutive messages within five minutes."""
    return _run_feed_and_read(
        spark, _open_sensor_topic(data_dir), fleet.escalations_feed
    ).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "sensor_id",
        "first_at",
        f"{TIME_COLUMN} AS last_at",
        "from_level",
        "nivel_riesgo AS to_level",
    )


# Audits


def sensor_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing offsets, which the monitor skips without failing."""
    return audit.find_offset_gaps(_open_sensor_topic(data_dir).read(spark))


def sensor_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late messages that a two-minute watermark would drop."""
    return audit.find_late_messages(_open_sensor_topic(data_dir).read(spark))


def sensor_allowance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that would be dropped at each allowed lateness, to help tune the watermark."""
    return audit.losses_by_allowed_lateness(_open_sensor_topic(data_dir).read(spark))


def sensor_clock_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's clock with the record timestamps of its messages."""
    return audit.compute_clock_lag(_open_sensor_topic(data_dir).read(spark))
