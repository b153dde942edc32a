"""The streaming job: statistics per minute by event type and department, and a feed of alerts."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.functions.temporal import time_bucket_start
from atalaya.operators.frequency import count_by
from atalaya.plans.monitoring.events import EVENT_COLUMNS, TIME_COLUMN, decode_alerts
from atalaya.plans.monitoring.statistics import (
    ALLOWED_LATENESS,
    MEAN_COLUMNS,
    minute_stats,
)
from atalaya.sources.topics import Topic
from atalaya.streaming.feeds import (
    Feed,
    append_feed,
    console_feed,
    run_feeds,
    snapshot_feed,
    started,
    upsert_feed,
)

# Feed names, also used for their output tables and checkpoint directories.
EVENT_TYPE_FEED = "eventos_por_tipo"
DEPARTMENT_FEED = "stats_departamento"
ALERTS_FEED = "alertas_riesgo"


def alerts_feed(messages: DataFrame, output: str | None) -> Feed:
    """Write each high or critical risk event once, in full, to ``output`` or else the console."""
    alerts = decode_alerts(messages).select(*EVENT_COLUMNS)
    return (
        append_feed(ALERTS_FEED, alerts, output)
        if output
        else console_feed(ALERTS_FEED, alerts, "append")
    )


def build_monitor_feeds(
    messages: DataFrame, output: str | None, bounded: bool = False
) -> list[Feed]:
    """Build the monitor's three feeds, writing under ``output`` or to the console if it is unset.

    By default both aggregates count every message and are written in full at each trigger, so they
    grow by one row per minute and label. With ``bounded``, only updated windows are written, and a
    window's state is evicted once the allowed lateness has passed.
    """

    def build_aggregate_feed(name: str, key: str, mean_columns: list[str]) -> Feed:
        stats = minute_stats(
            messages, key, mean_columns, lateness=ALLOWED_LATENESS if bounded else None
        )
        if not output:
            return console_feed(name, stats, "update" if bounded else "complete")
        if bounded:
            return upsert_feed(name, stats, output, ["window_start", key])
        return snapshot_feed(name, stats, output)

    return [
        build_aggregate_feed(EVENT_TYPE_FEED, "tipo_evento", list(MEAN_COLUMNS)),
        build_aggregate_feed(DEPARTMENT_FEED, "departamento", ["temp_promedio"]),
        alerts_feed(messages, output),
    ]


def run_monitor(
    spark: SparkSession,
    topic: Topic,
    progress: str,
    output: str | None = None,
    live: bool = False,
    bounded: bool = False,
) -> dict[str, Feed]:
    """Run the three feeds concurrently on a topic, and return them by name once they stop.

    They stop after processing all available data or, if ``live``, when one terminates or fails or
    on an interrupt. A later run resumes from the checkpoints in the same ``progress`` directory.
    """
    feeds = build_monitor_feeds(topic.subscribe(spark, progress), output, bounded)
    run_feeds(feeds, progress, live)
    return {feed.name: feed for feed in feeds}


@contextmanager
def live_monitor(
    spark: SparkSession,
    topic: Topic,
    progress: str,
    output: str,
    interval: str | None = None,
) -> Iterator[dict[str, Feed]]:
    """Run the three feeds on a topic for the duration of a ``with`` block, and yield them by name.

    On normal exit they process all published messages before stopping. ``interval`` overrides each
    feed's trigger interval.
    """
    feeds = build_monitor_feeds(topic.subscribe(spark, progress), output)
    feeds = [replace(feed, interval=interval or feed.interval) for feed in feeds]
    with started(feeds, progress, live=True) as queries:
        yield {feed.name: feed for feed in feeds}
        # Wait twice: the first wait can end on a trigger that polled the topic before the block ended.
        for query in queries * 2:
            query.processAllAvailable()


def monitor_overview(feeds: dict[str, Feed]) -> DataFrame:
    """Union the feed outputs into one table by feed, minute and label (the risk level for alerts)."""
    window_start = time_bucket_start(TIME_COLUMN, timedelta(minutes=1)).alias(
        "window_start"
    )
    alert_counts = count_by(
        feeds[ALERTS_FEED].read(), [window_start, "nivel_riesgo"], "total_eventos"
    )

    def align_schema(feed_name: str, df: DataFrame, label_column: str) -> DataFrame:
        means = (
            mean if mean in df.columns else F.lit(None).cast("double")
            for mean in MEAN_COLUMNS
        )
        projected = df.select(
            F.lit(feed_name), "window_start", label_column, "total_eventos", *means
        )
        return projected.toDF(
            "feed", "window_start", "label", "total_eventos", *MEAN_COLUMNS
        )

    return (
        align_schema(EVENT_TYPE_FEED, feeds[EVENT_TYPE_FEED].read(), "tipo_evento")
        .union(
            align_schema(DEPARTMENT_FEED, feeds[DEPARTMENT_FEED].read(), "departamento")
        )
        .union(align_schema(ALERTS_FEED, alert_counts, "nivel_riesgo"))
    )
