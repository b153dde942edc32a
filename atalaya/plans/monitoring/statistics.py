"""Aggregations over the sensor topic, windowed by record timestamp.

Functions that do not build a feed accept streaming or batch DataFrames. Where a feed takes
``lateness``, the default of None counts every message however late, and so retains state for every
window. A duration such as ``"6 hours"`` sets a watermark that bounds the state and drops later data.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.functions.temporal import interval
from atalaya.operators.sketches import estimate_distinct_count
from atalaya.plans.domain import is_alert
from atalaya.plans.monitoring.events import TIME_COLUMN, decode
from atalaya.streaming.accumulation import WindowAggregation, incremental_aggregate_feed
from atalaya.streaming.feeds import (
    AGGREGATE_TRIGGER_INTERVAL,
    Feed,
    append_feed,
    upsert_feed,
)
from atalaya.streaming.windows import window_stats

WINDOW_DURATION = "1 minute"
ALLOWED_LATENESS = "2 minutes"

# Maps each mean column to the payload field it averages.
MEAN_COLUMNS = {"temp_promedio": "temperatura", "humedad_promedio": "humedad"}


def minute_stats(
    messages: DataFrame,
    key: str,
    mean_columns: Sequence[str] = tuple(MEAN_COLUMNS),
    count_alerts: bool = False,
    lateness: str | None = None,
) -> DataFrame:
    """Compute message counts and means per minute, grouped by the payload field ``key``.

    Malformed messages are counted under a null key.
    """
    fields = [
        key,
        *(MEAN_COLUMNS[name] for name in mean_columns),
        *(["nivel_riesgo"] if count_alerts else []),
    ]
    aggregates = _count_aggregates(count_alerts) | {
        name: F.avg(MEAN_COLUMNS[name]) for name in mean_columns
    }
    return window_stats(
        decode(messages, fields),
        TIME_COLUMN,
        [key],
        aggregates,
        WINDOW_DURATION,
        lateness=lateness,
    )


def by_type_feed(messages: DataFrame, output: str, lateness: str | None = None) -> Feed:
    """Upsert per-minute statistics by event type, writing only updated windows."""
    stats = minute_stats(messages, "tipo_evento", lateness=lateness)
    return _upsert_stats_feed("window_by_type", stats, output)


def by_department_feed(
    messages: DataFrame, output: str, lateness: str | None = None
) -> Feed:
    """Upsert each department's event count and mean temperature per minute."""
    stats = minute_stats(messages, "departamento", ["temp_promedio"], lateness=lateness)
    return _upsert_stats_feed("window_by_department", stats, output)


def by_sensor_feed(messages: DataFrame, output: str) -> Feed:
    """Upsert each sensor's mean temperature and humidity per minute.

    There are nearly as many of these windows as messages, so they are not held as streaming state.
    Instead, the table also stores the sums and counts needed to update a mean when late data arrives.
    """
    window_duration = timedelta(minutes=1)
    aggregates = {"total_eventos": (F.sum, F.lit(1))}
    derived_columns = {"window_end": F.col("window_start") + interval(window_duration)}
    for mean_column, field in MEAN_COLUMNS.items():
        aggregates[f"{field}_sum"] = (F.sum, F.col(field))
        aggregates[f"{field}_count"] = (F.sum, F.isnotnull(field).cast("int"))
        derived_columns[mean_column] = F.try_divide(f"{field}_sum", f"{field}_count")
    events = decode(messages, ["sensor_id", *MEAN_COLUMNS.values()])
    events = events.select(TIME_COLUMN, "sensor_id", *MEAN_COLUMNS.values())
    aggregation = WindowAggregation(
        TIME_COLUMN, window_duration, ["sensor_id"], aggregates, derived_columns
    )
    feed = incremental_aggregate_feed("window_by_sensor", events, output, aggregation)
    output_columns = [
        "window_start",
        "window_end",
        "sensor_id",
        "total_eventos",
        *MEAN_COLUMNS,
    ]
    return replace(
        feed,
        interval=AGGREGATE_TRIGGER_INTERVAL,
        read=lambda: feed.read().select(output_columns),
    )


def alerts_by_type_feed(
    messages: DataFrame, output: str, lateness: str | None = None
) -> Feed:
    """Upsert per-minute statistics and alert counts by event type."""
    stats = minute_stats(messages, "tipo_evento", count_alerts=True, lateness=lateness)
    return _upsert_stats_feed("alerts_by_type", stats, output)


def finalized_feed(
    messages: DataFrame, output: str, lateness: str = ALLOWED_LATENESS
) -> Feed:
    """Append each minute's statistics by event type once, after the watermark passes the window end.

    Closed windows are evicted, so the state stays bounded however long the feed runs.
    """
    stats = minute_stats(messages, "tipo_evento", lateness=lateness)
    return append_feed("window_finalized", stats, output, AGGREGATE_TRIGGER_INTERVAL)


def alert_rate_feed(
    messages: DataFrame, output: str, lateness: str | None = None
) -> Feed:
    """Upsert each department's alert rate over a five-minute window that slides every minute."""
    events = decode(messages, ["departamento", "nivel_riesgo"])
    counts = window_stats(
        events,
        TIME_COLUMN,
        ["departamento"],
        _count_aggregates(alerts=True),
        "5 minutes",
        WINDOW_DURATION,
        lateness,
    )
    rates = counts.withColumn("alert_rate", F.expr("alertas / total_eventos"))
    return _upsert_stats_feed("alert_rate", rates, output)


def active_sensors_feed(
    messages: DataFrame, output: str, lateness: str | None = None
) -> Feed:
    """Estimate distinct sensors per minute and event type, to tell many sensors from one noisy sensor."""
    events = decode(messages, ["tipo_evento", "sensor_id"])
    aggregates = _count_aggregates(alerts=False) | {
        "sensors": estimate_distinct_count("sensor_id")
    }
    stats = window_stats(
        events,
        TIME_COLUMN,
        ["tipo_evento"],
        aggregates,
        WINDOW_DURATION,
        lateness=lateness,
    )
    return _upsert_stats_feed("active_sensors", stats, output)


def _count_aggregates(alerts: bool) -> dict[str, Column]:
    return {"total_eventos": F.count("*")} | (
        {"alertas": F.count_if(is_alert())} if alerts else {}
    )


def _upsert_stats_feed(name: str, stats: DataFrame, output: str) -> Feed:
    window_start, _, key, *_ = stats.columns
    return upsert_feed(name, stats, output, [window_start, key])
