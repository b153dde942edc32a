"""Event-time window aggregations for streaming and batch DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.functions.temporal import (
    to_epoch_micros,
    from_instant,
    interval,
    time_bucket_index,
    to_instant,
    from_epoch_micros,
)

# Spark's watermark starts at the Unix epoch and drops older events, so event times are shifted
# forward by almost 2,000 years. The offset is a multiple of all common window durations.
_EVENT_TIME_OFFSET = timedelta(days=720_720)


def with_event_time(
    events: DataFrame, time_col: str, lateness: str | None
) -> DataFrame:
    """Add the shifted event-time column ``_instant``, with a watermark if ``lateness`` is set."""
    shifted = events.withColumn(
        "_instant", to_instant(F.col(time_col) + interval(_EVENT_TIME_OFFSET))
    )
    return shifted.withWatermark("_instant", lateness) if lateness else shifted


def window_stats(
    events: DataFrame,
    time_col: str,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    window_duration: str,
    slide_duration: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Return ``window_start``, ``window_end``, the keys and named aggregates per non-empty window.

    Windows are start-inclusive and epoch-aligned, and are tumbling unless ``slide_duration`` is set.
    ``lateness`` is the watermark delay: in update or append mode, a stream evicts windows that ended
    that long before its latest event and drops late events for them. Without it, every event is
    counted and state is retained for every window.
    """
    return (
        with_event_time(events, time_col, lateness)
        .groupBy(F.window("_instant", window_duration, slide_duration), *keys)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .select(
            (from_instant("window.start") - interval(_EVENT_TIME_OFFSET)).alias(
                "window_start"
            ),
            (from_instant("window.end") - interval(_EVENT_TIME_OFFSET)).alias(
                "window_end"
            ),
            *keys,
            *aggregations,
        )
    )


def in_batch_time_range(
    batch_df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> Column:
    """Return a predicate for ``time_col`` within a micro-batch's time range, padded by ``margin``.

    The bounds are literals, so filtering a stored table on them skips files outside the range.
    """
    min_time, max_time = get_time_bounds(batch_df, time_col)
    return F.col(time_col).between(
        min_time - interval(margin), max_time + interval(margin)
    )


def get_batch_epoch_days(
    batch_df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> set[int]:
    """Return the epoch days within ``margin`` of any timestamp in a micro-batch."""
    bounds = (F.col(time_col) + interval(offset) for offset in (-margin, margin))
    days = F.explode(
        F.sequence(*(time_bucket_index(bound, timedelta(days=1)) for bound in bounds))
    )
    return {day for (day,) in batch_df.select(days).distinct().collect()}


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the min and max of ``time_col`` as literals, both null if ``df`` is empty."""
    bounds = df.agg(
        to_epoch_micros(F.min(time_col)), to_epoch_micros(F.max(time_col))
    ).first()
    return tuple(from_epoch_micros(F.lit(micros).cast("long")) for micros in bounds)
