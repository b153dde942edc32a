"""Audits of a topic archive: missing offsets, late messages and clock skew.

A topic has few partitions, each far too large for one task, so they are processed in offset blocks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.functions.numeric import floor_div, percent
from atalaya.functions.temporal import (
    interval,
    seconds_between,
    time_bucket_start,
    time_bucket_index,
)
from atalaya.operators.cleaning import drop_incomplete
from atalaya.operators.frequency import count_by
from atalaya.operators.joins import GROUP_ROWS_PER_TASK
from atalaya.operators.medians import with_medians
from atalaya.operators.ordering import (
    with_preceding_max,
    with_lag_values,
    with_running_totals,
)
from atalaya.plans.monitoring.events import MESSAGE_ID_COLUMNS, TIME_COLUMN, decode
from atalaya.sources.scratch import materialize

_MINUTE = timedelta(minutes=1)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets, with the record timestamps before and after it."""
    with_previous = with_lag_values(
        messages.select(*MESSAGE_ID_COLUMNS, TIME_COLUMN),
        groups=["msg_partition"],
        order=["msg_offset"],
        value=F.struct("msg_offset", TIME_COLUMN),
        names=["previous"],
        block=floor_div("msg_offset", GROUP_ROWS_PER_TASK),
    )
    return with_previous.filter("msg_offset - 1 > previous.msg_offset").selectExpr(
        "msg_partition",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - previous.msg_offset AS missing",
        f"previous.{TIME_COLUMN} AS time_before",
        f"{TIME_COLUMN} AS time_after",
    )


def find_late_messages(
    messages: DataFrame,
    window: timedelta = _MINUTE,
    allowed_lateness: timedelta = 2 * _MINUTE,
) -> DataFrame:
    """Return messages that arrived after their window closed, based on a per-partition watermark."""
    return (
        _with_window_and_max_time(messages, window)
        .filter(
            F.col("window_start") + interval(window + allowed_lateness)
            <= F.col("newest_seen")
        )
        .withColumn("behind_seconds", seconds_between(TIME_COLUMN, "newest_seen"))
    )


def losses_by_allowed_lateness(messages: DataFrame) -> DataFrame:
    """Count the messages that one-minute windows would drop at each allowed lateness.

    For each ``allowance_minutes``, ``messages`` counts those for which it is the minimum required
    and ``lost`` counts those that would still be dropped. Use this to tune a feed's ``lateness``.
    """
    minutes_behind = time_bucket_index("newest_seen", _MINUTE) - time_bucket_index(
        TIME_COLUMN, _MINUTE
    )
    required_lateness = F.greatest(minutes_behind, F.lit(0)).alias("allowance_minutes")
    loss_curve = with_running_totals(
        count_by(
            _with_window_and_max_time(messages, _MINUTE),
            [required_lateness],
            "messages",
        ),
        order=["allowance_minutes"],
        running={"kept": "messages"},
        overall={"sent": "messages"},
    ).withColumn("lost", F.expr("sent - kept"))
    lost_pct = percent("lost", "sent", decimals=3).alias("lost_pct")
    return loss_curve.select("allowance_minutes", "messages", "lost", lost_pct)


def compute_clock_lag(messages: DataFrame, tolerance_seconds: int = 120) -> DataFrame:
    """Compute how many seconds each sensor's clock lags behind its messages' record timestamps.

    ``clock_off`` is true if the absolute median lag exceeds the tolerance. The median is robust to
    a few delayed messages.
    """
    fields = ["sensor_id", "timestamp"]
    events = drop_incomplete(decode(messages, fields), fields)
    lag = F.try_subtract(
        time_bucket_index(TIME_COLUMN, timedelta(seconds=1)), "timestamp"
    ).alias("lag")
    histogram = materialize(count_by(events, ["sensor_id", lag]))
    return (
        with_medians(
            histogram, ["sensor_id"], {"median_lag": F.col("lag")}, weight="total"
        )
        .groupBy("sensor_id")
        .agg(
            F.sum("total").alias("messages"),
            F.min("lag").alias("min_lag"),
            F.max("median_lag").alias("median_lag"),
            F.max("lag").alias("max_lag"),
        )
        .withColumn("clock_off", F.abs("median_lag") > tolerance_seconds)
    )


def _with_window_and_max_time(messages: DataFrame, window: timedelta) -> DataFrame:
    """Add ``window_start`` and ``newest_seen``, the partition's max timestamp at earlier offsets."""
    with_max_time = with_preceding_max(
        messages.select(*MESSAGE_ID_COLUMNS, TIME_COLUMN),
        groups=["msg_partition"],
        order=["msg_offset"],
        value=TIME_COLUMN,
        name="newest_seen",
        block=floor_div("msg_offset", GROUP_ROWS_PER_TASK),
    )
    window_start = time_bucket_start(TIME_COLUMN, window).alias("window_start")
    return with_max_time.select(
        *MESSAGE_ID_COLUMNS, TIME_COLUMN, window_start, "newest_seen"
    )
