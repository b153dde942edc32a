"""Per-sensor feeds: latest state, inactivity gaps and risk escalations."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.labels import label_to_index
from atalaya.functions.temporal import interval, seconds_between
from atalaya.operators.cleaning import drop_incomplete
from atalaya.operators.ordering import with_lag_values
from atalaya.plans.domain import PLACE_COLUMNS, RISK_LEVELS
from atalaya.plans.monitoring.events import MESSAGE_ID_COLUMNS, TIME_COLUMN, decode
from atalaya.streaming.accumulation import WindowAggregation, incremental_aggregate_feed
from atalaya.streaming.feeds import Feed, upsert_feed
from atalaya.streaming.revision import TimeBoundedRule, rule_feed

STATE_FIELDS = (*PLACE_COLUMNS, "tipo_evento", "nivel_riesgo", "temperatura", "humedad")
INACTIVITY_THRESHOLD = timedelta(hours=2)


def latest_state_feed(messages: DataFrame, output: str) -> Feed:
    """Upsert each sensor's latest state by record timestamp, along with its message count."""
    events = drop_incomplete(
        decode(messages, ["sensor_id", *STATE_FIELDS]), ["sensor_id"]
    )
    latest_record = F.max(
        F.struct(TIME_COLUMN, *MESSAGE_ID_COLUMNS, *STATE_FIELDS)
    ).alias("newest")
    states = (
        events.groupBy("sensor_id")
        .agg(latest_record, F.count("*").alias("messages"))
        .select("*", "newest.*")
        .selectExpr(
            "sensor_id", f"{TIME_COLUMN} AS last_seen", *STATE_FIELDS, "messages"
        )
    )
    return upsert_feed("latest_state", states, output, ["sensor_id"])


def find_inactivity_gaps(
    spans: DataFrame, longer_than: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Return the gaps exceeding ``longer_than`` between or after each sensor's activity spans.

    An open gap is measured up to the latest record timestamp of any message, including messages
    without a sensor id.
    """
    next_start = F.lead("first_at").over(
        Window.partitionBy("sensor_id").orderBy("first_at")
    )
    max_timestamp = spans.agg(F.max("last_at")).scalar()
    return (
        spans.select(
            "sensor_id",
            F.col("last_at").alias("silent_from"),
            next_start.alias("back_at"),
        )
        .withColumn(
            "silent_seconds",
            seconds_between("silent_from", F.coalesce("back_at", max_timestamp)),
        )
        .filter(
            F.isnotnull("sensor_id")
            & (F.col("silent_seconds") > longer_than.total_seconds())
        )
    )


def silences_feed(
    messages: DataFrame, output: str, longer_than: timedelta = INACTIVITY_THRESHOLD
) -> Feed:
    """Report sensors that are inactive for more than ``longer_than``, and when they resume.

    Such a gap cannot fit inside a window of that length, so the ``activity`` table stores only each
    sensor's first and last record timestamp per window, and a trigger upserts only the affected
    windows. The gaps between those spans are computed at read time, because every open gap grows
    with each new message.
    """
    events = decode(messages, ["sensor_id"]).select("sensor_id", TIME_COLUMN)
    time_bounds = {
        "first_at": (F.min, F.col(TIME_COLUMN)),
        "last_at": (F.max, F.col(TIME_COLUMN)),
    }
    aggregation = WindowAggregation(
        TIME_COLUMN, longer_than, ["sensor_id"], time_bounds
    )
    feed = incremental_aggregate_feed("activity", events, output, aggregation)
    return replace(
        feed,
        name="silences",
        read=lambda: find_inactivity_gaps(feed.read(), longer_than),
    )


def detect_escalations(events: DataFrame, within: timedelta) -> DataFrame:
    """Return the last of any three consecutive events from a sensor with strictly increasing risk.

    The three must span no more than ``within``. ``first_at`` and ``from_level`` come from the first.
    """
    lag_value = F.struct(TIME_COLUMN, "nivel_riesgo", "level")
    indexed = events.withColumn("level", label_to_index("nivel_riesgo", RISK_LEVELS))
    lagged = with_lag_values(
        indexed,
        ["sensor_id"],
        [TIME_COLUMN, *MESSAGE_ID_COLUMNS],
        lag_value,
        ["second", "first"],
    )
    return (
        lagged.filter("first.level < second.level AND second.level < level")
        .filter(F.col(TIME_COLUMN) <= F.col(f"first.{TIME_COLUMN}") + interval(within))
        .select(*events.columns, f"first.{TIME_COLUMN}", "first.nivel_riesgo")
        .toDF(*events.columns, "first_at", "from_level")
    )


def escalations_feed(
    messages: DataFrame, output: str, within: timedelta = timedelta(minutes=5)
) -> Feed:
    """Store the messages at which a sensor's risk level has increased twice in a row."""
    is_valid = F.isnotnull("sensor_id") & F.col("nivel_riesgo").isin(*RISK_LEVELS)
    fields = ["sensor_id", "nivel_riesgo"]
    events = (
        decode(messages, fields)
        .filter(is_valid)
        .select(*MESSAGE_ID_COLUMNS, TIME_COLUMN, *fields)
    )
    rule = TimeBoundedRule(
        keys=["sensor_id"],
        time=TIME_COLUMN,
        identity=MESSAGE_ID_COLUMNS,
        reach=within,
        find=lambda candidates: detect_escalations(candidates, within),
        details="first_at timestamp_ntz, from_level string",
    )
    return rule_feed("escalations", events, output, rule)
