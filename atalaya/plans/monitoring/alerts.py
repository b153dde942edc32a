"""Streaming feeds that deduplicate, sessionize, corroborate, enrich and rank alerts for dispatchers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.functions.numeric import rate_per
from atalaya.operators.cleaning import drop_incomplete
from atalaya.operators.frequency import count_by
from atalaya.operators.joins import lookup_join
from atalaya.operators.proximity import find_corroborated_events
from atalaya.operators.sessions import SessionSpec
from atalaya.plans.domain import PLACE_COLUMNS, RATE_POPULATION_BASE, is_critical
from atalaya.plans.monitoring.events import (
    MESSAGE_ID_COLUMNS,
    TIME_COLUMN,
    decode_alerts,
)
from atalaya.schemas import SENSOR_PAYLOAD_SCHEMA
from atalaya.streaming.deduplication import deduplicate_by_content
from atalaya.streaming.feeds import Feed, append_feed
from atalaya.streaming.rankings import ranking_feed
from atalaya.streaming.revision import TimeBoundedRule, rule_feed, session_feed
from atalaya.streaming.windows import window_stats


def distinct_alerts_feed(
    messages: DataFrame, output: str, lateness: str | None = None
) -> Feed:
    """Append alerts, deduplicated by raw payload because producers resend identical messages."""
    alerts = decode_alerts(messages).select(
        "msg_value", TIME_COLUMN, *SENSOR_PAYLOAD_SCHEMA.names
    )
    return append_feed(
        "distinct_alerts",
        deduplicate_by_content(alerts, "msg_value", TIME_COLUMN, lateness),
        output,
    )


def episodes_feed(
    messages: DataFrame, output: str, gap: timedelta = timedelta(minutes=5)
) -> Feed:
    """Sessionize each sensor's alerts into episodes, split by more than ``gap`` without an alert."""
    alerts = drop_incomplete(decode_alerts(messages, ["sensor_id"]), ["sensor_id"])
    count_conditions = {"alertas": F.lit(True), "criticos": is_critical()}
    events = alerts.select("sensor_id", TIME_COLUMN, "nivel_riesgo")
    return session_feed(
        "episodes",
        events,
        output,
        SessionSpec(["sensor_id"], TIME_COLUMN, gap, count_conditions),
    )


def corroboration_feed(
    messages: DataFrame, output: str, within: timedelta = timedelta(minutes=2)
) -> Feed:
    """Store critical events corroborated by an alert from another sensor in the same place."""
    fields = ["sensor_id", *PLACE_COLUMNS, "tipo_evento", "nivel_riesgo"]
    alerts = drop_incomplete(
        decode_alerts(messages, fields), ["sensor_id", *PLACE_COLUMNS]
    )

    def find_corroborated(events: DataFrame) -> DataFrame:
        return find_corroborated_events(
            events, is_critical(), PLACE_COLUMNS, "sensor_id", TIME_COLUMN, within
        )

    rule = TimeBoundedRule(
        PLACE_COLUMNS, TIME_COLUMN, MESSAGE_ID_COLUMNS, within, find_corroborated
    )
    return rule_feed(
        "corroborated",
        alerts.select(*MESSAGE_ID_COLUMNS, TIME_COLUMN, *fields),
        output,
        rule,
    )


def summarize_theft_history(reports: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the municipality id, theft count and theft rate for each place in either input."""
    theft_counts = count_by(reports, PLACE_COLUMNS, "total_hurtos")
    places = theft_counts.join(municipalities, list(PLACE_COLUMNS), "full").fillna(
        {"total_hurtos": 0}
    )
    rate = rate_per("total_hurtos", "poblacion", RATE_POPULATION_BASE).alias(
        "rate_per_100k"
    )
    return places.select(*PLACE_COLUMNS, "municipio_id", "total_hurtos", rate)


def prioritised_alerts_feed(
    messages: DataFrame, output: str, history: DataFrame
) -> Feed:
    """Append alerts enriched with the ``summarize_theft_history`` output as of the feed's start."""
    alerts = decode_alerts(messages, PLACE_COLUMNS).select(
        *MESSAGE_ID_COLUMNS, *PLACE_COLUMNS, "nivel_riesgo"
    )
    enriched = lookup_join(alerts, history, PLACE_COLUMNS, "left").fillna(
        {"total_hurtos": 0}
    )
    return append_feed("prioritised_alerts", enriched, output)


def top_municipalities_feed(
    messages: DataFrame, output: str, lateness: str | None = None, limit: int = 10
) -> Feed:
    """Maintain an hourly ranking of the top municipalities by alert count."""
    alerts = drop_incomplete(decode_alerts(messages, PLACE_COLUMNS), PLACE_COLUMNS)
    group_keys = ["municipio", "departamento"]
    counts = window_stats(
        alerts,
        TIME_COLUMN,
        group_keys,
        {"alertas": F.count("*")},
        "1 hour",
        None,
        lateness,
    )
    return ranking_feed(
        "top_municipalities", counts, output, group_keys, "alertas", limit
    )
