"""Compare sensor readings with the thefts reported in the same municipality."""

from datetime import MAXYEAR, MINYEAR
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.functions import evaluate_once
from atalaya.functions.numeric import floor_div
from atalaya.functions.temporal import (
    SECONDS_PER_DAY,
    epoch_seconds_to_date,
    minute_of_day,
)
from atalaya.operators.cleaning import drop_incomplete
from atalaya.operators.frequency import count_by
from atalaya.operators.joins import as_of_join, lookup_join
from atalaya.plans.domain import PLACE_COLUMNS, RISK_LEVELS, UTC_OFFSET_HOURS, is_alert
from atalaya.plans.incidents.preparation import filter_valid_dates
from atalaya.sources.scratch import materialize

_MAX_DATE_RANGES = 16


def alerts_vs_thefts_daily(
    readings: DataFrame, cleaned_reports: DataFrame
) -> DataFrame:
    """Count events, alerts and thefts for each municipality and local date that has readings."""
    join_keys = [*PLACE_COLUMNS, "fecha"]
    events = materialize(
        drop_incomplete(readings, [*PLACE_COLUMNS, "event_epoch"])
        .withColumn("fecha", epoch_seconds_to_date("event_epoch", UTC_OFFSET_HOURS))
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("total_eventos"), F.count_if(is_alert()).alias("alertas")
        )
    )
    thefts = count_by(
        filter_valid_dates(_prefilter_by_dates(cleaned_reports, events)),
        join_keys,
        "total_hurtos",
    )
    return events.join(thefts, join_keys, "left").fillna({"total_hurtos": 0})


def thefts_after_alerts(
    cleaned_reports: DataFrame, readings: DataFrame, within_seconds: int = 6 * 3600
) -> DataFrame:
    """Return the theft times preceded by an alert in the same municipality, with the lead time.

    The latest alert is used, with ties broken by the lowest ``sensor_id``.
    """
    alerts = drop_incomplete(
        readings.filter(is_alert()), [*PLACE_COLUMNS, "event_epoch"]
    )
    window_bounds = (
        F.try_add("event_epoch", F.lit(offset)) for offset in (0, within_seconds)
    )
    dates = F.explode(
        F.sequence(
            *(epoch_seconds_to_date(bound, UTC_OFFSET_HOURS) for bound in window_bounds)
        )
    )
    candidate_reports = _prefilter_by_dates(
        cleaned_reports, alerts.select(dates.alias("fecha"))
    )
    thefts = count_by(
        _with_epoch(candidate_reports), [*PLACE_COLUMNS, "epoch"], "total_hurtos"
    )
    alerts = alerts.groupBy(*PLACE_COLUMNS, F.col("event_epoch").alias("epoch"))
    alerts = alerts.agg(F.min("sensor_id").alias("sensor_id"))
    return as_of_join(
        thefts, alerts, PLACE_COLUMNS, "epoch", within_seconds
    ).selectExpr(
        *PLACE_COLUMNS,
        "epoch AS theft_epoch",
        "total_hurtos",
        "epoch - latest.epoch AS lead_seconds",
        "latest.sensor_id",
    )


def compute_hit_rates(
    readings: DataFrame, cleaned_reports: DataFrame, within_seconds: int = 6 * 3600
) -> DataFrame:
    """Compute the share of events followed by a theft in the same municipality.

    Results are grouped by event type and risk level. Low-risk events give the base rate, so this
    shows which alerts are worth a patrol.
    """
    group_keys = ["tipo_evento", "nivel_riesgo"]
    valid_readings = readings.filter(F.col("nivel_riesgo").isin(*RISK_LEVELS))
    # Negate the timestamps so that the backward as-of join finds the first theft after each event.
    event_keys = [
        *PLACE_COLUMNS,
        *group_keys,
        F.try_subtract(F.lit(0), "event_epoch").alias("backward"),
    ]
    events = materialize(
        count_by(
            drop_incomplete(valid_readings, [*PLACE_COLUMNS, "event_epoch"]), event_keys
        )
    )
    time_bucket = floor_div("backward", within_seconds)
    candidate_buckets = events.select(
        F.explode(F.array(time_bucket, time_bucket - 1)).alias("stretch")
    ).distinct()
    thefts = _with_epoch(cleaned_reports).selectExpr(
        *PLACE_COLUMNS, "-epoch AS backward"
    )
    thefts = lookup_join(
        thefts.withColumn("stretch", time_bucket),
        candidate_buckets,
        ["stretch"],
        "semi",
    )
    hits = as_of_join(
        events, thefts.distinct(), PLACE_COLUMNS, "backward", within_seconds
    )
    return (
        events.selectExpr(*group_keys, "total", "0L AS hit")
        .union(hits.selectExpr(*group_keys, "0L", "total"))
        .groupBy(group_keys)
        .agg(
            F.sum("total").alias("total_eventos"),
            F.sum("hit").alias("followed_by_theft"),
        )
        .withColumn("hit_rate", F.expr("followed_by_theft / total_eventos"))
    )


def _prefilter_by_dates(cleaned_reports: DataFrame, dates: DataFrame) -> DataFrame:
    """Return a superset of the reports dated on any ``fecha`` in ``dates``, via predicate pushdown.

    Reports span years and readings only weeks, but faulty clocks produce a few distant dates. The
    distinct dates, whose number is bounded by the calendar, are therefore covered by a few ranges
    that exclude the largest gaps.
    """
    representable_dates = dates.select("fecha").filter(
        F.year("fecha").between(MINYEAR, MAXYEAR)
    )
    sorted_dates = sorted(day for (day,) in representable_dates.distinct().collect())
    gaps = nlargest(
        _MAX_DATE_RANGES - 1, pairwise(sorted_dates), key=lambda gap: gap[1] - gap[0]
    )
    gap_edges = (day for gap in gaps if (gap[1] - gap[0]).days > 1 for day in gap)
    bounds = [
        day.isoformat()
        for day in sorted([*sorted_dates[:1], *gap_edges, *sorted_dates[-1:]])
    ]
    range_filters = map(F.col("fecha_hecho").between, bounds[::2], bounds[1::2])
    return cleaned_reports.filter(reduce(or_, range_filters, F.lit(False)))


def _with_epoch(cleaned_reports: DataFrame) -> DataFrame:
    """Add ``epoch`` from local date and time; drop reports without a valid date and exact time."""
    midnight = (
        F.unix_date("fecha").cast("long") * SECONDS_PER_DAY - UTC_OFFSET_HOURS * 3600
    )
    epoch = evaluate_once(midnight + minute_of_day("hora_hecho") * 60)
    return cleaned_reports.withColumn("epoch", epoch).filter("epoch IS NOT NULL")
