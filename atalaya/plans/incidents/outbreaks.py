"""Detect outbreaks: space-time clusters of municipalities with significantly elevated theft counts.

Implements a space-time permutation scan (Kulldorff et al., PLoS Medicine 2(3), 2005). A *zone* is a
municipality and its nearest neighbours, and a *candidate* is a zone over a window of consecutive
days. Its expected count is the zone's overall share of reports times the national total for that
window, which adjusts for zone size, weekday effects, seasonality and trends. After the initial
aggregation, cost depends on the catalogue size and date range, not on the number of reports.

Candidates are limited in size, so a long or widespread outbreak appears as several *subclusters*.
Subclusters linked by a significant candidate are merged and re-aggregated, so an outbreak can have
any size.
"""

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atalaya.operators.cleaning import drop_incomplete
from atalaya.operators.frequency import count_by
from atalaya.operators.graph import connected_components, select_disjoint_claimants
from atalaya.operators.joins import lookup_join
from atalaya.operators.ordering import with_row_number
from atalaya.operators.spatial import find_nearest_neighbours
from atalaya.plans.domain import PLACE_COLUMNS, POSITION_COLUMNS
from atalaya.plans.incidents.places import match_places
from atalaya.plans.incidents.preparation import filter_valid_dates
from atalaya.sources.scratch import materialize

log = logging.getLogger(__name__)

_CELL_COLUMNS = ["municipio_id", "day"]
_LOG_LIKELIHOOD_RATIO_SQL = "observed * (ln(observed) - ln(expected) - 1) + expected"


def find_outbreaks(
    cleaned: DataFrame,
    municipalities: DataFrame,
    zone_size: int = 5,
    radius_km: float = 60,
    window_days: int = 7,
    min_relative_risk: float = 2,
    significance: float = 0.01,
) -> DataFrame:
    """Return one row per outbreak, ordered by descending log-likelihood ratio.

    Zones have up to ``zone_size`` municipalities within ``radius_km`` of their centre, and windows
    span up to ``window_days`` days. In large tables even tiny deviations are significant, so a
    subcluster must also reach ``min_relative_risk`` times its expected count. Each outbreak is
    aggregated over all its municipalities from its first to its last day, and is named after the
    centre of its top-scoring subcluster. ``p_value`` is an upper bound on the probability that any
    candidate reaches that score by chance.

    Reports are matched to municipalities by ``match_places``. The unmatched count is logged, and
    ``unplaced_reports`` counts unmatched reports nationwide within the outbreak's date range.
    """
    counts = materialize(_count_daily_reports(cleaned, municipalities))
    daily = counts.filter("municipio_id IS NOT NULL")
    unmatched = counts.filter("municipio_id IS NULL")
    matched_count, day_count, unmatched_count = counts.selectExpr(
        "sum(total) FILTER (WHERE municipio_id IS NOT NULL)",
        "count(DISTINCT day)",
        "zeroifnull(sum(total) FILTER (WHERE municipio_id IS NULL))",
    ).first()
    log.info(
        "dated reports: %d placed, %d matching no municipality",
        matched_count or 0,
        unmatched_count,
    )
    zones = materialize(_build_zones(municipalities, zone_size, radius_km))
    # Bonferroni correction: the per-candidate Chernoff bound, exp(-score), times the candidate count.
    log_candidate_count = math.log(max(1, zones.count() * day_count * window_days))
    candidates = _score_candidates(
        daily, zones, matched_count or 1, zone_size, window_days
    ).filter(
        (F.col("observed") >= min_relative_risk * F.col("expected"))
        & (F.col("score") >= log_candidate_count - math.log(significance))
    )
    sort_order = [F.desc("score"), "size", "centre", "first_day", "last_day"]
    ranked = materialize(with_row_number(materialize(candidates), sort_order))
    outbreaks = _summarize_outbreaks(
        _find_outbreak_cells(ranked, zones), daily, unmatched, matched_count or 1
    )
    return (
        outbreaks.join(
            ranked.selectExpr("ordinal AS outbreak", "centre", "score"), "outbreak"
        )
        .join(
            municipalities.selectExpr("municipio_id AS centre", *PLACE_COLUMNS),
            "centre",
        )
        .selectExpr(
            *PLACE_COLUMNS,
            "array_join(members::array<string>, ',') AS municipio_ids",
            "size(members) AS municipalities",
            "date_from_unix_date(first_day) AS first_date",
            "date_from_unix_date(last_day) AS last_date",
            "observed",
            "expected",
            "observed / expected AS relative_risk",
            f"{_LOG_LIKELIHOOD_RATIO_SQL} AS log_likelihood_ratio",
            f"exp({log_candidate_count}D - score) AS p_value",
            "unplaced_reports",
        )
        .orderBy(F.desc("log_likelihood_ratio"), "first_date", "municipio_ids")
    )


def _count_daily_reports(cleaned: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count reports per municipality and day, grouping unmatched places under a null ID."""
    raw_counts = materialize(
        count_by(
            filter_valid_dates(cleaned),
            [*PLACE_COLUMNS, F.unix_date("fecha").alias("day")],
        )
    )
    place_lookup = match_places(raw_counts, municipalities).select(
        *PLACE_COLUMNS, "municipio_id"
    )
    counts_with_ids = lookup_join(raw_counts, place_lookup, PLACE_COLUMNS, "left")
    return counts_with_ids.groupBy(_CELL_COLUMNS).agg(F.sum("total").alias("total"))


def _build_zones(
    municipalities: DataFrame, zone_size: int, radius_km: float
) -> DataFrame:
    """Return each zone's municipalities, ranked by distance from its centre.

    A municipality without coordinates forms a single-member zone.
    """
    geocoded = drop_incomplete(municipalities, POSITION_COLUMNS)
    singletons = municipalities.filter(
        "latitud IS NULL OR longitud IS NULL"
    ).selectExpr("municipio_id AS centre", "municipio_id", "0D AS km", "1 AS ordinal")
    return find_nearest_neighbours(
        geocoded, "municipio_id", POSITION_COLUMNS, zone_size, radius_km
    ).unionByName(singletons)


def _find_outbreak_cells(ranked: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the (municipality, day) cells covered by each outbreak.

    Subclusters are the candidates that overlap no higher-ranked subcluster. The ``outbreak`` ID is
    the ordinal of its top-ranked subcluster.
    """
    candidate_cells = materialize(
        ranked.join(zones.withColumnRenamed("ordinal", "nearness"), "centre")
        .filter("nearness <= size")
        .selectExpr(
            "ordinal", "municipio_id", "explode(sequence(first_day, last_day)) AS day"
        )
    )
    subclusters = candidate_cells.join(
        select_disjoint_claimants(candidate_cells, "ordinal", _CELL_COLUMNS), "ordinal"
    )
    subclusters = materialize(
        subclusters.selectExpr("bigint(ordinal) AS node", *_CELL_COLUMNS)
    )
    overlaps = (
        candidate_cells.join(subclusters, _CELL_COLUMNS)
        .groupBy("ordinal")
        .agg(F.collect_set("node").alias("all"))
    )
    edges = overlaps.selectExpr(
        "explode(all) AS node", "array_min(all) AS other"
    ).distinct()
    return (
        subclusters.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(F.collect_set("municipio_id"), F.sequence(F.min("day"), F.max("day")))
        .toDF("outbreak", "members", "days")
        .selectExpr("outbreak", "explode(members) AS municipio_id", "days")
        .selectExpr("outbreak", "municipio_id", "explode(days) AS day")
    )


def _summarize_outbreaks(
    cells: DataFrame, daily: DataFrame, unmatched: DataFrame, report_count: int
) -> DataFrame:
    """Aggregate each outbreak's members, date range, and observed, expected and unmatched counts."""
    municipality_totals = daily.groupBy("municipio_id").agg(
        F.sum("total").alias("ever")
    )
    outbreak_daily = (
        cells.join(daily, _CELL_COLUMNS, "left")
        .join(municipality_totals, "municipio_id", "left")
        .groupBy("outbreak", "day")
        .agg(
            F.collect_set("municipio_id").alias("members"),
            F.sum("total").alias("observed"),
            F.sum("ever").alias("ever"),
        )
        .join(daily.groupBy("day").agg(F.sum("total").alias("nation")), "day", "left")
        .join(unmatched.selectExpr("day", "total AS unplaced"), "day", "left")
    )
    return outbreak_daily.groupBy("outbreak").agg(
        F.expr("sort_array(array_distinct(flatten(collect_set(members)))) AS members"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("observed").alias("observed"),
        F.expr(f"sum(ever / {report_count}D * nation) AS expected"),
        F.expr("zeroifnull(sum(unplaced)) AS unplaced_reports"),
    )


def _national_rolling_totals(daily: DataFrame, window_days: int) -> DataFrame:
    """Return each day's trailing national totals over 1 to ``window_days`` days as array ``nation``."""
    rolling_sums_sql = ", ".join(
        f"sum(IF(back <= {offset}, total, 0))" for offset in range(window_days)
    )
    return (
        daily.selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS back")
        .groupBy(F.expr("day + back AS day"))
        .agg(F.expr(f"array({rolling_sums_sql}) AS nation"))
    )


def _score_candidates(
    daily: DataFrame,
    zones: DataFrame,
    report_count: int,
    zone_size: int,
    window_days: int,
) -> DataFrame:
    """Compute each candidate's ``observed`` and ``expected`` counts and Poisson log-likelihood ratio.

    An optimal window starts and ends on days with reports, so only those windows are evaluated. The
    observed count is the difference of two running totals, stored in one row for all zone sizes.
    """
    sizes = range(1, zone_size + 1)
    zone_daily = (
        daily.join(zones, "municipio_id")
        .repartition("centre")
        .groupBy("centre", "day")
        .agg(
            *(
                F.expr(f"sum(IF(ordinal <= {size}, total, 0)) AS on_{size}")
                for size in sizes
            )
        )
    )
    centre_window = Window.partitionBy("centre").orderBy("day")
    cumulative_window = centre_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = centre_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = lookup_join(
        zone_daily, _national_rolling_totals(daily, window_days), ["day"]
    ).withColumns(
        {
            f"through_{size}": F.sum(f"on_{size}").over(cumulative_window)
            for size in sizes
        }
        | {f"ever_{size}": F.sum(f"on_{size}").over(unbounded_window) for size in sizes}
    )
    prior_totals_sql = ", ".join(
        f"through_{size} - on_{size} AS before_{size}" for size in sizes
    )
    window_start = F.expr(f"struct(day, {prior_totals_sql})")
    stack_args_sql = ", ".join(
        f"{n}, through_{n} - start.before_{n}, ever_{n}" for n in sizes
    )
    return (
        running_totals.withColumn("start", window_start)
        .withColumn(
            "starts",
            F.array(
                [F.lag("start", n).over(centre_window) for n in range(window_days)]
            ),
        )
        .withColumn("start", F.explode("starts"))
        .filter(f"day - start.day < {window_days}")
        .selectExpr(
            "centre",
            "start.day AS first_day",
            "day AS last_day",
            f"nation[day - start.day] / {report_count}D AS time_share",
            f"stack({zone_size}, {stack_args_sql}) AS (size, observed, ever)",
        )
        .selectExpr("* EXCEPT (ever, time_share)", "ever * time_share AS expected")
        .filter("observed > expected")
        .withColumn("score", F.expr(_LOG_LIKELIHOOD_RATIO_SQL))
    )
