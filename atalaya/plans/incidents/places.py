"""Geographic analysis of thefts: municipality rankings, per capita rates and place name matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.numeric import percent, rate_per
from atalaya.functions.text import fold_name
from atalaya.operators.cleaning import drop_incomplete
from atalaya.operators.frequency import count_by, frequency_sort_order, with_group_total
from atalaya.operators.joins import lookup_join
from atalaya.operators.matching import fuzzy_match_names, normalize_spellings
from atalaya.operators.ordering import (
    top_n_per_group,
    with_count_rank,
    with_running_totals,
)
from atalaya.plans.domain import PLACE_COLUMNS, RATE_POPULATION_BASE
from atalaya.plans.incidents.preparation import LABEL_COLUMNS, filter_valid_dates


def top_municipalities_by_department(
    valid_reports: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each department's top municipalities, with their percentage of its total reports."""
    counts = count_by(valid_reports, PLACE_COLUMNS)
    top_counts = top_n_per_group(
        counts, ["departamento"], frequency_sort_order(["municipio"]), limit
    )
    return with_group_total(
        top_counts, ["departamento"], "in_department", source=counts
    ).select(
        *PLACE_COLUMNS,
        "ordinal",
        F.col("total").alias("total_hurtos"),
        percent("total", "in_department").alias("porcentaje"),
    )


def compute_concentration(
    valid_reports: DataFrame, threshold_percent: int = 80
) -> DataFrame:
    """Rank all places by theft count, with running totals for a Pareto analysis.

    ``in_core`` flags the smallest set of places that accounts for ``threshold_percent`` of thefts.
    """
    ranked = with_running_totals(
        count_by(valid_reports, PLACE_COLUMNS),
        frequency_sort_order(PLACE_COLUMNS),
        running={"ordinal": F.lit(1), "running_total": "total"},
        overall={"in_country": "total"},
    )
    return ranked.select(
        *PLACE_COLUMNS,
        "total",
        F.col("ordinal").cast("int"),
        "running_total",
        percent("running_total", "in_country").alias("running_pct"),
        F.expr(
            f"(running_total - total) * 100 < in_country * {threshold_percent} AS in_core"
        ),
    )


def rank_changes(cleaned: DataFrame) -> DataFrame:
    """Compute each place's national rank per year and its year-over-year change."""
    yearly_counts = count_by(filter_valid_dates(cleaned), ["anio", *PLACE_COLUMNS])
    prev_year_window = (
        Window.partitionBy(*PLACE_COLUMNS).orderBy("anio").rangeBetween(-1, -1)
    )
    return (
        with_count_rank(yearly_counts, ["anio"], "total", "year_rank")
        .withColumn("prev_rank", F.max("year_rank").over(prev_year_window))
        .withColumn("climb", F.expr("prev_rank - year_rank"))
    )


def rates_per_capita(cleaned: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute yearly thefts per 100,000 residents, grouping unmatched places under a null ID."""
    return (
        count_by(filter_valid_dates(cleaned), [*PLACE_COLUMNS, "anio"])
        .join(municipalities, list(PLACE_COLUMNS), "left")
        .groupBy("municipio_id", "anio")
        .agg(F.sum("total").alias("total"), F.max("poblacion").alias("poblacion"))
        .withColumn(
            "rate_per_100k", rate_per("total", "poblacion", RATE_POPULATION_BASE)
        )
    )


def match_places(
    reports: DataFrame, municipalities: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each distinct place name to the catalogue, returning the match and edit distance.

    Case, accents and surrounding spaces are ignored. The department must otherwise match exactly;
    the municipality may differ by up to ``max_edits`` edits.
    """
    match_keys = {
        "_department": fold_name("departamento"),
        "_name": fold_name("municipio"),
    }
    spellings = count_by(
        drop_incomplete(reports, PLACE_COLUMNS), PLACE_COLUMNS, "reports"
    ).withColumns(match_keys)
    catalogue = municipalities.withColumns(match_keys)
    matches = fuzzy_match_names(
        spellings, catalogue, ["_department"], "_name", "municipio_id", max_edits
    )
    return matches.drop(*match_keys)


def standardize_labels(reports: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Standardize label spellings across all reports so that variants aggregate together.

    Places matched by ``match_places`` get the catalogue's names and ``municipio_id``; unmatched
    places are left unchanged. Other labels use their most frequent spelling.
    """
    canonical = municipalities.select(
        "municipio_id", F.struct(*PLACE_COLUMNS).alias("listed")
    )
    matched = match_places(reports, municipalities).join(canonical, "municipio_id")
    normalized = normalize_spellings(
        reports, [name for name in LABEL_COLUMNS if name not in PLACE_COLUMNS]
    )
    return (
        lookup_join(
            normalized,
            matched.select(*PLACE_COLUMNS, *canonical.columns),
            PLACE_COLUMNS,
            "left",
        )
        .withColumns(
            {name: F.coalesce(f"listed.{name}", name) for name in PLACE_COLUMNS}
        )
        .drop("listed")
    )
