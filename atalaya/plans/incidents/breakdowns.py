"""Breakdowns of cleaned theft reports by victim demographics, weapon and time."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.functions.labels import index_to_label
from atalaya.functions.numeric import percent
from atalaya.operators import contingency
from atalaya.operators.frequency import count_by, count_by_facets, with_group_total
from atalaya.plans.domain import PLACE_COLUMNS
from atalaya.plans.incidents.preparation import (
    HOURS,
    WEEKDAYS,
    filter_valid_dates,
    filter_valid_hours,
)
from atalaya.plans.incidents.reports import DISTRIBUTIONS


def department_profiles(cleaned: DataFrame) -> DataFrame:
    """Compute each department's five distributions, with departmental and national percentages."""
    counts = count_by_facets(
        cleaned, {name: [name] for name in DISTRIBUTIONS}, groups=["departamento"]
    )
    profiles = with_group_total(counts, ["departamento", "facet"], "in_department")
    profiles = with_group_total(
        profiles, ["facet", "value_1"], "with_label", source=counts
    )
    profiles = with_group_total(profiles, ["facet"], "in_country", source=counts)
    return profiles.select(
        "departamento",
        F.col("facet").alias("dimension"),
        F.col("value_1").alias("label"),
        "total",
        percent("total", "in_department").alias("porcentaje"),
        percent("with_label", "in_country").alias("porcentaje_nacional"),
    )


def gender_weapon_crosstab(valid_reports: DataFrame) -> DataFrame:
    """Cross-tabulate gender by weapon, with observed and expected counts and row and column %."""
    return contingency.build_contingency_table(
        valid_reports, "genero", "arma_medio"
    ).select(
        "genero",
        "arma_medio",
        "total",
        percent("total", "row_total").alias("pct_of_genero"),
        percent("total", "column_total").alias("pct_of_arma"),
        "expected",
    )


def mine_weapon_rules(
    cleaned: DataFrame,
    min_support: Fraction = Fraction("0.002"),
    min_lift: Fraction = Fraction("1.25"),
) -> DataFrame:
    """Mine association rules that predict the weapon and meet ``min_support`` and ``min_lift``."""
    antecedent_cols = (
        "departamento",
        "genero",
        "grupo_etario",
        "zona",
        "franja_horaria",
    )
    return contingency.mine_association_rules(
        cleaned, antecedent_cols, "arma_medio", min_support, min_lift
    )


def weekday_counts(cleaned: DataFrame) -> DataFrame:
    """Count reports per weekday and add the day name, sorted from Sunday with null dates first."""
    day_name = index_to_label("dia_semana", WEEKDAYS).alias("nombre_dia")
    return (
        count_by(cleaned, ["dia_semana"])
        .select("dia_semana", day_name, "total")
        .sort("dia_semana")
    )


def weekday_hour_heatmap(cleaned: DataFrame) -> DataFrame:
    """Compute each department's report count and percentage for all 168 hours of the week."""
    hour_of_week = F.expr(f"(dia_semana - 1) * {len(HOURS)} + hora_int AS slot")
    by_department = count_by(
        filter_valid_hours(filter_valid_dates(cleaned)), ["departamento", hour_of_week]
    ).groupBy("departamento")
    return (
        by_department.agg(
            F.expr("map_from_entries(collect_list(struct(slot, total))) AS totals"),
            F.sum("total").alias("in_department"),
        )
        .selectExpr(
            "*", f"explode(sequence(0, {len(WEEKDAYS) * len(HOURS) - 1})) AS slot"
        )
        .selectExpr(
            "departamento",
            f"int(slot div {len(HOURS)}) + 1 AS dia_semana",
            f"slot % {len(HOURS)} AS hora",
            "zeroifnull(totals[slot]) AS total",
            "in_department",
        )
        .withColumn("porcentaje", percent("total", "in_department"))
        .drop("in_department")
    )


def find_peak_hours(cleaned: DataFrame, window_hours: int = 3) -> DataFrame:
    """Find the sliding window of ``window_hours`` with the most reports in each municipality.

    Windows may wrap around midnight. Ties go to the earliest start hour.
    """
    hourly_counts = count_by(filter_valid_hours(cleaned), [*PLACE_COLUMNS, "hora_int"])
    start_hour = F.expr(f"pmod(hora_int - since_start, {len(HOURS)}) AS start_hour")
    return (
        hourly_counts.repartition(*PLACE_COLUMNS)
        .selectExpr("*", f"explode(sequence(0, {window_hours - 1})) AS since_start")
        .groupBy(*PLACE_COLUMNS, start_hour)
        .agg(F.sum("total").alias("in_stretch"))
        .groupBy(*PLACE_COLUMNS)
        .agg(
            F.expr(f"sum(in_stretch) div {window_hours} AS total"),
            F.expr(
                f"max_by(start_hour, in_stretch * {len(HOURS)} - start_hour) AS start_hour"
            ),
            F.max("in_stretch").alias("peak_total"),
        )
        .withColumn("porcentaje", percent("peak_total", "total"))
    )
