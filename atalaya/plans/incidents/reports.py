"""Build the ten exploratory reports, the four chart series and the final summary.

All derive from one table of facet counts, where a *facet* is a named grouping set over the cleaned
reports. Computing the counts takes a single scan, regardless of how many reports use them.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.functions.labels import label_to_index, recode
from atalaya.functions.numeric import percent
from atalaya.functions.text import contains_ignore_case
from atalaya.operators.frequency import frequency_sort_order, count_by_facets
from atalaya.operators.ordering import top_n_per_group, with_row_number
from atalaya.plans.incidents.preparation import CAPITAL, REQUIRED_COLUMNS, TIME_BANDS
from atalaya.sources import filesystem
from atalaya.sources.scratch import staging_folder

log = logging.getLogger(__name__)

# Grouping columns for each facet. Each facet produces a report named after its columns.
FACETS = {
    "departamento": ("departamento",),
    "genero": ("genero",),
    "grupo_etario": ("grupo_etario",),
    "arma_medio": ("arma_medio",),
    "zona": ("zona",),
    "franja_horaria": ("franja_horaria",),
    "dia_semana": ("dia_semana",),
    "municipio+departamento": ("municipio", "departamento"),
    "genero+arma_medio": ("genero", "arma_medio"),
}
REPORTS = {"overview": (), **FACETS}
RANKINGS = ("departamento", "municipio+departamento", "genero+arma_medio")
DISTRIBUTIONS = ("genero", "grupo_etario", "arma_medio", "zona", "franja_horaria")
RANKING_LIMIT = 10

# Mapping from facet to chart name.
CHARTS = {
    "departamento": "top_departamentos",
    "genero": "distribucion_genero",
    "arma_medio": "tipo_arma",
    "franja_horaria": "franja_horaria",
}

SUMMARY_FACETS = ("departamento", "genero", "municipio+departamento")
SUMMARY_DEPARTMENT_LIMIT = 5


def tally_facets(cleaned: DataFrame, facet_names: Iterable[str]) -> DataFrame:
    """Count reports by each of the given facets."""
    return count_by_facets(cleaned, {name: FACETS[name] for name in facet_names})


def rank_facets(counts: DataFrame) -> DataFrame:
    """Add per-facet row numbers (``ordinal``) and totals (``kept``), and limit rankings to the top N.

    Weekdays are sorted by number, nulls first; all other facets are sorted by frequency. Weapons
    are free text, so that facet can have too many rows for a single task.
    """
    facet = F.col("facet")
    value_columns = [name for name in counts.columns if name.startswith("value_")]
    weekday_order = F.when(facet == "dia_semana", F.col("value_1")).asc_nulls_first()
    sort_order = [weekday_order, *frequency_sort_order(value_columns)]
    ranked = with_row_number(counts, sort_order, ["facet"], overall={"kept": "total"})
    return ranked.filter(~facet.isin(*RANKINGS) | (F.col("ordinal") <= RANKING_LIMIT))


def build_exploratory_reports(ranked: DataFrame) -> DataFrame:
    """Combine all reports into a long-format table. Use ``select_report`` to extract one."""
    percentage = F.when(F.col("facet").isin(*DISTRIBUTIONS), percent("total", "kept"))
    facets = ranked.withColumn("porcentaje", percentage).selectExpr(
        "facet AS report", "ordinal", "value_1", "value_2", "total", "porcentaje"
    )
    overview = ranked.selectExpr(
        "'overview' AS report", "1 AS ordinal", "zeroifnull(max(kept)) AS total"
    )
    return facets.unionByName(overview, allowMissingColumns=True)


def select_report(reports: DataFrame, name: str) -> DataFrame:
    """Extract one report from the long-format table, sorted and with its original column names."""
    columns = [
        F.col(f"value_{position}")
        .cast("int" if column == "dia_semana" else "string")
        .alias(column)
        for position, column in enumerate(REPORTS[name], 1)
    ]
    measures = ["total", "porcentaje"] if name in DISTRIBUTIONS else ["total"]
    return (
        reports.filter(F.col("report") == name)
        .orderBy("ordinal")
        .select(*columns, *measures)
    )


def build_chart_series(ranked: DataFrame) -> DataFrame:
    """Build the four chart series, with ``ordinal`` for bar charts and ``porcentaje`` for the pie."""
    facet = F.col("facet")
    is_pie = facet == "genero"
    time_band_index = label_to_index("value_1", TIME_BANDS)
    ordinal = F.when(facet == "franja_horaria", time_band_index).when(
        ~is_pie, F.col("ordinal")
    )
    return ranked.filter(facet.isin(*CHARTS)).select(
        recode(facet, CHARTS).alias("chart"),
        F.col("value_1").alias("label"),
        ordinal.alias("ordinal"),
        "total",
        F.when(is_pie, percent("total", "kept", decimals=1)).alias("porcentaje"),
    )


def write_chart_series(series: DataFrame, output: str) -> DataFrame:
    """Write each series to ``output/charts/chart=<name>/series.parquet`` and read them back.

    The output is standard partitioned Parquet, readable by any tool. Every run writes the same four
    files, even for empty series, so it overwrites the previous run and leaves other files intact.
    """
    spark = series.sparkSession
    charts_dir = f"{output}/charts"
    with staging_folder(spark, output) as staging_dir:
        sorted_series = series.repartition("chart").sortWithinPartitions(
            "chart", "ordinal", "label"
        )
        sorted_series.write.option("maxRecordsPerFile", 0).parquet(
            staging_dir, partitionBy="chart"
        )
        for partition in (f"chart={name}" for name in CHARTS.values()):
            partition_dir = f"{staging_dir}/{partition}"
            if not filesystem.exists(spark, partition_dir):
                series.drop("chart").limit(0).write.parquet(partition_dir)
            (name,) = filesystem.list_data_files(spark, partition_dir)
            filesystem.copy_file_content(
                spark,
                f"{partition_dir}/{name}",
                f"{charts_dir}/{partition}/series.parquet",
            )
    return spark.read.schema(series.schema).parquet(charts_dir).select(series.columns)


def build_summary(counts: DataFrame) -> DataFrame:
    """Build the final summary: overall and capital totals, top departments and distinct genders."""
    facet = F.col("facet")
    capital_count = F.when(contains_ignore_case("value_1", CAPITAL), F.col("total"))
    totals = (
        counts.filter(facet == "municipio+departamento")
        .agg(F.sum("total").alias("total"), F.sum(capital_count).alias("capital"))
        .fillna(0)
        .unpivot([], ["total", "capital"], "topic", "total")
    )
    top_departments = top_n_per_group(
        counts.filter(facet == "departamento"),
        ["facet"],
        frequency_sort_order(["value_1"]),
        SUMMARY_DEPARTMENT_LIMIT,
    ).selectExpr("'top_departamento' AS topic", "value_1 AS label", "ordinal", "total")
    genders = counts.filter(facet == "genero").selectExpr(
        "facet AS topic", "value_1 AS label"
    )
    return top_departments.unionByName(totals, allowMissingColumns=True).unionByName(
        genders, allowMissingColumns=True
    )


def to_department_pairs(valid_reports: DataFrame) -> DataFrame:
    """Map each report to a ``(departamento, 1)`` pair, for tools that sum values by key."""
    return valid_reports.selectExpr("departamento", "1 AS total")


def log_previews(valid_reports: DataFrame) -> None:
    """Log five arbitrary department pairs and the required columns of three arbitrary reports."""
    previews = {
        "pairs": to_department_pairs(valid_reports).take(5),
        "reports": valid_reports.select(*REQUIRED_COLUMNS).take(3),
    }
    for name, rows in previews.items():
        log.info("preview of %s: %s", name, list(map(tuple, rows)))
