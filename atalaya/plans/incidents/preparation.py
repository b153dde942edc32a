"""Clean theft reports and derive the calendar and time-of-day columns used downstream."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.functions import evaluate_once
from atalaya.functions.temporal import hour_band
from atalaya.functions.text import contains_ignore_case
from atalaya.operators.cleaning import (
    all_present,
    extract_date,
    drop_incomplete,
    fill_nulls,
    extract_hour,
    uppercase_columns,
)

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("departamento", "municipio", "genero")
LABEL_COLUMNS = (
    "departamento",
    "municipio",
    "genero",
    "grupo_etario",
    "arma_medio",
    "zona",
)

# Default label for a missing department or gender, and the substring that identifies the capital.
UNSPECIFIED = "NO ESPECIFICADO"
CAPITAL = "BOGOTÁ"

# Hours in each time band; all other hours fall in the early morning band.
TIME_BAND_HOURS = {
    "MAÑANA": range(6, 12),
    "TARDE": range(12, 18),
    "NOCHE": range(18, 22),
}
EARLY_MORNING_BAND = "MADRUGADA"
TIME_BANDS = (EARLY_MORNING_BAND, *TIME_BAND_HOURS)

# Weekday names in ``dayofweek`` order, from 1 (Sunday) to 7 (Saturday).
WEEKDAYS = ("DOMINGO", "LUNES", "MARTES", "MIÉRCOLES", "JUEVES", "VIERNES", "SÁBADO")
HOURS = range(24)


def kept(reports: DataFrame) -> DataFrame:
    """Drop reports missing a department, municipality or gender. Duplicates are retained."""
    return drop_incomplete(reports, REQUIRED_COLUMNS)


def enrich_reports(
    reports: DataFrame, unknown_band: str = EARLY_MORNING_BAND
) -> DataFrame:
    """Add ``fecha``, ``anio``, ``mes``, ``dia_semana``, ``hora_int`` and ``franja_horaria``.

    Unparseable dates and times yield nulls; no rows are dropped. Reports without a valid hour are
    assigned to ``unknown_band``; pass a distinct label to keep them out of the early morning band.
    """
    band = hour_band("hora_int", TIME_BAND_HOURS, EARLY_MORNING_BAND)
    if unknown_band != EARLY_MORNING_BAND:
        band = F.when(has_valid_hour(), band).otherwise(unknown_band)
    return (
        reports.withColumn("fecha", extract_date(reports, "fecha_hecho"))
        .withColumns(
            {
                "anio": F.year("fecha"),
                "mes": F.month("fecha"),
                "dia_semana": F.dayofweek("fecha"),
                "hora_int": extract_hour(reports, "hora_hecho"),
            }
        )
        .withColumn("franja_horaria", band)
    )


def clean_reports(reports: DataFrame) -> DataFrame:
    """Drop incomplete reports and enrich the rest. Also supports streaming DataFrames."""
    return enrich_reports(kept(reports))


def filter_valid_dates(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned reports that have a valid date."""
    return cleaned.withColumn("fecha", evaluate_once("fecha")).filter(
        "fecha IS NOT NULL"
    )


def filter_valid_hours(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned reports that have an hour from 0 to 23."""
    return cleaned.withColumn("hora_int", evaluate_once("hora_int")).filter(
        has_valid_hour()
    )


def has_valid_hour() -> Column:
    """Check whether ``hora_int`` is between 0 and 23. Evaluates to null for a null hour."""
    return F.col("hora_int").between(HOURS[0], HOURS[-1])


def fill_defaults(reports: DataFrame) -> DataFrame:
    """Fill a missing department or gender with ``UNSPECIFIED`` instead of dropping the row."""
    return fill_nulls(reports, ("departamento", "genero"), UNSPECIFIED)


def normalize_case(reports: DataFrame) -> DataFrame:
    """Uppercase the label columns so that values differing only in case aggregate together."""
    return uppercase_columns(reports, LABEL_COLUMNS)


def filter_by_municipality(reports: DataFrame, substring: str = CAPITAL) -> DataFrame:
    """Return reports whose municipality contains ``substring`` (case-insensitive, accent-sensitive)."""
    return reports.filter(contains_ignore_case("municipio", substring))


def audit_cleaning(reports: DataFrame) -> DataFrame:
    """Return one row of data quality metrics for the cleaning step.

    Counts rows read, removed and kept, nulls per required column, and retained rows with an invalid
    date or hour.
    """
    is_complete = all_present(REQUIRED_COLUMNS)
    metric_conditions = {
        "rows_removed": ~is_complete,
        "rows_kept": is_complete,
        **{f"null_{name}": F.isnull(name) for name in REQUIRED_COLUMNS},
        "kept_without_date": is_complete & F.isnull("fecha"),
        "kept_without_hour": is_complete & ~has_valid_hour().eqNullSafe(True),
    }
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in metric_conditions.items()
    )
    return enrich_reports(reports).agg(F.count("*").alias("rows_in"), *counts)


def log_cleaning_summary(reports: DataFrame) -> None:
    """Log the number of rows read, removed and kept. Only the required columns are scanned."""
    log_row_counts(*audit_cleaning(reports).select("rows_in", "rows_kept").first())


def log_row_counts(rows_read: int, rows_kept: int) -> None:
    """Log the row counts of the cleaning step."""
    log.info(
        "rows read: %d, removed: %d, kept: %d",
        rows_read,
        rows_read - rows_kept,
        rows_kept,
    )
