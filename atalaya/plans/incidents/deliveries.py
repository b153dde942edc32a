"""Ingestion of theft reports delivered as CSV files.

Deliveries are either plain files or two tables: file metadata (``schemas.CSV_FILE_SCHEMA``) and raw
lines (``schemas.CSV_LINE_SCHEMA``). ``list_files`` and ``read_lines`` build these from files.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atalaya.functions.temporal import is_clock_time, iso_date
from atalaya.functions.text import is_full_match, whole_number
from atalaya.operators.cleaning import all_present, first_failed_check
from atalaya.operators.frequency import count_by
from atalaya.operators.joins import lookup_join
from atalaya.operators.ordering import with_lag_values
from atalaya.plans.incidents.preparation import REQUIRED_COLUMNS, clean_reports
from atalaya.schemas import CSV_FILE_SCHEMA, CSV_LINE_SCHEMA, THEFT_REPORT_SCHEMA
from atalaya.sources import csv_files
from atalaya.sources.scratch import materialize
from atalaya.sources.stored import StoredTable, overwrite_table
from atalaya.streaming.feeds import Feed, upsert_feed

log = logging.getLogger(__name__)

LAYOUTS = ("csv", "csv-inferred", "lines", "parquet", "loaded", "merged")
REJECTION_REASONS = ("bad_width", "incomplete", "bad_date", "bad_time", "bad_quantity")
# No report uses this field, so headers may omit it.
OPTIONAL_FIELDS = ("cantidad",)

_LINE_KEY_COLUMNS = ("file_id", "line_no")


def read_reports(
    spark: SparkSession, source_path: str, layout: str = "csv"
) -> DataFrame:
    """Read the nine theft report columns from ``source_path``.

    ``csv`` reads CSV files and ``lines`` reads a Parquet table of raw lines; both map fields to the
    declared schema by position. ``csv-inferred`` reads CSV files by header name with inferred
    types. ``parquet`` reads a table of reports. ``loaded`` and ``merged`` read the tables written
    by ``load_reports`` and ``DeliveredReportsTable``, respectively.
    """
    match layout:
        case "csv":
            return csv_files.read_csv(spark, source_path, THEFT_REPORT_SCHEMA)
        case "csv-inferred":
            df = csv_files.read_csv_inferred(spark, source_path)
            return csv_files.select_by_name(df, THEFT_REPORT_SCHEMA, OPTIONAL_FIELDS)
        case "lines":
            return csv_files.parse_lines(
                spark.read.schema(CSV_LINE_SCHEMA).parquet(source_path),
                THEFT_REPORT_SCHEMA,
            )
        case "parquet":
            return spark.read.schema(THEFT_REPORT_SCHEMA).parquet(source_path)
        case "loaded":
            return (
                StoredTable.open(spark, source_path)
                .read()
                .select(THEFT_REPORT_SCHEMA.names)
            )
        case "merged":
            return (
                DeliveredReportsTable(spark, source_path)
                .read()
                .select(THEFT_REPORT_SCHEMA.names)
            )
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def load_reports(
    spark: SparkSession, source_path: str, output_path: str, layout: str = "csv"
) -> DataFrame:
    """Load the reports into a typed table at ``output_path``, log its size and return it."""
    table = overwrite_table(read_reports(spark, source_path, layout), output_path)
    log.info(
        "loaded %d rows and %d columns from %s",
        table.count(),
        len(table.columns),
        source_path,
    )
    return table


def classify_records(lines: DataFrame) -> DataFrame:
    """Split lines into string fields and set ``reason`` to the first failed check or ``accepted``.

    An empty date, time or quantity is valid.
    """
    failure_conditions = (
        ~F.col("right_width"),
        ~all_present(REQUIRED_COLUMNS),
        F.isnotnull("fecha_hecho") & F.isnull(iso_date("fecha_hecho")),
        ~is_clock_time("hora_hecho"),
        F.isnotnull("cantidad") & F.isnull(whole_number("cantidad")),
    )
    reason = first_failed_check(
        dict(zip(REJECTION_REASONS, failure_conditions, strict=True)), "accepted"
    )
    return csv_files.split_lines(lines, THEFT_REPORT_SCHEMA.names).withColumn(
        "reason", reason
    )


class ValidationResult(NamedTuple):
    """Typed valid records, quarantined records with raw text and reason, and a per-file report."""

    accepted: DataFrame
    quarantine: DataFrame
    report: DataFrame


def validate_deliveries(
    files: DataFrame, lines: DataFrame, output_path: str
) -> ValidationResult:
    """Validate the listed files against the declared schema and quarantine invalid records.

    The table at ``output_path`` is written in a single pass. Partition ``part=accepted`` holds
    valid records cast to the declared types, and ``part=quarantine`` holds invalid records with
    their file, line number, raw text and reason. The report's counts come from the written table.
    """
    records = classify_records(lookup_join(lines, files, ["file_id"]))
    classified = csv_files.cast_to_schema(records, THEFT_REPORT_SCHEMA).selectExpr(
        "file_name",
        *_LINE_KEY_COLUMNS,
        *THEFT_REPORT_SCHEMA.names,
        "IF(reason = 'accepted', NULL, line_text) AS line_text",
        "reason",
        "IF(reason = 'accepted', 'accepted', 'quarantine') AS part",
    )
    stored = overwrite_table(classified, output_path, partition_by=["part"])
    return ValidationResult(
        accepted=stored.filter("part = 'accepted'").select(
            *_LINE_KEY_COLUMNS, *THEFT_REPORT_SCHEMA.names
        ),
        quarantine=stored.filter("part = 'quarantine'").drop(
            "part", *THEFT_REPORT_SCHEMA.names
        ),
        report=_build_validation_report(files, lines, stored),
    )


def _build_validation_report(
    files: DataFrame, lines: DataFrame, classified: DataFrame
) -> DataFrame:
    matches_schema = is_full_match(
        "header", "(?i)" + ",".join(THEFT_REPORT_SCHEMA.names)
    )
    valid_headers = (
        csv_files.extract_headers(lines)
        .filter(matches_schema)
        .selectExpr("file_id", "'good_header'")
    )
    check_results = classified.select("file_id", "reason").union(valid_headers)
    statuses = (*REJECTION_REASONS, "accepted")
    counts = check_results.groupBy("file_id").agg(
        *(
            F.expr(f"count_if(reason = '{name}') AS {name}")
            for name in ("good_header", *statuses)
        )
    )
    return (
        files.join(counts, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "file_id",
            "file_name",
            "good_header > 0 AS header_ok",
            f"{' + '.join(statuses)} AS records",
            *statuses,
        )
    )


class DeliveredReportsTable:
    """A stored table of theft reports in which a redelivered file replaces its previous version.

    Each delivery's records are stored with a receipt, a marker row with a null line number. Both
    are written in one commit, so a file is replaced atomically, even if the new version is empty.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType(
            [*CSV_FILE_SCHEMA, CSV_LINE_SCHEMA["line_no"], *THEFT_REPORT_SCHEMA]
        )
        self._table = StoredTable(spark, path, schema)

    def merge(
        self, files: DataFrame, lines: DataFrame | Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert deliveries in any order, without parsing already stored or superseded ones.

        To avoid reading them too, pass ``lines`` as a function that returns the given files' lines.
        """
        incoming_files = files.select(CSV_FILE_SCHEMA.names)
        if self._table.next_instalment() == 0:
            new_files = materialize(_get_latest_deliveries(incoming_files))
        else:
            receipts = _get_receipts(self._table.read())
            latest = _get_latest_deliveries(incoming_files.union(receipts))
            new_files = materialize(
                latest.join(receipts, "file_id", "anti").select(CSV_FILE_SCHEMA.names)
            )
        if not new_files.isEmpty():
            new_lines = lookup_join(
                lines(new_files) if callable(lines) else lines, new_files, ["file_id"]
            )
            records = csv_files.parse_lines(
                new_lines, THEFT_REPORT_SCHEMA, [*CSV_FILE_SCHEMA.names, "line_no"]
            )
            self._table.write(records.unionByName(new_files, allowMissingColumns=True))

    def read(self) -> DataFrame:
        """Return the records from the latest delivery of each file name."""
        records = self._current().filter("line_no IS NOT NULL")
        return records.select(
            "file_name", *_LINE_KEY_COLUMNS, *THEFT_REPORT_SCHEMA.names
        )

    def compact(self) -> None:
        """Rewrite the table without superseded deliveries, which are otherwise filtered on read."""
        self._table.replace(self._current())

    def _current(self) -> DataFrame:
        stored = self._table.read()
        receipts = _get_receipts(stored)
        superseded = receipts.join(
            _get_latest_deliveries(receipts), "file_id", "anti"
        ).select("file_id")
        return lookup_join(stored, superseded, ["file_id"], "anti")


def diff_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return records whose occurrence count differs between consecutive deliveries of a file.

    Deliveries of a file name are ordered by arrival time, then ID. Records are compared on all nine
    fields with null-safe equality. Files delivered only once are not parsed.
    """
    pair_keys = ["file_name", "file_id", "prev_file_id"]
    order_by = ["received_at", "file_id"]
    pairs = with_lag_values(
        files, ["file_name"], order_by, F.col("file_id"), ["prev_file_id"]
    )
    paired_files = pairs.filter("prev_file_id IS NOT NULL").select(
        F.struct(*pair_keys).alias("compared"),
        F.explode(F.array("prev_file_id", "file_id")).alias("file_id"),
    )
    lines_to_compare = lookup_join(lines, paired_files, ["file_id"])
    return (
        csv_files.parse_lines(
            lines_to_compare, THEFT_REPORT_SCHEMA, ["file_id", "compared"]
        )
        .selectExpr(
            "compared.*",
            "file_id = compared.file_id AS is_after",
            *THEFT_REPORT_SCHEMA.names,
        )
        .groupBy(*pair_keys, *THEFT_REPORT_SCHEMA.names)
        .agg(
            F.count_if(~F.col("is_after")).alias("copies_before"),
            F.count_if("is_after").alias("copies_after"),
        )
        .filter("copies_before != copies_after")
    )


def monthly_counts_feed(reports: DataFrame, output_path: str) -> Feed:
    """Build a streaming feed that upserts the count of valid reports per department and month.

    State holds one count per department and month, so late-arriving reports are always counted.
    """
    keys = ["departamento", "anio", "mes"]
    counts = count_by(clean_reports(reports), keys, "total_hurtos")
    return upsert_feed("monthly_counts", counts, output_path, keys)


def _get_receipts(stored: DataFrame) -> DataFrame:
    return stored.filter("line_no IS NULL").select(CSV_FILE_SCHEMA.names)


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    latest = F.max(F.struct("received_at", "file_id")).alias("latest")
    return (
        deliveries.groupBy("file_name")
        .agg(latest)
        .select("latest.file_id", "file_name", "latest.received_at")
    )
