"""Batch job that builds exploratory reports, chart series and a summary from theft reports."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from atalaya.operators.cleaning import all_present
from atalaya.operators.frequency import count_by_facets
from atalaya.plans.incidents import reports
from atalaya.plans.incidents.deliveries import OPTIONAL_FIELDS, read_reports
from atalaya.plans.incidents.preparation import (
    REQUIRED_COLUMNS,
    clean_reports,
    enrich_reports,
    kept,
    log_row_counts,
)
from atalaya.schemas import CSV_LINE_SCHEMA, THEFT_REPORT_SCHEMA
from atalaya.sources import csv_files
from atalaya.sources.scratch import cached, materialize
from atalaya.sources.stored import overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchAnalysisResult:
    """Results of a batch run. The three DataFrames are read back from the run's output."""

    rows_read: int
    rows_removed: int
    rows_kept: int
    cleaned_schema: StructType
    reports: DataFrame
    charts: DataFrame
    summary: DataFrame

    def report(self, name: str) -> DataFrame:
        """Return the full, sorted report for a name in ``reports.REPORTS``."""
        return reports.select_report(self.reports, name)


def run_batch_analysis(
    spark: SparkSession, source_path: str, output_path: str, layout: str = "csv"
) -> BatchAnalysisResult:
    """Read, clean and enrich the reports at ``source_path``, and write results to ``output_path``.

    ``layout`` is one of ``deliveries.LAYOUTS``. The input is scanned once: incomplete and valid
    rows are counted together, and only those counts are cached. The ``reports`` and ``summary``
    tables and the files in ``charts`` overwrite any previous output. On failure, the cache is
    released, the exception propagates, and any table being written retains its previous rows.
    """
    return _analyze(read_reports(spark, source_path, layout), output_path)


class HeaderAnalysisResult(NamedTuple):
    """Batch analysis results, the underlying cleaned and enriched records, and rejected files."""

    analysis: BatchAnalysisResult
    records: DataFrame
    refused_files: DataFrame


def run_batch_by_header(
    spark: SparkSession, source_path: str, output_path: str, layout: str = "csv"
) -> HeaderAnalysisResult:
    """Run the batch job, resolving columns by name from each file's header.

    ``layout`` is ``csv`` or ``lines``. Files with no header, a duplicate field or a missing
    required field are logged and listed with the reason in the ``refused_files`` table. The
    remaining files are parsed once and written to the ``records`` table.
    """
    if layout not in ("csv", "lines"):
        raise ValueError(
            f"files of layout {layout!r} are not read by their own headers"
        )
    if layout == "csv":
        lines = csv_files.read_lines(spark, source_path)
    else:
        lines = spark.read.schema(CSV_LINE_SCHEMA).parquet(source_path)
    header_positions = materialize(
        csv_files.resolve_header_positions(
            lines, THEFT_REPORT_SCHEMA.names, OPTIONAL_FIELDS
        )
    )
    rejected_files = header_positions.filter("reason IS NOT NULL").select(
        "file_id", "reason"
    )
    if layout == "csv":
        rejected_files = rejected_files.join(
            csv_files.list_files(spark, source_path), "file_id"
        )
    rejected_files = overwrite_table(rejected_files, f"{output_path}/refused_files")
    for file in rejected_files.toLocalIterator():
        log.warning(
            "left out %s: it %s", getattr(file, "file_name", file.file_id), file.reason
        )
    parsed = csv_files.parse_lines_by_name(lines, header_positions, THEFT_REPORT_SCHEMA)
    records = overwrite_table(parsed, f"{output_path}/records")
    analysis = _analyze(records.select(THEFT_REPORT_SCHEMA.names), output_path)
    return HeaderAnalysisResult(analysis, clean_reports(records), rejected_files)


def _analyze(raw: DataFrame, output_path: str) -> BatchAnalysisResult:
    enriched = enrich_reports(raw)
    log.info(
        "cleaned table: %d columns\n%s",
        len(enriched.columns),
        enriched.schema.treeString(),
    )
    reports.log_previews(kept(enriched))
    flagged = enriched.withColumn("complete", all_present(REQUIRED_COLUMNS))
    facet_counts = count_by_facets(
        flagged, reports.FACETS, groups=["complete"], few_combinations=False
    )
    with cached(facet_counts):
        rows_read, rows_kept = _count_total_and_valid_rows(facet_counts)
        log_row_counts(rows_read, rows_kept)
        valid_counts = facet_counts.filter("complete").drop("complete")
        ranked = materialize(reports.rank_facets(valid_counts))
        return BatchAnalysisResult(
            rows_read=rows_read,
            rows_removed=rows_read - rows_kept,
            rows_kept=rows_kept,
            cleaned_schema=enriched.schema,
            reports=overwrite_table(
                reports.build_exploratory_reports(ranked),
                f"{output_path}/reports",
                ["report"],
            ),
            charts=reports.write_chart_series(
                reports.build_chart_series(ranked), output_path
            ),
            summary=overwrite_table(
                reports.build_summary(valid_counts), f"{output_path}/summary"
            ),
        )


def _count_total_and_valid_rows(facet_counts: DataFrame) -> tuple[int, int]:
    single_facet_counts = facet_counts.filter("facet = 'genero'")
    return single_facet_counts.selectExpr(
        "zeroifnull(sum(total))", "zeroifnull(sum(total) FILTER (WHERE complete))"
    ).first()
