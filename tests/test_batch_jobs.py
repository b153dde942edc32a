"""Tests for batch job side effects: logging, writes, overwrites and cache cleanup."""

import gzip
import logging
import os
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from atalaya.plans.incidents import analysis, deliveries, queries, reports
from atalaya.schemas import CSV_FILE_SCHEMA, CSV_LINE_SCHEMA, THEFT_REPORT_SCHEMA
from atalaya.sources.csv_files import list_files, read_lines
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    write_csv_files,
)

RECORDS = [
    *["CENTRO,Bogotá,2024-01-14,07:30,MUJER,ADULTEZ,NAVAJA,URBANA,1"] * 3,
    *['COSTA,"PEÑÓN, EL",2024-01-15,23:00,HOMBRE,,NINGUNA,RURAL,5'] * 2,
    "COSTA,SOL,ayer,7:30,HOMBRE,,NINGUNA,URBANA,dos",
    "COSTA,,2024-01-15,12:00,HOMBRE,VEJEZ,NINGUNA,URBANA,1",
]


def write_csv_delivery(output_dir, records):
    return write_csv_files(
        output_dir, [(1, 0, text) for text in (odd_tables.CSV_HEADER, *records)]
    )


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, "atalaya")
    return caplog


def test_batch_job_produces_named_reports_and_overwrites_previous_output(
    spark, tmp_path, log
):
    output_dir = str(tmp_path / "not" / "there" / "yet")
    result = analysis.run_batch_analysis(
        spark, write_csv_delivery(tmp_path / "first", RECORDS), output_dir
    )
    assert (result.rows_read, result.rows_removed, result.rows_kept) == (7, 1, 6)
    assert "rows read: 7, removed: 1, kept: 6" in log.text
    assert "15 columns" in log.text and "franja_horaria: string" in log.text
    assert {name: collect_rows(result.report(name)) for name in reports.REPORTS} == {
        "overview": [(6,)],
        "departamento": [("CENTRO", 3), ("COSTA", 3)],
        "genero": [("HOMBRE", 3, 50.0), ("MUJER", 3, 50.0)],
        "grupo_etario": [("ADULTEZ", 3, 50.0), (None, 3, 50.0)],
        "arma_medio": [("NAVAJA", 3, 50.0), ("NINGUNA", 3, 50.0)],
        "zona": [("URBANA", 4, 66.67), ("RURAL", 2, 33.33)],
        "franja_horaria": [("MADRUGADA", 3, 50.0), ("MAÑANA", 3, 50.0)],
        "dia_semana": [(None, 1), (1, 3), (2, 2)],
        "municipio+departamento": [
            ("Bogotá", "CENTRO", 3),
            ("PEÑÓN, EL", "COSTA", 2),
            ("SOL", "COSTA", 1),
        ],
        "genero+arma_medio": [("HOMBRE", "NINGUNA", 3), ("MUJER", "NAVAJA", 3)],
    }
    assert ("capital", None, None, 3) in collect_rows(result.summary)
    partition_names = {
        partition.name for partition in Path(output_dir).glob("charts/*")
    }
    assert partition_names == {f"chart={name}" for name in reports.CHARTS.values()}

    analysis.run_batch_analysis(
        spark, write_csv_delivery(tmp_path / "second", RECORDS[:1]), output_dir
    )
    for read_parquet in (spark.read.parquet, pq.read_table):
        assert_same_rows(
            read_parquet(f"{output_dir}/charts"),
            [
                ("CENTRO", 1, 1, None, "top_departamentos"),
                ("MUJER", None, 1, 100.0, "distribucion_genero"),
                ("NAVAJA", 1, 1, None, "tipo_arma"),
                ("MAÑANA", 2, 1, None, "franja_horaria"),
            ],
        )
    analysis.run_batch_analysis(
        spark, write_csv_delivery(tmp_path / "third", []), output_dir
    )
    assert pq.read_table(f"{output_dir}/charts").num_rows == 0


def test_each_file_is_parsed_by_its_header_or_rejected_with_reason(
    spark, tmp_path, log
):
    reversed_header = (
        "zona,Notas,ARMA_MEDIO,grupo_etario,genero,hora_hecho,fecha_hecho,Municipio"
    )
    files = {
        1: [odd_tables.CSV_HEADER, RECORDS[0], RECORDS[-1]],
        2: [
            f'{reversed_header},"departamento"',
            'Z,"a, b",A,E,G,12:00,2024-01-15,"M, ""N""",D',
        ],
        3: [reversed_header, "Z,,A,E,G,12:00,2024-01-15,M"],
        4: [f"{odd_tables.CSV_HEADER},zona", RECORDS[0]],
    }
    lines = [
        (file_id, 0, text) for file_id, raw_lines in files.items() for text in raw_lines
    ]
    input_dir = write_csv_files(tmp_path / "inbox", lines)
    result, records_df, rejected_df = analysis.run_batch_by_header(
        spark, input_dir, str(tmp_path / "out")
    )
    reasons_df = rejected_df.select("file_name", "reason")
    assert_same_rows(
        reasons_df, [("3.csv", "lacks departamento"), ("4.csv", "repeats zona")]
    )
    assert "left out 3.csv: it lacks departamento" in log.text
    assert (result.rows_read, result.rows_removed, result.rows_kept) == (3, 1, 2)
    assert_same_rows(
        records_df.select(
            "departamento", "municipio", "zona", "cantidad", "franja_horaria"
        ),
        [
            ("CENTRO", "Bogotá", "URBANA", 1, "MAÑANA"),
            ("D", 'M, "N"', "Z", None, "TARDE"),
        ],
    )
    assert collect_rows(result.report("zona")) == [("URBANA", 1, 50.0), ("Z", 1, 50.0)]


def test_merge_does_not_reread_ingested_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table = deliveries.DeliveredReportsTable(spark, str(tmp_path / "table"))
    input_dir.mkdir()

    def write_and_merge(contents):
        for name, content in contents.items():
            (input_dir / name).write_bytes(content)
            os.utime(input_dir / name, (1, 1))
        input_path = str(input_dir)
        table.merge(
            list_files(spark, input_path), partial(read_lines, spark, input_path)
        )

    csv_bytes = f"{odd_tables.CSV_HEADER}\n{RECORDS[0]}\n".encode()
    write_and_merge({"a.csv.gz": gzip.compress(csv_bytes)})
    # Corrupt the already ingested file so that rereading it would fail.
    write_and_merge({"a.csv.gz": b"not compressed", "b.csv": csv_bytes})
    assert_same_rows(table.read().select("file_name"), [("a.csv.gz",), ("b.csv",)])


def test_batch_job_releases_cache_on_failure(spark, tmp_path):
    invalid_output_path = tmp_path / "a file"
    invalid_output_path.touch()
    with pytest.raises(Exception, match="a file"):
        analysis.run_batch_analysis(
            spark,
            write_csv_delivery(tmp_path / "in", RECORDS),
            str(invalid_output_path),
        )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_load_reports_logs_row_and_column_counts(spark, tmp_path, log):
    reports_df = deliveries.load_reports(
        spark, write_csv_delivery(tmp_path / "in", RECORDS), f"{tmp_path}/out"
    )
    assert reports_df.schema == THEFT_REPORT_SCHEMA
    assert "loaded 7 rows and 9 columns" in log.text


def test_cleaning_and_quick_look_log_counts_and_previews(spark, odd_folder, log):
    valid_count = queries.incident_clean_enrich(spark, odd_folder).count()
    queries.incident_quick_look(spark, odd_folder)
    counts, (_, pairs), (_, previews) = (record.args for record in log.records)
    assert counts == (512, 512 - valid_count, valid_count)
    assert [total for _, total in pairs] == [1] * 5
    assert [len(report) for report in previews] == [3] * 3


def test_validation_writes_each_record_once_with_audit_columns(spark, tmp_path):
    files_df = make_dataframe(spark, CSV_FILE_SCHEMA, odd_tables.make_csv_files())
    lines_df = make_dataframe(spark, CSV_LINE_SCHEMA, odd_tables.make_csv_lines())
    accepted_df, *other_dfs = deliveries.validate_deliveries(
        files_df, lines_df, str(tmp_path)
    )
    quarantined_rows, report = (df.collect() for df in other_dfs)
    assert {partition.name for partition in tmp_path.glob("*/part=*")} == {
        "part=accepted",
        "part=quarantine",
    }
    assert accepted_df.drop("file_id", "line_no").schema == THEFT_REPORT_SCHEMA
    assert (
        "b.csv",
        2,
        5,
        "COSTA,SOL,2024-02-29,23:59,MUJER,,,,dos",
        "bad_quantity",
    ) in quarantined_rows
    record_counts = Counter(
        (row.file_id, row.line_no)
        for row in (*accepted_df.collect(), *quarantined_rows)
    )
    assert (
        len(record_counts)
        == record_counts.total()
        == sum(file.records for file in report)
    )


def test_merge_handles_out_of_order_and_duplicate_deliveries(
    spark, tmp_path, odd_folder
):
    expected = collect_rows(queries.incident_delivery_upsert(spark, odd_folder))
    files = odd_tables.make_csv_files()
    lines_df = make_dataframe(spark, CSV_LINE_SCHEMA, odd_tables.make_csv_lines())
    for file_ids in ({5, 3, 4}, {1, 2, 3, 6, 7, 8}, {5, 4}):
        table = deliveries.DeliveredReportsTable(spark, str(tmp_path))
        table.merge(
            make_dataframe(
                spark, CSV_FILE_SCHEMA, [file for file in files if file[0] in file_ids]
            ),
            lines_df,
        )
    assert len(list(tmp_path.iterdir())) == 2
    assert_same_rows(table.read(), expected)

    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert {row.file_id for row in table.read().collect()} == {5, 3, 4}
    table.merge(make_dataframe(spark, CSV_FILE_SCHEMA, files), lines_df)
    table.compact()
    assert_same_rows(table.read(), expected)
