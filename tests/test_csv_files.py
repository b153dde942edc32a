"""Tests for parsing CSV from files and DataFrames of lines. Malformed lines are synthetic."""

from datetime import date, timedelta

import pytest

from atalaya.plans.incidents.deliveries import read_reports
from atalaya.plans.incidents.preparation import clean_reports, enrich_reports
from atalaya.schemas import CSV_LINE_SCHEMA, THEFT_REPORT_SCHEMA
from atalaya.sources import csv_files
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_rows,
    settings,
    write_csv_files,
)


def make_csv_lines_df(spark, *raw_lines):
    return make_dataframe(
        spark,
        CSV_LINE_SCHEMA,
        [(1, line_no, text) for line_no, text in enumerate(raw_lines, 1)],
    )


def test_records_round_trip_through_csv(spark):
    records = odd_tables.theft_reports(60)
    lines_df = make_csv_lines_df(
        spark, "any header", *map(odd_tables.csv_line, records)
    )
    expected = [
        [None if value == "" else value for value in record] for record in records
    ]
    assert_same_rows(csv_files.parse_lines(lines_df, THEFT_REPORT_SCHEMA), expected)


def test_read_csv_matches_parse_lines(spark, tmp_path):
    lines = odd_tables.make_csv_lines()
    csv_df = csv_files.read_csv(
        spark, write_csv_files(tmp_path, lines), THEFT_REPORT_SCHEMA
    )
    assert csv_df.schema == THEFT_REPORT_SCHEMA
    assert_same_rows(
        csv_df,
        csv_files.parse_lines(
            make_dataframe(spark, CSV_LINE_SCHEMA, lines), THEFT_REPORT_SCHEMA
        ),
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path, as_if_large):
    input_lines = odd_tables.make_csv_lines()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = csv_files.read_lines(spark, write_csv_files(tmp_path, input_lines))
    files_df = csv_files.list_files(spark, str(tmp_path))
    actual = files_df.join(lines_df, "file_id").select(
        "file_name", "line_no", "line_text"
    )
    expected = [
        (f"{file_id}.csv", line_no, text.removeprefix("\N{BYTE ORDER MARK}"))
        for file_id, line_no, text in input_lines
    ]
    assert_same_rows(actual, expected)


def test_line_numbering_does_not_shuffle_text(spark, tmp_path):
    lines_df = csv_files.read_lines(
        spark, write_csv_files(tmp_path, odd_tables.make_csv_lines())
    )
    assert "partitioning(" not in get_physical_plan(lines_df)


def test_inferred_csv_resolves_columns_by_name_ignoring_order_and_extras(
    spark, tmp_path
):
    def write_and_read(dir_name, *files):
        lines = [
            (file_id, 0, text)
            for file_id, raw_lines in enumerate(files)
            for text in raw_lines
        ]
        return read_reports(
            spark, write_csv_files(tmp_path / dir_name, lines), "csv-inferred"
        )

    header = ",".join(
        ["MUNICIPIO", "Departamento", "nota.1", *THEFT_REPORT_SCHEMA.names[2:-1]]
    )
    reordered_csv = [header, "CALI,VALLE,x,ayer,pronto,G,E,A,Z"]
    assert collect_rows(write_and_read("one", reordered_csv)) == [
        ("VALLE", "CALI", "ayer", "pronto", *"GEAZ", None)
    ]
    with pytest.raises(ValueError, match="one column named zona"):
        write_and_read("lacking", [header.removesuffix(",zona")])
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        write_and_read(
            "mixed",
            reordered_csv,
            [odd_tables.CSV_HEADER, "VALLE,CALI,ayer,pronto,G,E,A,Z,1"],
        )


def test_malformed_quotes_and_long_fields_do_not_drop_records(spark):
    long_text = 'a "b", c' * 20_000
    lines_df = make_csv_lines_df(
        spark, "a,b", '"open,x', 'x"y,"z"z', odd_tables.csv_line((long_text, "1"))
    )
    records = collect_rows(csv_files.split_lines(lines_df, ["a", "b"]).select("a", "b"))
    assert len(records) == 3
    assert (long_text, "1") in records
    assert csv_files.infer_types(lines_df).first().records == 3


def test_csv_loads_with_inferred_schema(spark, tmp_path):
    raw_lines = [
        "\N{BYTE ORDER MARK}n,big,x.y,day,clock,text,unused",
        '+1,1,1,2024-02-29,"07:30",2023-02-29,',
        ",2147483648,-1.5,,23:59,7",
    ]
    expected = [
        (1, 1, 1.0, date(2024, 2, 29), timedelta(hours=7.5), "2023-02-29", None),
        (None, 2**31, -1.5, None, timedelta(minutes=1439), "7", None),
    ]
    lines_df = make_csv_lines_df(spark, *raw_lines)
    inferred_types = csv_files.infer_types(lines_df).orderBy("ordinal").collect()
    type_names = [row.inferred_type for row in inferred_types]
    assert type_names == ["int", "bigint", "double", "date", "time", "string", "string"]
    for df in (
        csv_files.read_csv_inferred(
            spark, write_csv_files(tmp_path, collect_rows(lines_df))
        ),
        csv_files.parse_lines_inferred(lines_df, file_id=1),
    ):
        assert df.columns == [row.column_name for row in inferred_types]
        assert_same_rows(df, expected)
    with pytest.raises(ValueError, match="no header"):
        csv_files.parse_lines_inferred(lines_df, file_id=2)


def test_schema_inference_preserves_hour_of_day(spark, tmp_path):
    times = ["05:59", "06:00", "12:00", "21:59", "22:00"]
    raw_lines = [
        odd_tables.CSV_HEADER,
        *(f"D,M,2024-01-14,{time},G,E,A,Z,1" for time in times),
    ]
    input_dir = write_csv_files(
        tmp_path, collect_rows(make_csv_lines_df(spark, *raw_lines))
    )
    bands = ["MADRUGADA", "MAÑANA", "TARDE", "NOCHE", "MADRUGADA"]
    for reports_df in (
        read_reports(spark, input_dir, "csv"),
        read_reports(spark, input_dir, "csv-inferred"),
        spark.read.csv(input_dir, header=True, inferSchema=True).toDF(
            *THEFT_REPORT_SCHEMA.names
        ),
    ):
        actual = clean_reports(reports_df).select(
            "dia_semana", "hora_int", "franja_horaria"
        )
        assert collect_rows(actual) == [
            (1, int(time[:2]), band) for time, band in zip(times, bands)
        ]


def test_invalid_hours_use_configured_unknown_band(spark):
    reports_df = make_dataframe(
        spark,
        THEFT_REPORT_SCHEMA,
        [{"hora_hecho": t} for t in ("23:00", "24:00", "7:30")],
    )
    bands_df = enrich_reports(reports_df, unknown_band="SIN HORA").select(
        "franja_horaria"
    )
    assert collect_rows(bands_df) == [("MADRUGADA",), ("SIN HORA",), ("SIN HORA",)]
