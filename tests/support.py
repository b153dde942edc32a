"""Test helpers for building small tables and comparing results."""

import itertools
import json
import math
import os
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atalaya import schemas
from atalaya.plans.catalogue import with_shared_ctes

START = datetime(2024, 12, 20, 18)

# Disable automatic broadcasts and partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may use the library's shared CTEs."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(query)).fetchall()


def make_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Mappings may omit columns."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Build a DataFrame from rows in any format accepted by ``make_arrow_table``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write the tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_csv_files(output_dir: Path, lines: Iterable[tuple[int, int, str]]) -> str:
    """Write ``(file_id, line_no, line_text)`` rows to one CSV file per file ID."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for file_id, _, text in lines:
        with open(output_dir / f"{file_id}.csv", "a", encoding="utf-8") as file:
            print(text, file=file)
    return str(output_dir)


def at(seconds: float) -> datetime:
    """Return the record timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_message(
    offset: int, seconds: float, value: bytes | None = b"", **payload
) -> dict:
    """Build a message on partition 0 holding ``payload`` as JSON if given, otherwise ``value``."""
    key = payload.get("tipo_evento")
    return {
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_key": key.encode() if key else None,
        "msg_value": json.dumps(payload).encode() if payload else value,
        "kafka_timestamp": at(seconds),
    }


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return list(map(tuple, result))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding errors."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: pa.Table, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over ``data_dir``."""
    expected = pa.table(connect_duckdb(data_dir).sql(query))
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages.extend(map(jvm_context.statusStore().lastStageAttempt, stage_ids))


@contextmanager
def side_by_side(
    spark: SparkSession, work: Callable, cases: Iterable
) -> Iterator[dict]:
    """Run ``work(session, case)`` concurrently in separate sessions and yield futures by case.

    Jobs on small tables mostly wait for the scheduler, so running them concurrently saves minutes.
    """
    pool = ThreadPoolExecutor(min(8, os.cpu_count()))
    try:
        yield {case: pool.submit(work, spark.newSession(), case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_cases(request: pytest.FixtureRequest) -> list:
    """Return the ``case`` parameter of each selected test that uses the requesting fixture."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return [item.callspec.params["case"] for item in test_items]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle map output, with exponential backoff so jobs can finish."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def unregister_map_outputs() -> None:
        for iteration in itertools.count():
            if stop_event.wait(0.15 * 1.25**iteration):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
