import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from atalaya.sources import filesystem
from atalaya.sources.scratch import get_checkpoint_root, scratch_folder
from atalaya.sources.stored import StoredTable, overwrite_table
from tests.support import assert_same_rows, make_dataframe, get_physical_plan

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "a table"), StructType.fromDDL(SCHEMA), ["key"]
    )


def test_new_table_is_empty(spark, table):
    assert table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, table.path)


def test_empty_overwrite_clears_partitioned_table(spark, table):
    for rows in ([("a", 1)], []):
        assert_same_rows(
            overwrite_table(make_dataframe(spark, SCHEMA, rows), table.path, ["key"]),
            rows,
        )
        assert_same_rows(StoredTable.open(spark, table.path).read(), rows)


def test_upserts_and_deletes_use_null_safe_key_matching(spark, table):
    table.write(
        make_dataframe(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3), (None, 4)])
    )
    deletes_df = make_dataframe(spark, SCHEMA, [("a", 0), ("b", 0)])
    table.write(
        make_dataframe(spark, SCHEMA, [("a", None), (None, 5)]), removing=deletes_df
    )
    reopened_df = StoredTable.open(spark, table.path).read()
    assert_same_rows(reopened_df, [("a", None), ("c", 3), (None, 5)])
    assert "EqualTo(key,c)" in get_physical_plan(reopened_df.filter("key = 'c'"))


def test_read_prunes_day_partitions_and_keeps_null_dates(spark, tmp_path):
    timestamp_expr = (
        "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(int(nullif(id, 2))) AS at"
    )
    df = spark.range(-1, 3).selectExpr("id", timestamp_expr)
    table = StoredTable(spark, str(tmp_path), df.schema, ["at"], dated_by="at")
    for batch_df in (df, df.limit(0), df.filter("id = 1")):
        table.write(batch_df)
    assert_same_rows(table.read().select("id"), [(-1,), (0,), (1,), (2,)])
    assert_same_rows(table.read({-1, 1}).select("id"), [(-1,), (1,)])
    assert table.read(set()).isEmpty()
    assert re.search(
        r"PartitionFilters: \[.*epoch_day", get_physical_plan(table.read({1}))
    )


def test_write_is_idempotent_per_batch_id(spark, tmp_path):
    df = make_dataframe(spark, SCHEMA, [("a", 1)])
    table = StoredTable(spark, str(tmp_path), df.schema)
    for batch_id in (0, 0, 1, 0, 1):
        table.write(df, batch_id)
    assert_same_rows(table.read(), [("a", 1)] * 2)


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(make_dataframe(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS key", "int(1 div (3 - id)) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(make_dataframe(spark, SCHEMA, []))
    assert table.read().collect() == []


def test_compaction_preserves_upserts_and_deletes(spark, table):
    table.merge_count, table.retention_seconds, expected = 3, 0, {}
    for i in range(8):
        upsert_key = str(i % 5)
        delete_key = str((i + 2) % 7)
        expected.pop(delete_key, None)
        expected[upsert_key] = i
        upserts_df = make_dataframe(spark, SCHEMA, [(upsert_key, i)])
        table.write(
            upserts_df, removing=make_dataframe(spark, SCHEMA, [(delete_key, 0)])
        )
        assert_same_rows(table.read(), expected.items())
    assert len(list(Path(table.path).iterdir())) <= 5


def test_compacting_small_writes_does_not_rewrite_large_backfill(spark, table):
    table.merge_count, table.retention_seconds = 2, 0
    table.write(
        spark.range(40_000).selectExpr(
            "sha2(string(id), 256) AS key", "int(id) AS value"
        )
    )
    (backfill_dir,) = Path(table.path).iterdir()
    first_row_df = make_dataframe(spark, SCHEMA, table.read().take(1))
    table.write(make_dataframe(spark, SCHEMA, []), removing=first_row_df)
    for key in "ab":
        table.write(make_dataframe(spark, SCHEMA, [(key, 1)]))
    assert str(backfill_dir) not in table.obsolete_folders() and backfill_dir.exists()
    assert table.read().count() == 40_001


def test_similar_sized_folders_are_compacted_even_when_large(spark, table, monkeypatch):
    monkeypatch.setattr(filesystem, "size", lambda *_: 2**40)
    table.merge_count = 2
    for key in "ab":
        table.write(make_dataframe(spark, SCHEMA, [(key, 1)]))
    assert len(table.obsolete_folders()) == 2
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])


def test_obsolete_folders_from_previous_run_are_listed_but_not_deleted(spark, table):
    df = make_dataframe(spark, SCHEMA, [("a", 1)])
    overwrite_table(df, table.path)
    (previous_run_dir,) = Path(table.path).iterdir()
    table.retention_seconds = 0
    table.replace(df)
    table.replace(df)
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        previous_run_dir.name
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = scratch_folder(spark, "job")
    assert folder.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in folder


def test_cluster_requires_configured_checkpoint_dir():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=yarn_context, conf={}))
