"""Tests for duplicate row detection on large or skewed tables."""

from pyspark.sql import functions as F

from atalaya.operators.frequency import find_duplicate_rows
from tests.support import assert_same_rows, settings, stages_run


def test_peak_task_memory_does_not_grow_with_table_size(spark):
    def measure_peak_memory(num_rows: int) -> float:
        df = spark.range(0, num_rows, 1, 1).select(
            (F.col("id") % (num_rows - 2)).cast("string").alias("n")
        )
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}), stages_run(
            spark
        ) as stages:
            assert_same_rows(find_duplicate_rows(df).collect(), [("0", 2), ("1", 2)])
        return max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)

    assert measure_peak_memory(3_000_000) < 1.2 * measure_peak_memory(750_000)


def test_shuffle_into_many_partitions_does_not_buffer_entire_input_partition(spark):
    num_rows = 3_000_000
    df = spark.range(0, num_rows, 1, 1).select(
        F.nullif(F.col("id") % (num_rows - 50), F.lit(0)).alias("n")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "202"}), stages_run(
        spark
    ) as stages:
        duplicates = find_duplicate_rows(df).collect()
    assert_same_rows(duplicates, [(n or None, 2) for n in range(50)])
    large_shuffle_stages = [
        stage for stage in stages if stage.shuffleWriteRecords() > 100_000
    ]
    assert (
        sum(stage.shuffleWriteRecords() for stage in large_shuffle_stages) == num_rows
    )
    assert (
        max(stage.peakExecutionMemory() for stage in large_shuffle_stages)
        < 8 * num_rows
    )
    assert max(stage.numTasks() for stage in stages) > 200


def test_skewed_duplicates_are_aggregated_before_shuffle(spark):
    sparse_key = F.when(F.col("id") < 5, F.col("id") % 3)
    df = spark.range(1_000_000).select(sparse_key.alias("n"), F.lit("").alias("label"))
    with stages_run(spark) as stages:
        duplicates = find_duplicate_rows(df).collect()
    assert_same_rows(duplicates, [(None, "", 999_995), (0, "", 2), (1, "", 2)])
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 1000
