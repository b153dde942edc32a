"""Test skew-handling operators against plain Python, with thresholds low enough to split groups."""

import random
import statistics
from itertools import accumulate, groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from atalaya.functions.numeric import floor_div
from atalaya.operators import joins, medians, ordering
from tests.support import assert_same_rows, make_dataframe, get_physical_plan

SCHEMA = "key string, position bigint, value bigint"


def generate_rows(count=300):
    rng = random.Random(7)
    keys = ["hot", "hot", "hot", "hot", "a", "b", None]
    positions = rng.sample(range(-300, 700), count)
    rows = [(rng.choice(keys), position, rng.randrange(20)) for position in positions]
    return [*rows, ("single", 0, 5), ("pair", 0, 1), ("pair", 900, 4)]


def get_sorted_groups():
    rows = sorted(generate_rows(), key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(rows, itemgetter(0))]


@pytest.fixture
def rows(spark):
    return make_dataframe(spark, SCHEMA, generate_rows())


def test_running_totals_carry_across_blocks(rows, as_if_large):
    actual = ordering.with_running_totals(
        rows, ["position"], {"so_far": "value"}, ["key"], {"all": "value"}
    )
    expected = [
        (*row, running_total, sum(value for *_, value in group))
        for group in get_sorted_groups()
        for row, running_total in zip(group, accumulate(value for *_, value in group))
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("block_width", [None, 1, 9, 200])
def test_lag_values_carry_across_short_and_empty_blocks(rows, as_if_large, block_width):
    block = block_width and floor_div("position", block_width)
    lag_columns = ["one_back", "two_back"]
    actual = ordering.with_lag_values(
        rows, ["key"], ["position"], F.col("value"), lag_columns, block
    )
    expected = []
    for group in get_sorted_groups():
        values = [None, None, *(value for *_, value in group)]
        expected += [
            (*row, values[index + 1], values[index]) for index, row in enumerate(group)
        ]
    assert_same_rows(actual, expected)


def test_preceding_max_carries_across_blocks(rows):
    block = floor_div("position", 9)
    actual = ordering.with_preceding_max(
        rows, ["key"], ["position"], "value", "seen", block
    )
    expected = [
        (*row, max((value for *_, value in group[:index]), default=None))
        for group in get_sorted_groups()
        for index, row in enumerate(group)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("rows_per_task", [0, 100])
def test_medians_of_skewed_groups_are_exact(rows, as_if_large, rows_per_task):
    median_exprs = {
        "median": F.col("value"),
        "spread": F.expr("abs(position - median)"),
    }
    actual = medians.with_medians(
        rows, ["key"], median_exprs, rows_per_task=rows_per_task
    )
    expected = []
    for group in get_sorted_groups():
        median = statistics.median(value for *_, value in group)
        spread = statistics.median(abs(position - median) for _, position, _ in group)
        expected += [(*row, float(median), float(spread)) for row in group]
    assert_same_rows(actual, expected)


def test_weighted_medians_treat_weights_as_frequencies(rows):
    weighted_df = rows.withColumn("value", F.col("value") + 1)
    median_exprs = {"median": F.col("position")}
    actual = medians.with_medians(
        weighted_df, ["key"], median_exprs, weight="value", rows_per_task=100
    )
    expected = [
        (
            group[0][0],
            float(statistics.median(p for _, p, n in group for _ in range(n + 1))),
        )
        for group in get_sorted_groups()
    ]
    assert_same_rows(actual.select("key", "median").distinct(), expected)


def test_lookup_join_broadcasts_small_table_without_shuffle(spark, rows):
    lookup_df = make_dataframe(spark, "key string, label int", [("hot", 1)])
    plan = get_physical_plan(joins.lookup_join(rows, lookup_df, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, as_if_large, how):
    lookup_df = make_dataframe(
        spark, "key string, label int", [("hot", 1), ("hot", 2), (None, 3), ("z", 4)]
    )
    actual = joins.lookup_join(rows, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(actual)
    assert_same_rows(actual, joins.null_safe_join(rows, lookup_df, ["key"], how))


def test_salted_join_distributes_identical_rows_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 9000, 1, 16).selectExpr("IF(id % 10 = 0, id, 0) AS key")
    joined_df = joins.lookup_join(skewed_df, spark.range(9000).toDF("key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 4500


@pytest.mark.parametrize("tolerance", [0, 7])
def test_as_of_join_matches_latest_row_within_tolerance(spark, rows, tolerance):
    events = [
        (key, position)
        for key in ("hot", "a", "none")
        for position in range(-320, 720, 3)
    ]
    actual = joins.as_of_join(
        make_dataframe(spark, "key string, position bigint", events),
        rows,
        ["key"],
        "position",
        tolerance,
    )
    history, expected = generate_rows(), []
    for key, position in events:
        candidates = [
            row[1:]
            for row in history
            if row[0] == key and 0 <= position - row[1] <= tolerance
        ]
        expected += [(key, position, *max(candidates))] if candidates else []
    assert_same_rows(actual.selectExpr("key", "position AS at", "latest.*"), expected)
