"""Tests that compare sketch estimates and samples with exact results."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from atalaya.operators.sampling import stratified_sample
from atalaya.operators.sketches import approx_distinct_cube, find_heavy_hitters
from atalaya.plans.catalogue import named_queries
from tests.support import assert_same_rows, run_reference_sql, collect_rows

QUERIES = named_queries()


def assert_close_counts(actual, expected, relative_error):
    """Assert that groups and exact counts match and last-column estimates are within tolerance."""
    estimates = {row[:-1]: row[-1] for row in collect_rows(actual)}
    assert_same_rows(estimates, [row[:-1] for row in expected])
    for *group, exact_count in expected:
        assert abs(estimates[tuple(group)] - exact_count) <= (
            max(2, relative_error * exact_count) if exact_count else 0
        )


def test_active_sensors_per_department_and_day(spark, data_dir):
    query = """
        SELECT
            ['department_day', 'department', 'day', 'all'][grouping(departamento, fecha) + 1],
            departamento, fecha, count(*), count(DISTINCT sensor_id)
        FROM (SELECT *, make_timestamp(event_epoch * 1000000)::DATE AS fecha FROM sensor_readings)
        WHERE sensor_id IS NOT NULL AND departamento IS NOT NULL AND fecha IS NOT NULL
        GROUP BY CUBE (departamento, fecha)
    """
    actual = QUERIES["approx_active_sensors"](spark, data_dir)
    assert_close_counts(actual, run_reference_sql(data_dir, query), 0.05)


def test_active_sensors_per_minute(spark, data_dir):
    query = """
        SELECT window_start, tipo_evento, count(*), count(DISTINCT sensor_id)
        FROM decoded_messages GROUP BY ALL
    """
    actual = QUERIES["stream_approx_active_sensors"](spark, data_dir)
    assert_close_counts(actual, run_reference_sql(data_dir, query), 0.1)


def test_approx_distinct_counts_are_accurate_for_large_overlapping_groups(spark):
    df = spark.range(600_000).selectExpr(
        "id div 300000 AS half", "id % 400000 AS value"
    )
    expected = [(0, 300_000, 300_000), (1, 300_000, 300_000), (None, 600_000, 400_000)]
    assert_close_counts(approx_distinct_cube(df, ["half"], "value"), expected, 0.03)


def test_climate_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    query = """
        SELECT departamento, measure, list(value)
        FROM (UNPIVOT sensor_readings ON temperatura, humedad INTO NAME measure VALUE value)
        GROUP BY ALL
    """
    values_by_group = {row[:2]: row[2] for row in run_reference_sql(data_dir, query)}
    actual = collect_rows(QUERIES["approx_climate_quantiles"](spark, data_dir))
    assert_same_rows([row[:2] for row in actual], values_by_group)
    for department, measure, n, *estimates in actual:
        values = values_by_group[department, measure]
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * n
            assert sum(value <= estimate for value in values) >= (quantile - 0.01) * n


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 100 < 5 THEN -(id % 100) WHEN id < 2500 THEN NULL ELSE id END AS item"
    df = spark.range(0, 200_000, 1, 20).selectExpr(item_expr)
    expected = [(-remainder, 2000) for remainder in range(5)] + [(None, 2375)]
    assert_same_rows(
        find_heavy_hitters(df, ["item"], Fraction(1, 100), "total"), expected
    )


def test_sampling_probability_is_independent_of_category_frequency(spark):
    df = spark.range(20_000).selectExpr("id div 10 AS stratum", "id % 10 AS seat")
    df = df.selectExpr("*", "IF(seat = 0, 'rare', IF(seat < 8, 'usual', NULL)) AS kind")
    sampled_rows = stratified_sample(
        df, ["stratum"], 3, F.col("seat"), ["kind"]
    ).collect()
    assert set(Counter(row.stratum for row in sampled_rows).values()) == {3}
    sample_counts = Counter(row.seat for row in sampled_rows)
    assert all(
        sample_counts[position] == pytest.approx(600, abs=80) for position in range(10)
    )
