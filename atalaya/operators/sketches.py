"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.operators.frequency import count_by

# 2**14 HyperLogLog registers give a standard error of 0.8%; small counts are nearly exact.
_REGISTER_BITS = 14

# Number of intermediate tasks that merge per-task sketches before the final single-task merge.
_MERGE_TASKS = 256


def estimate_distinct_count(column: str) -> Column:
    """Estimate the number of distinct non-null values in a batch or streaming aggregation."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, _REGISTER_BITS))


def approx_distinct_cube(
    df: DataFrame, dimensions: Sequence[str], column: str
) -> DataFrame:
    """Compute the row count (``total``) and approximate ``distinct`` count per grouping set.

    Dimensions outside a grouping set are null. Only the finest-grained groups are sketched from
    rows; coarser groups union those sketches, so a value is counted once per group.
    """
    base_sketches = df.groupBy(*dimensions).agg(
        F.count("*").alias("total"),
        F.hll_sketch_agg(column, _REGISTER_BITS).alias("_sketch"),
    )
    cube = base_sketches.cube(*dimensions).agg(
        F.sum("total").alias("total"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("distinct"),
    )
    return cube.filter("total > 0")


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: Fraction, count_col: str
) -> DataFrame:
    """Return the key combinations found in at least ``min_share`` of the rows, with their counts.

    Counting all combinations would shuffle nearly every row. Instead, each task emits one
    Misra-Gries sketch of the key hashes, which has no false negatives, and a second scan counts
    only those candidates.
    """
    # The sketch error is at most 3.5 / max_tracked of the rows, here a quarter of min_share, so
    # every frequent hash is among the first `top_k`.
    max_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    hashed = df.select(*keys, F.xxhash64(*keys).alias("_hash"))
    sketches = hashed.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.expr(f"approx_top_k_accumulate(_hash, {max_tracked}) AS sketch"),
        F.count("*").alias("_rows"),
    )
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("_rows").alias("_rows"),
    )
    candidates = merged.selectExpr(
        "_rows", f"explode(approx_top_k_estimate(sketch, {top_k}).item) AS _hash"
    )
    counts = count_by(
        hashed.join(F.broadcast(candidates), "_hash"), [*keys, "_rows"], count_col
    )
    is_frequent = (
        F.col(count_col) * min_share.denominator >= F.col("_rows") * min_share.numerator
    )
    return counts.filter(is_frequent).drop("_rows")
