"""Counts, percentages and rankings of categorical values.

Counts are partially aggregated before the shuffle, so a skewed category shuffles one row per task.
Null is treated as its own category.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.functions import ColumnOrName
from atalaya.functions.labels import index_to_label, label_to_index
from atalaya.functions.numeric import percent
from atalaya.operators.joins import null_safe_join
from atalaya.session import get_shuffle_partitions

# Target task size for duplicate detection, in rows or bytes of text, whichever is reached first.
_ROWS_PER_TASK = 400_000
_TEXT_BYTES_PER_TASK = 48 << 20
# Number of hash buckets used to detect heavily duplicated rows.
_HASH_BUCKETS = 1 << 15
# Spark streams shuffle writes for up to this many partitions. Above it, a task buffers its input.
_MAX_STREAMED_PARTITIONS = 200
# Maximum data a map task may buffer, as a multiple of the target task size.
_MAX_BUFFERED_SHARES = 4


def count_by(
    df: DataFrame, keys: Sequence[ColumnOrName], count_col: str = "total"
) -> DataFrame:
    """Count the rows for each combination of the keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def frequency_sort_order(keys: Sequence[str], count_col: str = "total") -> list[Column]:
    """Return the ranking sort order: count descending, then keys by code point, nulls last."""
    return [F.desc(count_col), *map(F.asc_nulls_last, keys)]


def ranked_counts(
    df: DataFrame, keys: Sequence[str], count_col: str = "total"
) -> DataFrame:
    """Return each key combination with its count, most frequent first."""
    return count_by(df, keys, count_col).orderBy(frequency_sort_order(keys, count_col))


def top_counts(
    df: DataFrame, keys: Sequence[str], limit: int, count_col: str = "total"
) -> DataFrame:
    """Return the ``limit`` most frequent key combinations without a full sort."""
    return ranked_counts(df, keys, count_col).limit(limit)


def count_in_label_order(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Count each label that occurs, sorted by its position in ``labels`` (``ordinal``)."""
    counts = count_by(df, [key]).withColumn("ordinal", label_to_index(key, labels))
    return counts.orderBy(F.asc_nulls_last("ordinal"))


def frequency_distribution(
    df: DataFrame, key: str, percent_col: str, decimals: int = 2
) -> DataFrame:
    """Return each value's ``total`` and its percentage of all rows, most frequent first."""
    counts = with_group_total(count_by(df, [key]), [], "_all")
    distribution = counts.select(
        key, "total", percent("total", "_all", decimals).alias(percent_col)
    )
    return distribution.orderBy(frequency_sort_order([key]))


def with_group_total(
    counts: DataFrame,
    groups: Sequence[str],
    output_col: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of ``total`` over the row's group in ``source``, which defaults to ``counts``.

    Empty ``groups`` gives the grand total. Avoids a window, which would put each group in one task.
    """
    totals = (
        (counts if source is None else source)
        .groupBy(*groups)
        .agg(F.sum("total").alias(output_col))
    )
    return (
        null_safe_join(counts, totals, groups)
        if groups
        else counts.withColumn(output_col, totals.scalar())
    )


def count_by_facets(
    df: DataFrame,
    facets: Mapping[str, Sequence[str]],
    groups: Sequence[str] = (),
    few_combinations: bool = True,
) -> DataFrame:
    """Count by several facets (named sets of columns) in a single pass.

    Returns ``groups``, ``facet``, the facet's values as strings in ``value_1``, ``value_2``, ...
    (null-padded to the widest facet) and ``total``. With ``few_combinations``, rows are
    pre-aggregated by all the columns together, and only those counts are replicated per facet.
    Disable it if a task would see nearly as many combinations as rows, since they would be shuffled.
    """
    width = max(1, *map(len, facets.values()))
    value_cols = [f"value_{position}" for position in range(1, width + 1)]
    stack_args = []
    for name, columns in facets.items():
        padded = [f"`{column}`" for column in columns] + ["NULL"] * (
            width - len(columns)
        )
        stack_args += [F.lit(name), *(F.expr(f"string({column})") for column in padded)]
    input_cols = list(dict.fromkeys(chain(groups, *facets.values())))
    weighted = (
        count_by(df, input_cols)
        if few_combinations
        else df.selectExpr(*input_cols, "1L AS total")
    )
    stacked = F.stack(F.lit(len(facets)), *stack_args).alias("facet", *value_cols)
    return (
        weighted.select(*groups, stacked, "total")
        .groupBy(*groups, "facet", *value_cols)
        .agg(F.sum("total").alias("total"))
    )


def find_duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the rows that occur more than once, each with its occurrence count.

    Most rows are unique, so map-side aggregation would hold a task's whole input in memory without
    reducing the shuffle. Rows are repartitioned first, with a partition count that scales with the
    table. Only the few skewed hash buckets that are too large for one task are aggregated map-side.
    If a map task would buffer too many rows, the buckets are shuffled in several passes.
    """
    columns = [df[position] for position in range(len(df.columns))]
    bucket = F.pmod(F.xxhash64(*columns), F.lit(_HASH_BUCKETS))
    string_cols = (
        column for column, (_, dtype) in zip(columns, df.dtypes) if dtype == "string"
    )
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(col)) for col in string_cols),
        F.lit(0).cast("bigint"),
    )
    bucket_stats = df.groupBy(bucket).agg(F.count("*"), F.sum(row_bytes)).collect()
    num_rows, text_bytes = (sum(row[field] for row in bucket_stats) for field in (1, 2))
    required_tasks = math.ceil(
        max(num_rows / _ROWS_PER_TASK, text_bytes / _TEXT_BYTES_PER_TASK)
    )
    num_partitions = max(required_tasks, get_shuffle_partitions(df.sparkSession))
    skewed_buckets = [
        index
        for index, count, _ in bucket_stats
        if count > num_rows / _HASH_BUCKETS + _ROWS_PER_TASK
    ]
    num_passes = _count_shuffle_passes(df, required_tasks, num_partitions)
    subsets = [df.filter(bucket.isin(skewed_buckets))]
    non_skewed_df = df.filter(~bucket.isin(skewed_buckets))
    for index in range(num_passes):
        pass_df = (
            non_skewed_df.filter(bucket % num_passes == index)
            if num_passes > 1
            else non_skewed_df
        )
        # Vary the partition count: a union would merge the partitions of passes with equal counts.
        subsets.append(
            pass_df.repartition(
                math.ceil(num_partitions / num_passes) - index % 2, *columns
            )
        )
    counts = (count_by(subset, df.columns, count_col) for subset in subsets)
    return reduce(DataFrame.union, counts).filter(F.col(count_col) > 1)


def _count_shuffle_passes(
    df: DataFrame, required_tasks: int, num_partitions: int
) -> int:
    """Return the fewest passes that let shuffle writes stream or stay within the buffer limit.

    ``required_tasks`` is the data size as a multiple of the target task size. Buffering depends on
    the largest input partition, regardless of how many partitions the table has.
    """
    if (
        num_partitions <= _MAX_STREAMED_PARTITIONS
        or required_tasks <= _MAX_BUFFERED_SHARES
    ):
        return 1
    partition_sizes = count_by(df, [F.spark_partition_id()])
    max_fraction = partition_sizes.agg(F.max("total") / F.sum("total")).first()[0]
    return math.ceil(
        min(
            num_partitions / _MAX_STREAMED_PARTITIONS,
            max_fraction * required_tasks / _MAX_BUFFERED_SHARES,
        )
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row with ``total_rows``, ``total_columns`` and ``columns`` (names and types)."""
    return df.agg(
        F.count("*").alias("total_rows"),
        F.lit(len(df.columns)).alias("total_columns"),
        F.lit(", ".join(map(" ".join, df.dtypes))).alias("columns"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count, exact distinct count and mode."""
    names, types = zip(*df.dtypes, strict=True)
    string_df = df.select(*(F.col(name).cast("string") for name in names))
    counts = count_by(
        string_df.unpivot([], names, "column_name", "value"), ["column_name", "value"]
    )
    # Add a zero-count row per column so that every column appears even if the table is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(names))).alias("column_name"), F.col("id").alias("total")
    )
    is_not_null = F.isnotnull("value")
    most_frequent = F.min(
        F.when(is_not_null, F.struct(F.negative("total").alias("rarity"), "value"))
    )
    ordinal = label_to_index("column_name", names)
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            ordinal.alias("ordinal"),
            index_to_label(ordinal, types).alias("data_type"),
            F.sum("total").alias("total_rows"),
            F.sum(F.when(~is_not_null, F.col("total"))).alias("null_rows"),
            F.count("value").alias("distinct_values"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_rows"),
        )
    )
