"""Ranks, running totals and lags over groups that are too large for one task.

A plain window sorts a whole group in one task. These operators split the ordered rows into
contiguous *blocks*, process each block separately, and share only block summaries across the group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from atalaya.functions import ColumnOrName, as_column
from atalaya.operators.joins import null_safe_join
from atalaya.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``ordinal``.

    Spark applies the per-group limit before the shuffle, so this is safe for skewed groups.
    """
    ordinal = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("ordinal", ordinal).filter(F.col("ordinal") <= limit)


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName],
    groups: Sequence[str] = (),
    overall: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add cumulative sums through the current row (``running``) and group totals (``overall``)."""
    overall, block_keys = overall or {}, [*groups, "_block"]
    blocks = _assign_range_blocks(df, groups, order)
    block_totals = blocks.groupBy(block_keys).agg(
        *(F.sum(value).alias(name) for name, value in {**running, **overall}.items())
    )
    preceding_window = _cumulative_window(-1, groups, ["_block"])
    group_window = _cumulative_window(Window.unboundedFollowing, groups, ["_block"])
    carry_rows = block_totals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in running}
        | {name: F.sum(name).over(group_window) for name in overall}
    )
    values = {name: as_column(value) for name, value in running.items()}
    running_window = _cumulative_window(0, block_keys, ["_own", *order])
    return (
        _union_carry_rows(blocks.withColumns(values), carry_rows)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in (*running, *overall)}
        )
        .filter("_own")
        .drop("_block", "_own")
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    groups: Sequence[str] = (),
    overall: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add a one-based row number per group as ``ordinal``, plus any ``overall`` group totals."""
    numbered = with_running_totals(df, order, {"ordinal": F.lit(1)}, groups, overall)
    return numbered.withColumn("ordinal", F.col("ordinal").cast("int"))


def with_count_rank(
    df: DataFrame, groups: Sequence[str], count_col: str, name: str
) -> DataFrame:
    """Rank the rows of each group by ``count_col`` descending, handling ties like SQL ``RANK``.

    Only distinct counts are sorted, and counts that sum to n have fewer than sqrt(2n) distinct
    values.
    """
    tie_counts = df.groupBy(*groups, count_col).agg(F.count("*").alias("_ties"))
    num_preceding = F.sum("_ties").over(
        _cumulative_window(-1, groups, [F.desc(count_col)])
    )
    ranks = tie_counts.select(
        *groups, count_col, (F.zeroifnull(num_preceding) + 1).cast("int").alias(name)
    )
    return null_safe_join(df, ranks, [*groups, count_col])


def with_lag_values(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value: Column,
    names: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add ``value`` lagged by one row as ``names[0]``, by two rows as ``names[1]``, and so on.

    ``order`` must have no ties within a group. ``block`` assigns IDs to bounded ranges of
    consecutive rows. If omitted, evenly sized blocks are found by sampling, which costs an extra
    shuffle. Lags for the first rows of a block come from a second window over boundary rows only.
    """
    blocks = (
        _assign_range_blocks(df, groups, order)
        if block is None
        else df.withColumn("_block", block)
    )
    blocks = blocks.withColumn("_value", value)
    block_window = Window.partitionBy(*groups, "_block").orderBy(*order)
    group_window = Window.partitionBy(*groups).orderBy(*order)

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag("_value", offset).over(window)
            for offset, name in enumerate(names, 1)
        }

    boundary_flags = {
        "_head": F.lag("_block", len(names)).over(block_window).isNull(),
        "_tail": F.lead("_block", len(names)).over(block_window).isNull(),
    }
    lagged = blocks.withColumns(build_lags(block_window) | boundary_flags)
    head_rows = (
        lagged.filter("_head OR _tail")
        .withColumns(build_lags(group_window))
        .filter("_head")
    )
    return (
        lagged.filter("NOT _head")
        .unionByName(head_rows)
        .drop("_block", "_value", *boundary_flags)
    )


def with_preceding_max(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    block: Column,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, or null for its first row.

    ``block`` assigns ascending IDs to bounded ranges of consecutive rows.
    """
    blocks = df.withColumn("_block", block)
    block_keys = [*groups, "_block"]
    block_maxima = blocks.groupBy(block_keys).agg(F.max(value).alias(value))
    carry_rows = block_maxima.withColumn(
        value, F.max(value).over(_cumulative_window(-1, groups, ["_block"]))
    )
    return (
        _union_carry_rows(blocks, carry_rows)
        .withColumn(
            name,
            F.max(value).over(_cumulative_window(-1, block_keys, ["_own", *order])),
        )
        .filter("_own")
        .drop("_block", "_own")
    )


def _union_carry_rows(blocks: DataFrame, carry_rows: DataFrame) -> DataFrame:
    """Add a carry row to each block that summarizes earlier blocks; its null ``_own`` sorts first.

    A union reuses the block's shuffle, whereas a join would need a second one.
    """
    return blocks.withColumn("_own", F.lit(True)).unionByName(
        carry_rows, allowMissingColumns=True
    )


def _cumulative_window(
    frame_end: int, groups: Sequence[str], order: Sequence[ColumnOrName]
) -> WindowSpec:
    window = Window.partitionBy(*groups).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _assign_range_blocks(
    df: DataFrame, groups: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_block``.

    The result is materialized because range boundaries are sampled and would change if they were
    recomputed.
    """
    partitioned = df.repartitionByRange(*groups, *order)
    return materialize(partitioned.withColumn("_block", F.spark_partition_id()))
