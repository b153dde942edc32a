"""Exact medians of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.operators.joins import (
    GROUP_ROWS_PER_TASK,
    lookup_join,
    split_skewed_groups,
)
from atalaya.operators.ordering import with_running_totals

# Median absolute deviation (MAD) of a normal distribution, in standard deviations. This equals the
# distance from its median to either quartile.
MAD_SCALE_FACTOR = 0.6745


def with_medians(
    df: DataFrame,
    groups: Sequence[str],
    medians: Mapping[str, Column],
    weight: str | None = None,
    rows_per_task: int = GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Add a column for each entry in ``medians`` with the per-group median of its expression.

    Expressions may reference earlier medians, and ``weight`` names an optional frequency column.
    For an even count, the median is the mean of the two middle values. Groups of up to
    ``rows_per_task`` rows share one shuffle for all their medians. Larger groups are never moved to
    a single task: their median is found from cumulative counts in a distributed histogram.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    non_skewed_df, skewed_df = split_skewed_groups(df, groups, rows_per_task)
    group_window = Window.partitionBy(*groups)
    for name, value in medians.items():
        non_skewed_df = non_skewed_df.withColumn(
            name, F.percentile(value, 0.5, frequency).over(group_window)
        )
        if skewed_df is not None:
            group_medians = _median_by_position(
                skewed_df, groups, value, frequency
            ).toDF(*groups, name)
            skewed_df = lookup_join(skewed_df, group_medians, groups, "left")
    return non_skewed_df if skewed_df is None else non_skewed_df.unionByName(skewed_df)


def _median_by_position(
    df: DataFrame, groups: Sequence[str], value: Column, frequency: Column
) -> DataFrame:
    histogram = (
        df.filter(value.isNotNull())
        .groupBy(*groups, value.alias("_value"))
        .agg(F.sum(frequency).alias("total"))
    )
    cumulative_counts = with_running_totals(
        histogram, ["_value"], {"through": "total"}, groups, overall={"size": "total"}
    )
    # Keep the value whose cumulative range contains the midpoint, or the two that border it.
    middle_values = cumulative_counts.filter(
        "size BETWEEN 2 * (through - total) AND 2 * through"
    )
    return middle_values.groupBy(*groups).agg(F.avg("_value"))
