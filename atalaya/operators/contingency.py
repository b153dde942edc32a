"""Categorical analysis: contingency tables, association measures, subtotals and rule mining."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.numeric import decimal_product, percent
from atalaya.operators.frequency import count_by, count_by_facets, with_group_total
from atalaya.operators.joins import null_safe_join
from atalaya.sources.scratch import materialize


def build_contingency_table(df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Build the contingency table of two columns, including empty cells and marginal totals.

    Each cell has ``total``, ``row_total``, ``column_total`` and the ``expected`` count under
    independence. Only distinct labels are cross-joined, never input rows. Row labels are hashed
    into as many buckets as there are labels and each column label is replicated to every bucket,
    so neither set of labels has to fit in one task.
    """
    counts = materialize(count_by(df, [row_key, column_key]))
    row_totals = counts.groupBy(row_key).agg(F.sum("total").alias("row_total"))
    column_totals = counts.groupBy(column_key).agg(F.sum("total").alias("column_total"))
    num_labels, grand_total = row_totals.agg(F.count("*"), F.sum("row_total")).first()
    num_buckets = max(num_labels, 1)
    replicated = column_totals.selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS _strip"
    )
    cells = replicated.join(
        row_totals.withColumn("_strip", F.pmod(F.hash(row_key), F.lit(num_buckets))),
        "_strip",
    )
    expected = (
        F.col("row_total").cast("double") * F.col("column_total") / (grand_total or 1)
    )
    return null_safe_join(cells, counts, [row_key, column_key], "left").select(
        row_key,
        column_key,
        F.zeroifnull("total").alias("total"),
        "row_total",
        "column_total",
        expected.alias("expected"),
    )


def compute_associations(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each pair of attributes in a single scan.

    Empty cells are never materialized. Each contributes its expected count to the statistic, and
    those counts sum to the grand total minus the expected counts of the non-empty cells.
    """
    pairs = {f"{a} {b}": (a, b) for a, b in combinations(sorted(attributes), 2)}
    counts = materialize(count_by_facets(df, pairs))
    cells = counts
    for side, value_col in (("a", "value_1"), ("b", "value_2")):
        marginals = counts.groupBy("facet", value_col).agg(
            F.sum("total").alias(f"total_{side}"), F.count("*").alias(f"cells_{side}")
        )
        cells = null_safe_join(cells, marginals, ["facet", value_col])
    num_rows = (counts.agg(F.sum("total")).first()[0] or 0) // len(pairs)
    sample_size = F.lit(num_rows or 1)
    marginal_product = decimal_product("total_a", "total_b")
    expected = marginal_product.cast("double") / sample_size
    empty_cell_term = (
        decimal_product(sample_size, sample_size) - F.sum(marginal_product)
    ).cast("double") / sample_size
    statistics = cells.groupBy("facet").agg(
        (F.sum((F.col("total") - expected) ** 2 / expected) + empty_cell_term).alias(
            "chi_square"
        ),
        # The reciprocals sum to 1 per value, which counts distinct values without another shuffle.
        *(
            (F.round(F.sum(1 / F.col(f"cells_{side}"))).cast("long") - 1).alias(
                f"free_{side}"
            )
            for side in "ab"
        ),
    )
    cramers_v_squared = F.try_divide(
        F.col("chi_square") / sample_size, F.least("free_a", "free_b")
    )
    return statistics.select(
        F.substring_index("facet", " ", 1).alias("attribute_a"),
        F.substring_index("facet", " ", -1).alias("attribute_b"),
        "chi_square",
        (F.col("free_a") * F.col("free_b")).alias("degrees_of_freedom"),
        F.sqrt(cramers_v_squared).alias("cramers_v"),
    )


def cube_shares(df: DataFrame, dimensions: Sequence[str], share_col: str) -> DataFrame:
    """Compute counts and percentages for every subset of the dimensions, named in ``grouped_by``.

    The cube runs on pre-aggregated counts to avoid replicating each input row per grouping set.
    """
    counts = count_by(df, dimensions)
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    cube = counts.cube(*dimensions).agg(
        grouped_by.alias("grouped_by"), F.sum("total").alias("total")
    )
    return with_group_total(cube, [], "_all", source=counts).select(
        "grouped_by", *dimensions, "total", percent("total", "_all").alias(share_col)
    )


def rollup_shares(
    df: DataFrame, levels: Sequence[str], amount_col: str, share_col: str
) -> DataFrame:
    """Compute counts and sums of ``amount_col`` at each ``depth`` of a hierarchy.

    Depth 0 is the grand total. ``share_col`` holds each count as a percentage of its parent's.
    """
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    leaf_aggs = F.count("*").alias("total"), F.sum(amount_col).alias(
        f"{amount_col}_total"
    )
    leaf_totals = df.groupBy(*levels).agg(*leaf_aggs)
    rollup_aggs = (
        F.sum(name).alias(name) for name in leaf_totals.columns[len(levels) :]
    )
    groups = materialize(
        leaf_totals.rollup(*levels).agg(depth, *rollup_aggs).filter("total > 0")
    )
    join_keys = [f"_parent_{name}" for name in ("depth", *levels)]
    parent_depth = F.greatest(F.col("depth") - 1, F.lit(0))
    parent_values = [
        F.when(parent_depth > index, F.col(name)) for index, name in enumerate(levels)
    ]
    children = groups.withColumns(
        dict(zip(join_keys, [parent_depth, *parent_values], strict=True))
    )
    parents = groups.select("depth", *levels, "total").toDF(*join_keys, "_parent_total")
    return null_safe_join(children, parents, join_keys).select(
        "depth",
        *leaf_totals.columns,
        percent("total", "_parent_total").alias(share_col),
    )


def mine_association_rules(
    df: DataFrame,
    antecedents: Sequence[str],
    outcome: str,
    min_support: Fraction,
    min_lift: Fraction,
) -> DataFrame:
    """Find association rules from combinations of ``antecedents`` values to an ``outcome`` value.

    A rule sets one or more antecedents to non-null values and leaves the others null. It is
    returned if its support is at least ``min_support``, as a fraction of the rows with a non-null
    outcome, and its lift is at least ``min_lift``. Both comparisons use exact arithmetic.
    """
    counts = materialize(
        count_by(df.filter(F.isnotnull(outcome)), [*antecedents, outcome])
    )
    num_rows = counts.agg(F.sum("total")).first()[0] or 0
    min_count = math.ceil(min_support * num_rows)
    # Infrequent outcomes cannot produce a rule, so pool them under null. This leaves at most
    # 1 / min_support outcomes per combination of antecedent values.
    is_frequent_outcome = F.col("_with_outcome") >= min_count
    pooled = with_group_total(counts, [outcome], "_with_outcome").withColumns(
        {
            name: F.when(is_frequent_outcome, F.col(name))
            for name in (outcome, "_with_outcome")
        }
    )
    grouping_sets = [
        [*subset, outcome]
        for size in range(1, len(antecedents) + 1)
        for subset in combinations(antecedents, size)
    ]
    has_null_antecedent = reduce(
        or_, ((F.grouping(name) == 0) & F.isnull(name) for name in antecedents)
    )
    rules = (
        pooled.groupingSets(grouping_sets, *antecedents, outcome)
        .agg(
            F.sum("total").alias("total"),
            F.max("_with_outcome").alias("_with_outcome"),
            has_null_antecedent.alias("_fixes_null"),
        )
        .filter("NOT _fixes_null")
        .withColumn("_matching", F.sum("total").over(Window.partitionBy(*antecedents)))
    )
    observed = decimal_product("total", F.lit(num_rows))
    expected = decimal_product("_matching", "_with_outcome")
    meets_support = F.col("total") >= min_count
    meets_lift = observed * min_lift.denominator >= expected * min_lift.numerator
    return rules.filter(meets_support & meets_lift).select(
        *antecedents,
        outcome,
        F.col("total").alias("support"),
        (F.col("total") / F.col("_matching")).alias("confidence"),
        (observed.cast("double") / expected.cast("double")).alias("lift"),
    )
