"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.numeric import floor_div
from atalaya.session import get_broadcast_threshold, get_shuffle_partitions
from atalaya.sources.scratch import materialize

# Maximum number of rows from one group that an operator sends to a single task.
GROUP_ROWS_PER_TASK = 100_000

_BYTES_PER_FIELD = 8
# Number of salt values per key in a streaming join. Adaptive execution can split the tasks further.
_STREAM_FAN_OUT = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality: null matches null, as in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class LookupTable:
    """A materialized table with few rows per key, for joining to large DataFrames.

    If its estimated size is within the session's broadcast threshold, it is broadcast and the large
    side is never shuffled; adaptive execution would only switch to a broadcast after that shuffle.
    Otherwise, the large side's hot keys are salted. Hot keys cannot be detected in advance for a
    stream, so streaming joins salt every key.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = materialize(table)
        self.keys = keys
        self.is_small = _estimate_size_bytes(self.table) <= get_broadcast_threshold(
            table.sparkSession
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Run a null-safe ``inner``, ``left``, ``semi`` or ``anti`` join of ``df`` to the table."""
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), self.keys, how)
        if df.isStreaming:
            salted_df = df.withColumn(
                "_salt", F.pmod(F.hash("*"), F.lit(_STREAM_FAN_OUT))
            )
            replicated_df = self.table.withColumn(
                "_salt", F.explode(F.lit([*range(_STREAM_FAN_OUT)]))
            )
            return _join_salted(salted_df, replicated_df, self.keys, how)
        return _join_skewed(df, self.table, self.keys, how)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use ``LookupTable``."""
    return LookupTable(table, keys).join(df, how)


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``limit`` rows and larger groups (``None`` if absent)."""
    skewed_keys = materialize(
        df.groupBy(*keys).count().filter(F.col("count") > limit).select(*keys)
    )
    if skewed_keys.isEmpty():
        return df, None
    flagged = lookup_join(
        df, skewed_keys.withColumn("_crowded", F.lit(True)), keys, "left"
    )
    return (
        flagged.filter("_crowded IS NULL").drop("_crowded"),
        flagged.filter("_crowded").drop("_crowded"),
    )


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
) -> DataFrame:
    """Join each event to the latest ``history`` row for its keys, 0 to ``tolerance`` before it.

    The matched row, minus its keys, is added as the struct ``latest``; unmatched events are dropped.
    ``time_col`` must hold integers, with at most one history row and few events per key and time.
    Time is bucketed into blocks of ``tolerance``, and each history row is replicated to the next
    block, so a task sorts a bounded number of rows per group and no candidate pairs are generated.
    """
    block = floor_div(time_col, max(tolerance, 1))
    payload = F.struct(*(name for name in history.columns if name not in keys)).alias(
        "_offer"
    )
    candidates = materialize(history.select(*keys, time_col, payload))
    candidates = candidates.withColumn("_block", F.explode(F.array(block, block + 1)))
    # Filter out events in time blocks with no history before the shuffle.
    filtered_events = lookup_join(
        events.withColumn("_block", block),
        candidates.select("_block").distinct(),
        ["_block"],
        "semi",
    )
    window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    return (
        filtered_events.unionByName(candidates, allowMissingColumns=True)
        .withColumn("latest", F.last("_offer", ignorenulls=True).over(window))
        .filter(
            F.isnull("_offer")
            & (F.col(time_col) - F.col("latest")[time_col] <= tolerance)
        )
        .drop("_block", "_offer")
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    row_size = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        table.columns
    )
    return table.agg(F.sum(row_size)).first()[0] or 0


def _join_skewed(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count.

    The hot keys are the N most frequent for N shuffle partitions, so any other key has less than
    1/N of the rows. The salt comes from the input partition ID, which distributes even identical
    rows and is stable across retries.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*keys).alias("_key")
    hot_keys = materialize(
        df.groupBy(key_hash).count().orderBy(F.desc("count")).limit(num_partitions)
    )
    fraction = F.col("count") / hot_keys.agg(F.sum("count")).scalar()
    fan_outs = F.broadcast(
        hot_keys.select("_key", F.ceil(fraction * num_partitions).alias("_fan_out"))
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        side = (
            side.select("*", key_hash)
            .join(fan_outs, "_key", "left")
            .fillna({"_fan_out": 1})
        )
        return side.withColumn("_salt", salt).drop("_key", "_fan_out")

    salted_df = with_salt(df, F.spark_partition_id() % F.col("_fan_out"))
    replicated_df = with_salt(
        table, F.explode(F.sequence(F.lit(0), F.col("_fan_out") - 1))
    )
    return _join_salted(salted_df, replicated_df, keys, how)


def _join_salted(
    salted_df: DataFrame, replicated_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
