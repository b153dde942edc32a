"""Incremental top-N rankings over a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.operators.frequency import frequency_sort_order
from atalaya.operators.ordering import top_n_per_group
from atalaya.sources.scratch import cached
from atalaya.sources.stored import StoredTable
from atalaya.streaming.feeds import Feed, table_feed
from atalaya.streaming.windows import in_batch_time_range


def ranking_feed(
    name: str,
    counts_df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    count_col: str,
    limit: int,
) -> Feed:
    """Maintain the top ``limit`` keys by ``count_col`` for each window of ``window_stats``.

    Counts never decrease, so a key can enter a ranking only when its own count changes. Each
    trigger therefore ranks only the updated keys against the stored top N.
    """
    window_col = "window_start"
    columns = [window_col, "ordinal", *keys, count_col]
    schema = counts_df.withColumn("ordinal", F.lit(1)).select(columns).schema
    table = StoredTable(
        counts_df.sparkSession, f"{output_dir}/{name}", schema, [window_col, "ordinal"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            stored_top_n = (
                table.read()
                .filter(in_batch_time_range(batch_df, window_col))
                .drop("ordinal")
            )
            candidates = stored_top_n.unionByName(batch_df).groupBy(window_col, *keys)
            latest_counts = candidates.agg(F.max(count_col).alias(count_col))
            ranked = top_n_per_group(
                latest_counts,
                [window_col],
                frequency_sort_order(keys, count_col),
                limit,
            )
            table.write(ranked.select(columns), batch_id)

    return table_feed(
        name,
        counts_df.select(window_col, *keys, count_col),
        "update",
        table,
        process_batch,
    )
