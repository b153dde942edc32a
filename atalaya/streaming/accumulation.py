"""Incremental window aggregation that handles arbitrarily late events without streaming state.

Without a watermark, Spark has to keep every window in its state store indefinitely. Instead, each
micro-batch is aggregated separately and merged with the stored rows of the affected windows, which
are looked up by day partition. The cost of a trigger does not depend on how long the feed has run.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from atalaya.functions.temporal import time_bucket_start
from atalaya.operators.joins import null_safe_join
from atalaya.sources.scratch import cached
from atalaya.sources.stored import StoredTable
from atalaya.streaming.feeds import Feed, table_feed
from atalaya.streaming.windows import get_batch_epoch_days, in_batch_time_range

WINDOW_START_COLUMN = "window_start"


@dataclass(frozen=True)
class WindowAggregation:
    """A tumbling-window aggregation grouped by ``window_start`` and ``keys``.

    Each measure pairs an aggregate function with its input column. The function must be able to
    merge its own partial results, as ``sum``, ``min`` and ``max`` can. ``derived`` columns, such as
    means, are computed from the measures.
    """

    time: str
    length: timedelta
    keys: Sequence[str]
    measures: Mapping[str, tuple[Callable[[str], Column], Column]]
    derived: Mapping[str, Column] = field(default_factory=dict)

    def of(self, events_df: DataFrame) -> DataFrame:
        """Aggregate events by window and key."""
        measure_columns = {name: column for name, (_, column) in self.measures.items()}
        windowed_df = events_df.withColumn(
            WINDOW_START_COLUMN, time_bucket_start(self.time, self.length)
        )
        return self.combined(windowed_df.withColumns(measure_columns))

    def combined(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per window and key."""
        agg_exprs = (
            agg_func(name).alias(name) for name, (agg_func, _) in self.measures.items()
        )
        return (
            partials_df.groupBy(WINDOW_START_COLUMN, *self.keys)
            .agg(*agg_exprs)
            .withColumns(dict(self.derived))
        )


def incremental_aggregate_feed(
    name: str, events_df: DataFrame, output_dir: str, aggregation: WindowAggregation
) -> Feed:
    """Create a feed that incrementally aggregates events into the stored table ``output_dir/name``."""
    keys = [WINDOW_START_COLUMN, *aggregation.keys]
    schema = aggregation.of(events_df).schema
    table = StoredTable(
        events_df.sparkSession,
        f"{output_dir}/{name}",
        schema,
        keys,
        dated_by=WINDOW_START_COLUMN,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            table.write(aggregation.of(batch_df), batch_id)
            return
        with cached(aggregation.of(batch_df)) as batch_agg_df:
            stored_df = table.read(
                get_batch_epoch_days(batch_agg_df, WINDOW_START_COLUMN)
            ).filter(in_batch_time_range(batch_agg_df, WINDOW_START_COLUMN))
            affected_df = null_safe_join(
                stored_df, batch_agg_df.select(keys), keys, "semi"
            )
            table.write(aggregation.combined(affected_df.union(batch_agg_df)), batch_id)

    return table_feed(name, events_df, "append", table, upsert_batch)
