"""Sessionize events per key, starting a new session when inactivity exceeds a gap.

Events are pre-aggregated into one *fragment* per key and time bucket. Buckets are as wide as the
gap, so events in the same bucket always share a session. This is an ordinary partial aggregation,
so even a hot key sorts at most one row per bucket, regardless of its event count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.temporal import interval, time_bucket_index


@dataclass(frozen=True)
class SessionSpec:
    """Sessionization settings. Each session row contains the keys, ``first_at``, ``last_at`` and
    one column per entry in ``counts`` with the number of events matching its condition.
    """

    keys: Sequence[str]
    time: str
    gap: timedelta
    counts: Mapping[str, Column] = field(default_factory=dict)

    def of(self, events: DataFrame) -> DataFrame:
        """Aggregate events into sessions."""
        return self.merge(self.fragments(events))

    def fragments(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into partial sessions with the same schema as full sessions."""
        return (
            events.groupBy(
                *self.keys, time_bucket_index(self.time, self.gap).alias("_slot")
            )
            .agg(
                F.min(self.time).alias("first_at"),
                F.max(self.time).alias("last_at"),
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in self.counts.items()
                ),
            )
            .drop("_slot")
        )

    def merge(self, fragments: DataFrame) -> DataFrame:
        """Merge fragments or sessions that overlap or are at most ``gap`` apart."""
        window = Window.partitionBy(*self.keys).orderBy("first_at")
        max_prev_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            fragments.withColumn(
                "_opens", F.col("first_at") > max_prev_end + interval(self.gap)
            )
            .withColumn("_session", F.count_if("_opens").over(window))
            .groupBy(*self.keys, "_session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                *(F.sum(name).alias(name) for name in self.counts),
            )
            .drop("_session")
        )
