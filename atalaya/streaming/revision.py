"""Streaming feeds that produce exact results with arbitrarily late events.

A late event can merge two sessions, or complete or invalidate a pattern match. Spark's session
windows and stream-stream joins drop events behind the watermark, and shuffle all events for a key
to a single task. These feeds keep their state in stored tables instead. Each micro-batch reads only
the affected keys and time ranges, and writes only the changed rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atalaya.functions.temporal import interval, time_bucket_index
from atalaya.operators.joins import LookupTable, null_safe_join
from atalaya.operators.sessions import SessionSpec
from atalaya.sources.scratch import cached
from atalaya.sources.stored import StoredTable
from atalaya.streaming.feeds import Feed, table_feed
from atalaya.streaming.windows import (
    get_batch_epoch_days,
    get_time_bounds,
    in_batch_time_range,
)


class SessionTable(StoredTable):
    """A stored table of an event stream's sessions, including open sessions."""

    def __init__(self, path: str, events: DataFrame, session_spec: SessionSpec) -> None:
        # Including last_at in the key lets lookups of recent sessions skip older files.
        keys = [*session_spec.keys, "last_at"]
        super().__init__(
            events.sparkSession, path, session_spec.fragments(events).schema, keys
        )
        self.sessions = session_spec

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        """Create, extend and merge sessions from a batch of possibly out-of-order events."""
        fragments = self.sessions.fragments(events)
        if self.next_instalment() == 0:
            self.write(self.sessions.merge(fragments), batch_id)
            return
        with cached(fragments):
            affected_sessions = self._within_reach(fragments)
            merged = self.sessions.merge(affected_sessions.unionByName(fragments))
            self.write(merged, batch_id, removing=affected_sessions)

    def _within_reach(self, fragments: DataFrame) -> DataFrame:
        """Return the stored sessions that the fragments may affect.

        Time bounds are computed per day to avoid rewriting every session between a late event and
        a recent one.
        """
        keys = self.sessions.keys
        gap = interval(self.sessions.gap)
        daily_bounds = fragments.groupBy(
            *keys, time_bucket_index("first_at", timedelta(days=1))
        ).agg(
            (F.min("first_at") - gap).alias("_since"),
            (F.max("last_at") + gap).alias("_until"),
        )
        min_time, _ = get_time_bounds(fragments, "first_at")
        recent = self.read().filter(F.col("last_at") >= min_time - gap)
        overlapping = null_safe_join(recent, daily_bounds, keys).filter(
            "last_at >= _since AND first_at <= _until"
        )
        return overlapping.select(recent.columns).distinct()


def session_feed(
    name: str, events: DataFrame, output_dir: str, session_spec: SessionSpec
) -> Feed:
    """Sessionize a stream into the stored table ``output_dir/name``."""
    table = SessionTable(f"{output_dir}/{name}", events, session_spec)
    return table_feed(name, events, "append", table, table.absorb)


@dataclass(frozen=True)
class TimeBoundedRule:
    """A rule that evaluates each event against same-key events within ``reach`` of its ``time``.

    ``find`` takes a DataFrame of events and returns the matches, adding the columns defined by the
    DDL string ``details``. ``identity`` lists the columns that uniquely identify an event.
    """

    keys: Sequence[str]
    time: str
    identity: Sequence[str]
    reach: timedelta
    find: Callable[[DataFrame], DataFrame]
    details: str | None = None


def rule_feed(
    name: str, events: DataFrame, output_dir: str, rule: TimeBoundedRule
) -> Feed:
    """Maintain the events that match a rule in the stored table ``output_dir/name``.

    A match is written in the micro-batch that completes it, and retracted if a late event
    invalidates it. The event history is stored in ``output_dir/name_events``. Both tables are
    partitioned by day, and a micro-batch reads only the partitions that its events can affect.
    """
    spark = events.sparkSession
    schema = events.schema
    if rule.details:
        schema = StructType.fromDDL(f"{schema.toDDL()}, {rule.details}")
    history = StoredTable(
        spark, f"{output_dir}/{name}_events", events.schema, dated_by=rule.time
    )
    keys = [rule.time, *rule.identity]
    matches = StoredTable(
        spark, f"{output_dir}/{name}", schema, keys, dated_by=rule.time
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if matches.next_instalment() == 0:
            history.write(batch_df, batch_id)
            matches.write(rule.find(history.read()), batch_id)
            return
        with cached(batch_df):
            history.write(batch_df, batch_id)
            filter_nearby = _build_proximity_filter(batch_df, rule)
            days = get_batch_epoch_days(batch_df, rule.time, margin=3 * rule.reach)
            # A new event affects events up to one time bucket away, which depend on one more bucket.
            recomputed = filter_nearby(
                rule.find(filter_nearby(history.read(days), 2)), 1
            ).select(schema.names)
            stored = filter_nearby(matches.read(days), 1)
            with cached(recomputed):
                matches.write(
                    recomputed.subtract(stored),
                    batch_id,
                    removing=stored.subtract(recomputed),
                )

    return table_feed(name, events, "append", matches, process_batch)


def _build_proximity_filter(
    batch_df: DataFrame, rule: TimeBoundedRule
) -> Callable[[DataFrame, int], DataFrame]:
    """Build a filter for rows within one or two time buckets of a same-key event in the batch."""
    join_keys = [*rule.keys, "_slot"]
    time_bucket = time_bucket_index(rule.time, rule.reach)
    in_range = in_batch_time_range(batch_df, rule.time, margin=3 * rule.reach)
    distance_lookup = LookupTable(
        batch_df.selectExpr("*", "explode(sequence(-2, 2)) AS _step")
        .withColumn("_slot", time_bucket + F.col("_step"))
        .groupBy(join_keys)
        .agg(F.expr("min(abs(_step)) AS _distance")),
        join_keys,
    )

    def filter_nearby(df: DataFrame, max_distance: int) -> DataFrame:
        with_distance = distance_lookup.join(
            df.filter(in_range).withColumn("_slot", time_bucket)
        )
        return with_distance.filter(F.col("_distance") <= max_distance).select(
            df.columns
        )

    return filter_nearby
