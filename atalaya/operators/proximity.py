"""Find events corroborated by another source within a time tolerance."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.functions.temporal import MICROSECOND, to_epoch_micros, time_bucket_index
from atalaya.operators.joins import lookup_join
from atalaya.operators.ordering import top_n_per_group


def find_corroborated_events(
    events: DataFrame,
    condition: Column,
    keys: Sequence[str],
    source_col: str,
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return events matching ``condition`` that another source corroborates within ``tolerance``.

    A self-join would be quadratic for hot keys. Instead, events are grouped into time buckets of
    width ``tolerance``, and each bucket gets at most six candidates: two sources from the bucket
    itself, the latest two from the previous bucket and the earliest two from the next. At least
    one source in each pair differs from the event's own, so no corroborated event is missed.
    """
    bucket_keys = [*keys, "_slot"]
    event_micros = to_epoch_micros(time_col)
    bucketed = events.withColumn("_slot", time_bucket_index(time_col, tolerance))
    candidates = (
        bucketed.groupBy(*bucket_keys, source_col)
        .agg(F.min(event_micros).alias("_first"), F.max(event_micros).alias("_last"))
        .selectExpr("*", "explode(array(-1, 0, 1)) AS _step")
        .selectExpr(
            *keys,
            source_col,
            "_step",
            "_slot + _step AS _slot",
            "IF(_step > 0, _last, _first) AS _at"
        )
    )
    closest = top_n_per_group(
        candidates,
        [*bucket_keys, "_step"],
        [F.expr("-_step * _at"), source_col],
        limit=2,
    )
    bucket_candidates = closest.groupBy(bucket_keys).agg(
        F.collect_list(F.struct(source_col, "_at")).alias("_witnesses")
    )

    def is_corroborating(candidate: Column) -> Column:
        within_tolerance = (
            F.abs(candidate["_at"] - event_micros) <= tolerance // MICROSECOND
        )
        return (candidate[source_col] != F.col(source_col)) & within_tolerance

    joined = lookup_join(bucketed.filter(condition), bucket_candidates, bucket_keys)
    return joined.filter(F.exists("_witnesses", is_corroborating)).select(
        events.columns
    )
