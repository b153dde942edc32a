"""Live department statistics, with a backfill of the messages from before the monitor started."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atalaya.operators.joins import null_safe_join
from atalaya.plans.monitoring.events import TIME_COLUMN, decode
from atalaya.plans.monitoring.statistics import WINDOW_DURATION
from atalaya.sources.scratch import cached
from atalaya.sources.stored import StoredTable
from atalaya.streaming.feeds import AGGREGATE_TRIGGER_INTERVAL, Feed
from atalaya.streaming.windows import window_stats, in_batch_time_range

_KEY_COLUMNS = ("window_start", "departamento")
_SUMS_TYPE = "struct<messages: bigint, temp_sum: double, temp_count: bigint>"
_SCHEMA = f"""
    window_start timestamp_ntz, departamento string,
    total_eventos bigint, backfilled bigint, temp_promedio double, live {_SUMS_TYPE}, backlog {_SUMS_TYPE}
"""


class DepartmentStatisticsTable:
    """A stored table of statistics per minute and department, updated live from ``start`` (UTC).

    Each row stores separate partial aggregates for live and backlog messages. A writer overwrites
    its own column and preserves the other, so both writes are idempotent and means merge exactly,
    even in the minute that contains ``start``. Pause the feed during a backfill: a stored table
    does not support concurrent writers.
    """

    def __init__(self, spark: SparkSession, path: str, start: datetime) -> None:
        self._table = StoredTable(
            spark, path, StructType.fromDDL(_SCHEMA), _KEY_COLUMNS
        )
        self._start = (
            start.astimezone(UTC).replace(tzinfo=None) if start.tzinfo else start
        )

    def live_feed(self, messages: DataFrame, lateness: str | None = None) -> Feed:
        """Upsert statistics for the messages at or after the start time."""
        sums = _sums(messages.filter(~self._in_backlog()), "live", lateness)
        writer = sums.writeStream.outputMode("update")
        writer = writer.foreachBatch(
            lambda batch_df, _: self._upsert(batch_df, carry="backlog")
        )
        spark = messages.sparkSession
        return Feed(
            spark,
            "department_statistics",
            writer,
            AGGREGATE_TRIGGER_INTERVAL,
            self.read,
        )

    def backfill(self, archive: DataFrame) -> None:
        """Merge in the messages before the start time; ``archive`` must contain complete minutes."""
        self._upsert(_sums(archive.filter(self._in_backlog()), "backlog"), carry="live")

    def read(self) -> DataFrame:
        """Return the combined live and backlog statistics, with the ``backfilled`` message count."""
        return self._table.read().drop("live", "backlog")

    def _in_backlog(self) -> Column:
        return F.col(TIME_COLUMN) < F.lit(self._start.isoformat()).cast("timestamp_ntz")

    def _upsert(self, sums: DataFrame, carry: str) -> None:
        if self._table.next_instalment() == 0:
            self._table.write(
                _with_statistics(sums.withColumn(carry, F.lit(None).cast(_SUMS_TYPE)))
            )
            return
        with cached(sums):
            existing = self._table.read().filter(
                in_batch_time_range(sums, "window_start")
            )
            merged = null_safe_join(
                sums, existing.select(*_KEY_COLUMNS, carry), _KEY_COLUMNS, "left"
            )
            self._table.write(_with_statistics(merged))


def _with_statistics(sums: DataFrame) -> DataFrame:
    def total_expr(field: str) -> str:
        return f"zeroifnull(live.{field}) + zeroifnull(backlog.{field})"

    return sums.selectExpr(
        "*",
        f"{total_expr('messages')} AS total_eventos",
        "zeroifnull(backlog.messages) AS backfilled",
        f"try_divide({total_expr('temp_sum')}, {total_expr('temp_count')}) AS temp_promedio",
    )


def _sums(messages: DataFrame, alias: str, lateness: str | None = None) -> DataFrame:
    sums = F.struct(F.count("*"), F.sum("temperatura"), F.count("temperatura")).cast(
        _SUMS_TYPE
    )
    events = decode(messages, ["departamento", "temperatura"])
    stats = window_stats(
        events,
        TIME_COLUMN,
        ["departamento"],
        {alias: sums},
        WINDOW_DURATION,
        lateness=lateness,
    )
    return stats.drop("window_end")
