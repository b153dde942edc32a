"""Feeds (named streaming queries with a sink) and helpers to run them concurrently.

Every persistent sink commits each micro-batch exactly once, so restarting a feed with the same
checkpoint folder (``progress``) neither loses nor duplicates data.
"""

import threading
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from atalaya.session import defaults_of, get_streaming_defaults
from atalaya.sources.console import print_table
from atalaya.sources.stored import StoredTable

# Trigger intervals for live feeds. Row-level output is written more often than aggregates.
ROW_TRIGGER_INTERVAL = "10 seconds"
AGGREGATE_TRIGGER_INTERVAL = "30 seconds"

_POLL_SECONDS = 0.05
_PRINT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming query that is ready to start. ``read`` returns the output written so far, whether
    or not the feed is running, and is None if the feed has no persistent sink."""

    spark: SparkSession
    name: str
    writer: DataStreamWriter
    interval: str
    read: Callable[[], DataFrame] | None = None

    def start(self, progress: str, live: bool) -> StreamingQuery:
        """Start or resume the feed, checkpointing its offsets and state under ``progress``.

        The query name ends in a hash of that path, so one session can consume several topics.
        """
        trigger = {"processingTime": self.interval} if live else {"availableNow": True}
        path_hash = zlib.crc32(progress.encode())
        writer = self.writer.queryName(f"{self.name}-{path_hash:08x}").trigger(
            **trigger
        )
        with defaults_of(self.spark, get_streaming_defaults(self.spark)):
            return writer.option(
                "checkpointLocation", f"{progress}/{self.name}"
            ).start()


@contextmanager
def started(
    feeds: Sequence[Feed], progress: str, live: bool
) -> Iterator[list[StreamingQuery]]:
    """Start the feeds, yield their queries, and stop them all on exit, even after an error."""
    with ExitStack() as stack:
        queries = []
        for feed in feeds:
            queries.append(feed.start(progress, live))
            stack.callback(queries[-1].stop)
        yield queries


def run_feeds(feeds: Sequence[Feed], progress: str, live: bool = False) -> None:
    """Run the feeds concurrently until all catch up or, if ``live``, until one terminates.

    A failure or interrupt stops all the feeds and propagates. Other queries in the session are
    unaffected.
    """
    with started(feeds, progress, live) as queries:
        while queries:
            # Poll, because blocking in the JVM would turn an interrupt into a broken connection.
            time.sleep(_POLL_SECONDS)
            for query in [query for query in queries if not query.isActive]:
                query.awaitTermination()
                queries.remove(query)
                if live:
                    return


def append_feed(
    name: str,
    stream_df: DataFrame,
    output_dir: str,
    interval: str = ROW_TRIGGER_INTERVAL,
    partition_by: Sequence[str] = (),
) -> Feed:
    """Create a feed that appends each row exactly once to the Parquet folder ``output_dir/name``."""
    path = f"{output_dir}/{name}"
    writer = (
        stream_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
    )

    def read_output() -> DataFrame:
        return (
            stream_df.sparkSession.read.schema(stream_df.schema)
            .parquet(path)
            .select(stream_df.columns)
        )

    return Feed(
        stream_df.sparkSession,
        name,
        writer.partitionBy(*partition_by),
        interval,
        read_output,
    )


def upsert_feed(
    name: str, aggregate_df: DataFrame, output_dir: str, keys: Sequence[str]
) -> Feed:
    """Create a feed that upserts changed groups into the stored table ``output_dir/name``."""
    table = StoredTable(
        aggregate_df.sparkSession, f"{output_dir}/{name}", aggregate_df.schema, keys
    )
    return table_feed(name, aggregate_df, "update", table, table.write)


def snapshot_feed(name: str, aggregate_df: DataFrame, output_dir: str) -> Feed:
    """Create a feed that overwrites ``output_dir/name`` with the full aggregate on every trigger."""
    table = StoredTable(
        aggregate_df.sparkSession, f"{output_dir}/{name}", aggregate_df.schema
    )
    return table_feed(name, aggregate_df, "complete", table, table.replace)


def console_feed(name: str, stream_df: DataFrame, output_mode: str) -> Feed:
    """Create a feed that prints each micro-batch untruncated, fetching one partition at a time."""

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _PRINT_LOCK:
            print(f"\n# {name}, batch {batch_id}")
            print_table(batch_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(print_batch)
    return Feed(
        stream_df.sparkSession, name, writer, _get_trigger_interval(output_mode)
    )


def table_feed(
    name: str,
    stream_df: DataFrame,
    output_mode: str,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
) -> Feed:
    """Create a feed that calls ``write_batch`` for each micro-batch not yet committed to ``table``.

    ``write_batch`` receives the batch and its ID. It must write ``table`` last, because that commit
    marks all of the batch's writes as complete.
    """

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        expected_id = table.next_instalment()
        if batch_id == expected_id:
            write_batch(batch_df, batch_id)
        elif batch_id == expected_id - 1:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise ValueError(
                f"{table.path} expects batch {expected_id}, not {batch_id}: "
                "it was not written with this progress folder"
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_batch_once
    )
    return Feed(
        stream_df.sparkSession,
        name,
        writer,
        _get_trigger_interval(output_mode),
        table.read,
    )


def _get_trigger_interval(output_mode: str) -> str:
    return (
        ROW_TRIGGER_INTERVAL if output_mode == "append" else AGGREGATE_TRIGGER_INTERVAL
    )
