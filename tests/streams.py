"""Streaming test utilities: a file-backed topic harness and a fake Kafka connector."""

import os
import pickle
from collections.abc import Callable, Iterable
from datetime import UTC
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, datasource

from atalaya.schemas import MESSAGE_SCHEMA
from atalaya.sources.topics import FolderTopic
from atalaya.streaming.feeds import Feed, run_feeds
from tests.support import START, make_arrow_table, collect_rows


class StreamTestHarness:
    """Manage topic, output and checkpoint directories. Each batch sent becomes one micro-batch."""

    def __init__(self, spark: SparkSession, root: Path, **topic_settings) -> None:
        self.spark = spark
        self.folder = root / "topic"
        self.output = root / "out"
        self.progress = root / "progress"
        self.folder.mkdir(parents=True)
        options = {"maxFilesPerTrigger": "1"}
        self.topic = FolderTopic(str(self.folder), options=options, **topic_settings)
        self._sent = 0

    def send(self, *batches: Iterable[dict]) -> None:
        """Write one file per batch, with increasing modification times to set the read order."""
        for messages in batches:
            self._sent += 1
            staging_path = self.folder / f"_{self._sent}"
            pq.write_table(make_arrow_table(MESSAGE_SCHEMA, messages), staging_path)
            os.utime(staging_path, (self._sent, self._sent))
            staging_path.rename(self.folder / f"{self._sent}.parquet")

    def deliver(
        self, build_feed: Callable[[DataFrame, str], Feed], *batches: Iterable[dict]
    ) -> list[tuple]:
        """Send the batches, restart the feed, and return its rows once it has caught up."""
        self.send(*batches)
        feed = build_feed(
            self.topic.subscribe(self.spark, str(self.progress)), str(self.output)
        )
        run_feeds([feed], str(self.progress))
        return collect_rows(feed.read())

    def forget_last_commit(self, feed_name: str) -> None:
        """Delete the last commit so its batch is replayed, simulating a crash after the sink write."""
        commits_dir = self.progress / feed_name / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def make_fake_kafka_source() -> type[datasource.DataSource]:
    """Build a data source with the Kafka connector's options and columns.

    The "kafka.bootstrap.servers" option points to a directory with one file per topic.
    The classes are defined locally so that they are pickled by value for Spark workers.
    """

    def load_messages(path: Path) -> list[tuple]:
        return pickle.loads(path.read_bytes()) if path.exists() else []

    class FakeKafkaReader(datasource.DataSourceStreamReader):
        def __init__(self, options):
            self.path = Path(options["kafka.bootstrap.servers"], options["subscribe"])
            self.skip_backlog = options["startingOffsets"] == "latest"

        def initialOffset(self):
            return self.latestOffset() if self.skip_backlog else {"offset": 0}

        def latestOffset(self):
            return {"offset": len(load_messages(self.path))}

        def partitions(self, start, end):
            return [datasource.InputPartition(range(start["offset"], end["offset"]))]

        def read(self, partition):
            for offset in partition.value:
                yield *load_messages(self.path)[
                    offset
                ], self.path.name, 3, offset, START.replace(tzinfo=UTC)

    class FakeKafkaWriter(datasource.DataSourceWriter):
        def __init__(self, options):
            self.path = Path(options["kafka.bootstrap.servers"], options["topic"])

        def write(self, rows):
            for row in rows:
                self.path.write_bytes(
                    pickle.dumps([*load_messages(self.path), (row.key, row.value)])
                )
            return datasource.WriterCommitMessage()

    class FakeKafkaSource(datasource.DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            position_fields = "topic string, partition int, offset bigint"
            return f"key binary, value binary, {position_fields}, timestamp timestamp"

        def streamReader(self, schema):
            return FakeKafkaReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    return FakeKafkaSource
