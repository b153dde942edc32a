"""Topics of keyed messages, backed by a Kafka broker or by a Parquet folder that emulates one.

Both return ``schemas.MESSAGE_SCHEMA`` rows and accept rows with ``msg_key``, ``msg_value`` and,
optionally, ``kafka_timestamp``. Kafka requires the ``spark-sql-kafka-0-10`` package on the classpath.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.functions.temporal import from_instant
from atalaya.schemas import MESSAGE_SCHEMA
from atalaya.sources import filesystem
from atalaya.sources.scratch import materialize, staging_folder
from atalaya.sources.stored import StoredTable

KAFKA_FORMAT = "kafka"

StartingOffsets = Literal["earliest", "latest"]

# monotonically_increasing_id() stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33
_END_OFFSETS_FILE = "_end_offsets.json"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. ``options`` are passed through to the connector, for example
    ``minPartitions`` to spread a partition skewed by a hot key across multiple tasks.
    """

    servers: str
    name: str
    starting_offsets: StartingOffsets = "latest"
    fail_on_data_loss: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        """Return the connector options for subscribing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def subscribe(self, spark: SparkSession, progress: str) -> DataFrame:
        """Stream the messages. The connector stores starting offsets in each feed's checkpoint."""
        records_df = (
            spark.readStream.format(KAFKA_FORMAT)
            .options(**self.source_options())
            .load()
        )
        return _from_kafka_records(records_df)

    def publish(self, messages_df: DataFrame) -> int:
        """Publish the messages, wait for the broker to acknowledge them, and return the count.

        The producer sets the record timestamp, so input with a ``kafka_timestamp`` is rejected.
        Messages are checkpointed first, so the count matches what was sent and a retried task
        resends the same messages.
        """
        if "kafka_timestamp" in messages_df.columns:
            raise ValueError(
                "Spark's Kafka sink cannot set record times; replay to a folder topic"
            )
        records_df = materialize(
            messages_df.selectExpr("msg_key AS key", "msg_value AS value")
        )
        records_df.write.format(KAFKA_FORMAT).options(**self.sink_options()).mode(
            "append"
        ).save()
        return records_df.count()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replaying an archive or running without a broker.
    ``options`` are passed through to the file source, for example ``maxFilesPerTrigger``.
    """

    path: str
    starting_offsets: StartingOffsets = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession, progress: str) -> DataFrame:
        """Stream the messages, ignoring files that expire before they are read.

        When starting from ``latest``, the first run saves the end offsets under ``progress``. A
        restart then skips the same backlog without missing messages published during the downtime.
        """
        messages_df = (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .options(ignoreMissingFiles=True, **self.options)
            .parquet(filesystem.to_stream_path(spark, self.path))
        )
        if self.starting_offsets == "earliest":
            return messages_df
        by_partition = self.read(spark).groupBy("msg_partition")
        max_offsets_df = by_partition.agg(F.max("msg_offset").alias("skip_through"))
        offsets_table = StoredTable(
            spark, f"{progress}/starting_offsets", max_offsets_df.schema
        )
        if offsets_table.next_instalment() == 0:
            offsets_table.replace(max_offsets_df)
        return (
            messages_df.join(offsets_table.read(), "msg_partition", "left")
            .filter("skip_through IS NULL OR msg_offset > skip_through")
            .select(MESSAGE_SCHEMA.names)
        )

    def create(self, spark: SparkSession) -> None:
        """Create the topic if it is missing, so consumers can subscribe before the first publish."""
        if not filesystem.exists(spark, self.path):
            filesystem.write_bytes(spark, f"{self.path}/{_END_OFFSETS_FILE}", b"[]")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, messages_df: DataFrame) -> int:
        """Append the messages and return the count. Concurrent publishers are not supported.

        Each task maps to one topic partition, which avoids both a shuffle and hot-key skew. Offsets
        continue from each partition's end offset, which is stored alongside the data files.
        Messages that already have a partition and offset, such as archived ones, keep them.
        """
        spark = messages_df.sparkSession
        end_offsets = self._end_offsets(spark)
        base_offsets = [
            end_offsets.get(partition, 0)
            for partition in range(max(end_offsets, default=0) + 1)
        ]
        base_offsets_array = F.from_json(
            F.lit(json.dumps(base_offsets)), "array<bigint>"
        )
        row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
        metadata_columns = {
            "msg_partition": F.spark_partition_id().cast("long"),
            "msg_offset": F.zeroifnull(
                F.get(base_offsets_array, F.spark_partition_id())
            )
            + row_index,
            "kafka_timestamp": from_instant(F.current_timestamp()),
        }
        missing_columns = {
            name: column
            for name, column in metadata_columns.items()
            if name not in messages_df.columns
        }
        with staging_folder(spark, self.path) as staging_path:
            messages_df.withColumns(missing_columns).select(
                MESSAGE_SCHEMA.names
            ).write.parquet(staging_path)
            partition_stats = _summarize_partitions(
                FolderTopic(staging_path).read(spark)
            )
            end_offsets |= {
                partition: max(offset, end_offsets.get(partition, 0))
                for partition, offset, _ in partition_stats
            }
            # Save offsets before moving the files: a crash may leave gaps but never reuses an offset.
            offsets_json = json.dumps(sorted(end_offsets.items())).encode()
            filesystem.write_bytes(
                spark, f"{self.path}/{_END_OFFSETS_FILE}", offsets_json
            )
            for name in filesystem.list_data_files(spark, staging_path):
                filesystem.rename(spark, f"{staging_path}/{name}", name, self.path)
        return sum(count for *_, count in partition_stats)

    def _end_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Load the saved end offsets, scanning the data only if the offsets file is missing or corrupt."""
        try:
            return dict(
                json.loads(
                    filesystem.read_text(spark, f"{self.path}/{_END_OFFSETS_FILE}")
                )
            )
        except json.JSONDecodeError:
            if not filesystem.list_data_files(spark, self.path):
                return {}
            return {
                partition: offset
                for partition, offset, _ in _summarize_partitions(self.read(spark))
            }


Topic = KafkaTopic | FolderTopic


def open_topic(address: str, **settings) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a folder path."""
    if not address.startswith("kafka://"):
        return FolderTopic(address, **settings)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(servers, name, **settings)


def _summarize_partitions(messages_df: DataFrame) -> list[tuple[int, int, int]]:
    """Return the ID, next offset and message count of each partition."""
    return (
        messages_df.groupBy("msg_partition")
        .agg(F.max("msg_offset") + 1, F.count("*"))
        .collect()
    )


def _from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the column names and types of ``schemas.MESSAGE_SCHEMA``."""
    return records_df.select(
        F.col("partition").cast("long"),
        "offset",
        "key",
        "value",
        from_instant("timestamp"),
    ).toDF(*MESSAGE_SCHEMA.names)
