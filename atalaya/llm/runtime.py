"""Runtime utilities for corpus jobs: shipping code to executors and managing scratch tables."""

import ctypes
import io
import sys
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import atalaya
from atalaya.llm.ragged import BATCH_BYTES
from atalaya.operators.joins import LookupTable
from atalaya.session import defaults_of
from atalaya.sources import filesystem
from atalaya.sources.scratch import materialize, scratch_folder

Store = Callable[[DataFrame], DataFrame]
Batches = Iterator[pa.RecordBatch]

# Shuffle files are never read again once the result has been written to shared storage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Arrow batches for Python are built and copied off-heap, and the JVM process retains that memory.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
_MATERIALIZE_CONF = _SHUFFLE_CLEANUP_CONF | _ARROW_BATCH_CONF
# Make Parquet delta-encode integers without trying dictionary encoding first.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

_shipped_contexts = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so Python workers can import it without installing it.

    A library loaded from an archive is skipped, as ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(atalaya.__file__).parent
    with _ship_lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        archive_path = f"{scratch_folder(spark, package_dir.name)}.zip"
        filesystem.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_contexts.add(sc)


def release_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    # NumPy, pandas and the tokenizers allocate with malloc, and glibc needs an explicit trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame, work: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` and release memory after each task, since Python workers are reused."""

    def process_and_release(batches: Batches) -> Batches:
        yield from work(batches)
        release_memory()

    return df.mapInArrow(process_and_release, schema)


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage and clean up its shuffle files."""
    with defaults_of(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df.select("*"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    The tables are deleted on exit, so call ``settle`` on any result needed outside the context.
    """
    folder = scratch_folder(spark, "tables")

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        with defaults_of(spark, _MATERIALIZE_CONF):
            df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        filesystem.remove(spark, folder)


class SideTable:
    """A materialized table of bounded size that each task reads in full as a side input.

    If shared storage is a mounted filesystem, only the file paths are sent to tasks. Other storage
    may be accessible only through Spark, so the rows are collected and sent instead.
    """

    def __init__(self, materialized_df: DataFrame) -> None:
        files = sorted(materialized_df.inputFiles())
        is_mounted = all(uri.startswith("file:") for uri in files)
        self._files = files if is_mounted else []
        self._fetched = [] if is_mounted else materialized_df.toArrow().to_batches()

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield all rows as record batches. The underlying table must still exist."""
        yield from self._fetched
        for fs, path in map(FileSystem.from_uri, self._files):
            with fs.open_input_file(path) as source:
                yield from pq.ParquetFile(source).iter_batches(use_threads=False)
        # Workers are reused across tasks and would otherwise retain the memory used for decoding.
        release_memory()


class SlicedTable:
    """A scratch table in shared storage whose ``slice`` partitions can be deleted individually."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, "slices")
        self._schema = None

    def append(self, df: DataFrame) -> None:
        """Append the DataFrame and clean up its shuffle files."""
        self._schema = df.schema
        with defaults_of(self._spark, _MATERIALIZE_CONF):
            df.write.parquet(
                self._folder, "append", partitionBy="slice", compression="zstd"
            )

    def read(self) -> DataFrame:
        """Return all appended rows that have not been consumed by ``take``."""
        return self._spark.read.schema(self._schema).parquet(self._folder)

    @contextmanager
    def take(self, slice_id: int) -> Iterator[DataFrame]:
        """Yield the rows of one partition, then delete it when the context exits normally."""
        yield self.read().where(F.col("slice") == slice_id).drop("slice")
        filesystem.remove(self._spark, f"{self._folder}/slice={slice_id:d}")

    def close(self) -> None:
        """Delete the table and any remaining partitions."""
        filesystem.remove(self._spark, self._folder)


class BucketedTable:
    """A scratch table in shared storage, bucketed so joins and grouping by key avoid a shuffle."""

    def __init__(self, spark: SparkSession, key: str, buckets: int) -> None:
        self._spark = spark
        self._key = key
        self._buckets = buckets
        self._name = f"atalaya_{uuid.uuid4().hex}"
        self._folder = scratch_folder(spark, "buckets")

    def append(self, df: DataFrame) -> None:
        """Append the DataFrame and clean up its shuffle files."""
        options = {
            "path": self._folder,
            "compression": "zstd",
        } | _DELTA_ENCODING_OPTIONS
        writer = df.write.bucketBy(self._buckets, self._key).options(**options)
        with defaults_of(self._spark, _MATERIALIZE_CONF):
            writer.saveAsTable(self._name, "parquet", "append")

    def read(self) -> DataFrame:
        """Return all appended rows."""
        return self._spark.table(self._name)

    def close(self) -> None:
        """Drop the table from the session catalog and delete its files."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        filesystem.remove(self._spark, self._folder)


def filter_by_document_keys(
    docs: DataFrame, fingerprint: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join to ``keys_df`` on id and fingerprint.

    Keys that fit within the session's broadcast threshold are broadcast to avoid shuffling ``docs``.
    """
    lookup = LookupTable(
        keys_df.select("doc_id", "fingerprint"), ["doc_id", "fingerprint"]
    )
    lookup_df = lookup.table.toDF("listed_id", "listed_hash")
    join_condition = docs["doc_id"].eqNullSafe(lookup_df["listed_id"]) & (
        fingerprint == lookup_df["listed_hash"]
    )
    return docs.join(
        F.broadcast(lookup_df) if lookup.is_small else lookup_df, join_condition, how
    )
