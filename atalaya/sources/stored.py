"""Result tables on plain Parquet with atomic, idempotent writes.

Each write is a commit with an increasing ID, stored in the ``_instalment`` column. It goes to a new
folder that becomes visible only once Spark has written ``_SUCCESS``. Readers therefore never see a
failed write, and a retried write is detected by its commit ID. Nothing is renamed or overwritten,
which suits object stores.
"""

import logging
import math
import re
import time
import uuid
from collections.abc import Collection, Iterator, Sequence
from datetime import timedelta
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atalaya.functions.temporal import time_bucket_index
from atalaya.sources import filesystem

log = logging.getLogger(__name__)

_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-[0-9a-f]+")
_DAY_COLUMN = "epoch_day"

# Folders below this size are always eligible for compaction.
_SMALL_FOLDER_BYTES = 2**20


class _CommitFolder(NamedTuple):
    """A folder covering the commit IDs from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    path: str


class StoredTable:
    """A single-writer table that supports append, upsert and overwrite.

    With ``keys``, writes upsert by key; otherwise they append. Small folders are compacted
    ``merge_count`` or more at a time, so a feed can run for months without slowing down reads.
    Superseded folders written by this instance are deleted after ``retention_seconds``; those from
    earlier runs are only reported by ``obsolete_folders``.

    With ``dated_by``, each folder is partitioned by the day of that timestamp column, so reading
    specific days prunes the other partitions. In a keyed table, that column must be one of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        merge_count: int = 16,
        retention_seconds: float = 3600,
        dated_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.merge_count = merge_count
        self.retention_seconds = retention_seconds
        self.dated_by = dated_by
        self._own_folders_last_used: dict[str, float] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the schema and keys of its latest commit."""
        latest_folder = next(_iter_active_folders(spark, path), None)
        if latest_folder is None:
            raise FileNotFoundError(f"no complete write under {path}")
        metadata = spark.read.parquet(latest_folder.path).schema["_instalment"].metadata
        schema = StructType.fromDDL(metadata["schema"])
        return cls(
            spark, path, schema, metadata["keys"], dated_by=metadata.get("dated_by")
        )

    def read(self, epoch_days: Collection[int] | None = None) -> DataFrame:
        """Read the table as of its latest commit. Filters on the keys are pushed down to the files.

        For a table with ``dated_by``, ``epoch_days`` (days since 1970) limits the partitions read.
        """
        folders = list(_iter_active_folders(self.spark, self.path))
        return (
            self._current(folders, epoch_days)
            .filter("NOT _deleted")
            .select(self.schema.names)
        )

    def next_instalment(self) -> int:
        """Return the latest successful commit ID plus one, or 0 for a new table."""
        return next(
            (folder.last + 1 for folder in _iter_active_folders(self.spark, self.path)),
            0,
        )

    def write(
        self,
        df: DataFrame,
        commit_id: int | None = None,
        removing: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``removing``, then append or upsert ``df``, in a single commit."""
        resolved_id = self._claim(commit_id)
        if resolved_id is None:
            return
        changes_df = _with_commit_metadata(df, resolved_id)
        if removing is not None:
            tombstones_df = _with_commit_metadata(
                removing.select(self.keys), resolved_id, deleted=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._save(changes_df, resolved_id, resolved_id)
        self._tidy()

    def replace(
        self,
        df: DataFrame,
        commit_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Atomically overwrite the table with ``df``. Readers see the old rows until it commits."""
        resolved_id = self._claim(commit_id)
        if resolved_id is not None:
            self._save(
                _with_commit_metadata(df, resolved_id), 0, resolved_id, partition_by
            )
            self._tidy()

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded and failed writes. Delete them only while no writer runs."""
        inactive_folders = set(_list_commit_folders(self.spark, self.path)) - set(
            _iter_active_folders(self.spark, self.path)
        )
        return sorted(folder.path for folder in inactive_folders)

    def _claim(self, commit_id: int | None) -> int | None:
        """Return the commit ID to use, or None if ``commit_id`` is already committed."""
        next_id = self.next_instalment()
        if commit_id is not None and commit_id < next_id:
            log.warning(
                "%s already holds instalment %d; skipping it", self.path, commit_id
            )
            return None
        return next_id if commit_id is None else commit_id

    def _save(
        self,
        df: DataFrame,
        first_id: int,
        last_id: int,
        partition_by: Sequence[str] = (),
    ) -> None:
        name = f"{first_id:010d}-{last_id:010d}-{uuid.uuid4().hex}"
        metadata = {"schema": self.schema.toNullable().toDDL(), "keys": self.keys}
        if self.dated_by:
            metadata["dated_by"], partition_by = self.dated_by, [_DAY_COLUMN]
            df = df.withColumn(
                _DAY_COLUMN, time_bucket_index(self.dated_by, timedelta(days=1))
            )
        df = df.withMetadata("_instalment", metadata)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        folder = f"{self.path}/{name}"
        writer.parquet(folder, partitionBy=list(partition_by) or None)
        if partition_by and "=" not in "".join(filesystem.children(self.spark, folder)):
            # An empty partitioned write has no data files, but ``open`` needs one for the metadata.
            df.limit(0).write.mode("append").parquet(folder)
        self._own_folders_last_used[name] = time.monotonic()

    def _current(
        self,
        folders: Sequence[_CommitFolder],
        epoch_days: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the latest record for each key in ``folders``, including tombstones."""
        storage_schema = (
            StructType([*self.schema])
            .add("_instalment", "long")
            .add("_deleted", "boolean")
        )
        paths = [folder.path for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], storage_schema).limit(0)
        if self.dated_by:
            # Spark discovers partitions under one root at a time.
            reader = self.spark.read.schema(
                StructType([*storage_schema]).add(_DAY_COLUMN, "long")
            )
            df = reduce(DataFrame.unionByName, map(reader.parquet, paths))
            df = (
                df
                if epoch_days is None
                else df.filter(F.col(_DAY_COLUMN).isin(list(epoch_days)))
            ).drop(_DAY_COLUMN)
        else:
            df = self.spark.read.schema(storage_schema).parquet(*paths)
        if not self.keys or len(folders) == 1:
            return df
        value_struct = F.struct(*(name for name in df.columns if name not in self.keys))
        # Within a commit, an upsert takes precedence over a tombstone for the same key.
        latest_value = F.max_by(
            value_struct, F.expr("2 * _instalment - int(_deleted)")
        ).alias("_newest")
        latest_df = df.groupBy(self.keys).agg(latest_value)
        return latest_df.select(*self.keys, "_newest.*").select(df.columns)

    def _tidy(self) -> None:
        """Delete expired folders and compact small ones, keeping tombstones if older folders remain."""
        folders = list(_iter_active_folders(self.spark, self.path))
        self._expire_own_folders(in_use=folders)
        candidates = (
            self._worth_merging(folders) if len(folders) >= self.merge_count else []
        )
        if len(candidates) >= self.merge_count:
            compacted_df = self._current(candidates)
            compacted_df = (
                compacted_df.filter("NOT _deleted")
                if candidates == folders
                else compacted_df
            )
            self._save(compacted_df, candidates[-1].first, candidates[0].last)

    def _worth_merging(self, folders: Sequence[_CommitFolder]) -> list[_CommitFolder]:
        """Select the newest folders for compaction.

        Stops before a folder much larger than the newer ones combined, to limit write amplification.
        """
        candidates, total_bytes = [], 0
        for folder in folders:
            folder_bytes = filesystem.size(self.spark, folder.path)
            if candidates and folder_bytes > max(2 * total_bytes, _SMALL_FOLDER_BYTES):
                break
            candidates.append(folder)
            total_bytes += folder_bytes
        return candidates

    def _expire_own_folders(self, in_use: Sequence[_CommitFolder]) -> None:
        now = time.monotonic()
        active_names = {folder.path.rpartition("/")[2] for folder in in_use}
        for name, last_used in list(self._own_folders_last_used.items()):
            if name in active_names:
                self._own_folders_last_used[name] = now
            elif now - last_used >= self.retention_seconds:
                filesystem.remove(self.spark, f"{self.path}/{name}")
                del self._own_folders_last_used[name]


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df, partition_by=partition_by)
    return table.read()


def _list_commit_folders(spark: SparkSession, path: str) -> list[_CommitFolder]:
    matches = map(_FOLDER_NAME_PATTERN.fullmatch, filesystem.children(spark, path))
    return [
        _CommitFolder(int(match[1]), int(match[2]), f"{path}/{match[0]}")
        for match in matches
        if match
    ]


def _iter_active_folders(spark: SparkSession, path: str) -> Iterator[_CommitFolder]:
    """Yield committed folders not superseded by a compaction or overwrite, newest first."""
    min_covered_id = math.inf
    for folder in sorted(
        _list_commit_folders(spark, path), key=lambda folder: (-folder.last, folder)
    ):
        if folder.last < min_covered_id and filesystem.exists(
            spark, f"{folder.path}/_SUCCESS"
        ):
            min_covered_id = folder.first
            yield folder


def _with_commit_metadata(
    df: DataFrame, commit_id: int, deleted: bool = False
) -> DataFrame:
    return df.selectExpr("*", f"{commit_id}L AS _instalment", f"{deleted} AS _deleted")
