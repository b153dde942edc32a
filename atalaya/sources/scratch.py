"""Storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from atalaya.session import is_local
from atalaya.sources import filesystem


def get_checkpoint_root(spark: SparkSession) -> str:
    """The session's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if not checkpoint_dir:
            checkpoint_dir = tempfile.mkdtemp(prefix="atalaya-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for runs that do not specify an output path."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path under ``parent`` that is hidden from readers, and delete it on exit."""
    staging_root = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield f"{staging_root}/files"
    finally:
        filesystem.remove(spark, staging_root)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return the checkpointed DataFrame."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block and unpersist it on exit, even after an error."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
