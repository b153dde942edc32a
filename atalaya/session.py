"""SparkSession setup for the CLI, and helpers for reading session configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings tune long-running jobs and do not affect results. Memory, parallelism and
# spark.checkpoint.dir are left to the deployment.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site per column expression costs a dozen round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Concurrent streams run more distinct stages per trigger than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Keep streaming state off-heap, and upload only the changelog on each trigger.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def build_session(
    app_name: str = "atalaya",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply each of ``settings`` that is not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_streaming_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the settings to start a streaming query with, unless the session overrides them.

    A local session gets one state partition per core instead of Spark's default of 200.
    """
    partition_settings = (
        {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    return _STATE_STORE_SETTINGS | partition_settings


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * _SIZE_UNITS[unit]
