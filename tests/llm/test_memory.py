"""Tests for memory usage outside the JVM heap, during and after corpus jobs."""

import gc
import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from atalaya.llm import queries, ragged, runtime
from atalaya.llm.token_ids import Encoder


def test_arrow_batch_size_is_bounded_without_truncating_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    texts = spark.range(1200, numPartitions=1).select(
        F.lpad("id", 10_000, "x").alias("text")
    )
    with runtime.scratch_tables(spark) as write_scratch_table:
        for materialize in (write_scratch_table, runtime.settle):
            sizes = [
                size
                for (size,) in materialize(
                    texts.mapInArrow(measure_batch_sizes, "size bigint")
                ).collect()
            ]
            assert sum(sizes) == 1200 * 10_000
            assert max(sizes) <= ragged.BATCH_BYTES + 10_000


def test_workers_release_tokenizer_before_running_other_tasks(spark):
    def count_encoders(batches):
        for _ in batches:
            yield pa.record_batch(
                {"held": [sum(type(obj) is Encoder for obj in gc.get_objects())]}
            )

    num_tasks = 4 * spark.sparkContext.defaultParallelism
    docs = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "id AS doc_id", "'a text' AS text"
    )
    assert len(queries.build_checksummed_pieces(docs).collect()) == num_tasks
    assert (
        docs.mapInArrow(count_encoders, "held bigint").collect() == [(0,)] * num_tasks
    )


def test_release_memory_reduces_rss_despite_heap_fragmentation():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    live_arrays = [np.ones(100_000, np.uint8) for _ in range(1000)][::-20]
    rss_before = get_rss_bytes()
    runtime.release_memory()
    assert rss_before - get_rss_bytes() > 50_000_000
    assert all(array.all() for array in live_arrays)
