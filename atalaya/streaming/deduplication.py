"""Deduplication of streaming messages."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.streaming.windows import with_event_time


def deduplicate_by_content(
    stream_df: DataFrame,
    content_column: str,
    time_column: str,
    lateness: str | None = None,
) -> DataFrame:
    """Deduplicate a stream on the binary column ``content_column`` and drop that column.

    The state store holds a SHA-256 digest instead of each value, and survives restarts. State is
    kept indefinitely unless ``lateness`` sets a watermark on ``time_column``, in which case it
    expires after that delay and rows behind the watermark are dropped.

    Spark's streaming deduplication has no partial aggregation step, so a producer repeating one
    message would overload a single task. To avoid this skew, a stateless pass first deduplicates
    each Arrow batch.
    """

    # Nested so that it is pickled by value and executors do not need to import this package.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("_digest")
            yield batch.take(pc.index_in(digests.unique(), value_set=digests))

    hashed_df = stream_df.withColumn(
        "_digest", F.unhex(F.sha2(content_column, 256))
    ).drop(content_column)
    hashed_df = hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
    if not lateness:
        return hashed_df.dropDuplicates(["_digest"]).drop("_digest")
    watermarked_df = with_event_time(hashed_df, time_column, lateness)
    return watermarked_df.dropDuplicatesWithinWatermark(["_digest"]).drop(
        "_digest", "_instant"
    )
