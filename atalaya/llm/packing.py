"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024) treats pieces
of equal length as interchangeable, so it can run on counts (Krell et al., 2021). The plan size
depends only on the sequence length, not on the number of documents. Each piece is then assigned a
slot by its rank among the pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atalaya.llm import ragged
from atalaya.llm.runtime import map_batches, settle, ship_library
from atalaya.llm.token_ids import ID_TYPE, SharedTokenizer
from atalaya.session import get_shuffle_partitions

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"


class SlotRange(NamedTuple):
    """Slots in consecutive sequences, reserved for equal-length pieces with consecutive ranks."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Each row has ``doc_id``, the zero-based ``piece`` index, the ``start`` and ``length`` of its
    tokens in the document, and their ``ids`` as little-endian unsigned 32-bit integers. Only the
    last piece of a document can be shorter than ``capacity``. A null or empty text produces one
    piece containing only ``end_id``. The ``tokenizers`` file is read on the driver and broadcast to
    the executors.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    ship_library(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        SharedTokenizer(tokenizer_json)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_tokenizer.value.encoder
        for batch in ragged.split_batches_by_size(batches, "text"):
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_index = ragged.segment_ids(ragged.lengths_to_offsets(piece_counts))
            piece_index = ragged.segment_positions(piece_counts)
            lengths = np.minimum(
                token_counts[doc_index] - piece_index * capacity, capacity
            )
            byte_offsets = ragged.lengths_to_offsets(lengths) * ID_TYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": lengths,
                    "ids": ragged.from_byte_buffers(
                        token_ids.view(np.uint8), byte_offsets
                    ),
                }
            )

    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return map_batches(texts, tokenize_batches, schema.toNullable())


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Pieces must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths
    raise ``ValueError``. Extra columns are preserved, but existing ``sequence_id`` and ``offset``
    columns are replaced. Sequences are filled contiguously from 0, and duplicate rows each get
    their own slot.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Salt the ranking window to avoid skew: a common length would otherwise go to a single task.
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(spark))
    ).alias("strip")
    salted_pieces = settle(pieces.select("length", salt, F.struct("*").alias("row")))
    bucket_counts = settle(salted_pieces.groupBy("length", "strip").count())
    if not bucket_counts.filter(
        ~F.col("length").between(1, capacity) | F.isnull("length")
    ).isEmpty():
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    plan = plan_slots(
        dict(bucket_counts.groupBy("length").sum("count").collect()), capacity
    )
    columns = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T
    slots = spark.createDataFrame(pa.table(list(columns), names=SlotRange._fields))

    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("strip")
    )
    rank_offsets = bucket_counts.select(
        "length", "strip", (cumulative_count - F.col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "strip").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        salted_pieces.withColumn("rank", F.row_number().over(bucket_window) - 1)
        .join(rank_offsets, ["length", "strip"])
        .withColumn("rank", F.col("earlier") + F.col("rank"))
        .join(F.broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing packing plan from a histogram of piece lengths.

    Sequences with the same layout are tracked as one run. Each length adds at most three runs, and
    a sequence holds fewer than sqrt(2 * capacity) distinct lengths, which bounds the plan size.
    """
    plan, num_sequences = [], 0
    open_runs: list[tuple[int, int, int]] = (
        []
    )  # (free tokens, first sequence ID, sequence count)
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_index = bisect_left(open_runs, (length,))
            if best_fit_index < len(open_runs):
                free_tokens, first_seq, run_size = open_runs.pop(best_fit_index)
            else:
                free_tokens = capacity
                first_seq = num_sequences
                run_size = -(-remaining // (capacity // length))
                num_sequences += run_size
            per_seq = min(free_tokens // length, remaining)
            num_filled = min(run_size, remaining // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_filled * per_seq - 1,
                    first_seq,
                    per_seq,
                    capacity - free_tokens,
                )
            )
            rank += num_filled * per_seq
            insort(open_runs, (free_tokens - per_seq * length, first_seq, num_filled))
            if num_filled < run_size:
                insort(
                    open_runs,
                    (free_tokens, first_seq + num_filled, run_size - num_filled),
                )
    return plan


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and ordered ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.reduce("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
