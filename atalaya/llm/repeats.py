"""Cross-document exact substring deduplication using sharded suffix arrays.

A single suffix array over the whole corpus cannot be built in parallel. However, two *windows* of
``min_length`` bytes can only match if they have the same *anchor* (minimizer): the half-length
substring with the smallest hash. Texts are therefore split into *fragments*, runs of windows that
share an anchor. Fragments are sharded by anchor, and each shard builds its own suffix array:

1. Each block of documents emits its anchors, which are counted to find those in multiple documents.
2. Only fragments with those anchors are shuffled. Identical fragments are deduplicated per block
   and again per shard, keeping the earliest. To avoid skew, fragments with a hot anchor are split
   into individual windows and partitioned by content hash.
3. Each shard sorts the suffixes of its fragments (``atalaya.llm.bwt``). Adjacent suffixes with a
   common prefix of ``min_length`` bytes are the same window, which is marked as a duplicate in all
   but the earliest document.
4. Each block removes the duplicate spans from its texts.

Hashes are used only for routing. Windows are always compared by their bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atalaya.llm import ragged
from atalaya.llm.bwt import build_suffix_array
from atalaya.llm.runtime import release_memory, ship_library
from atalaya.session import get_shuffle_partitions
from atalaya.sources.scratch import scratch_folder

_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, length: bigint>>, kept binary"
)
# Use one row per (block, shard) pair, because per-row overhead exceeds the size of an anchor.
_ANCHORS_SCHEMA = "group bigint, shard bigint, anchor array<int>, copies array<int>"
_FRAGMENTS_SCHEMA = (
    "group bigint, shard bigint, anchor array<int>, rank array<bigint>, start array<int>, "
    "length array<smallint>, lost array<boolean>, text binary"
)
_SPANS_SCHEMA = "group bigint, start array<int>, length array<smallint>"
_FRAGMENT_FIELDS = {
    "anchor": "<i4",
    "rank": "<i8",
    "start": "<i4",
    "length": "<i2",
    "lost": "?",
}

_MIN_BLOCK_BYTES = 1 << 19
_HASH_CHUNK_SIZE = 1 << 16
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_duplicate_spans(
    docs: DataFrame,
    min_length: int = 50,
    *,
    whole_characters: bool = False,
    block_bytes: int = 4 << 20,
    crowded_above: int = 10_000,
    work_folder: str | None = None,
) -> DataFrame:
    """Remove spans of at least ``min_length`` bytes that also occur under a smaller ``doc_id``.

    Matching uses the UTF-8 bytes of the original texts. Matches never cross document boundaries,
    and duplicates within a document are kept. In each output row, ``text`` is replaced by
    ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, overwriting any input columns
    with those names. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and null ids sort last.

    ``whole_characters`` expands spans to character boundaries so the output remains valid UTF-8.
    The other options do not affect the result: ``block_bytes`` is the approximate amount of text a
    task holds at once, ``crowded_above`` is the occurrence count above which an anchor is split as
    a hot key, and ``work_folder`` is where suffix arrays are built (by default under
    ``spark.checkpoint.dir``).
    """
    if not 8 <= min_length <= 10_000:
        raise ValueError("min_length must be from 8 to 10,000 bytes")
    spark = docs.sparkSession
    ship_library(spark)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    min_groups = min(
        get_shuffle_partitions(spark), math.ceil(total_bytes / _MIN_BLOCK_BYTES)
    )
    num_groups = max(math.ceil(total_bytes / block_bytes), min_groups)
    folder = work_folder or scratch_folder(spark, "suffixes")
    stages = _DeduplicationStages(num_groups, min_length, whole_characters, folder)

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    replaced_cols = ("text", *result_schema.names)
    other_cols = [
        F.col(_quote_identifier(name))
        for name in docs.columns
        if name.lower() not in replaced_cols
    ]
    blocks = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_groups)).alias("group"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias("rank"),
        F.col("text").cast("binary").alias("text"),
        F.struct(*other_cols).alias("row"),
    )
    output_schema = StructType([blocks.schema["row"], *result_schema])
    # All three passes over the blocks reuse the same shuffle output.
    blocks = blocks.groupBy("group")

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return stages.find_repeats(batches)

    def remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
        # The suffix arrays are no longer needed, and this final pass uses far less memory.
        release_memory()
        return stages.cut_spans(block, spans)

    anchors_df = blocks.applyInArrow(
        lambda key, block: stages.report_anchors(key[0].as_py(), block), _ANCHORS_SCHEMA
    )
    # Each block emits an anchor only once. The window sum and collect_list share one shuffle by shard.
    shared_anchors_df = (
        anchors_df.repartition("shard")
        .select("group", "shard", F.inline(F.arrays_zip("anchor", "copies")))
        .withColumn(
            "total", F.sum("copies").over(Window.partitionBy("anchor", "shard"))
        )
        .where("total > 1")
        .groupBy("group", "shard", (F.col("total") > crowded_above).alias("is_crowded"))
        .agg(F.collect_list("anchor").alias("anchor"))
    )
    fragments_df = blocks.cogroup(shared_anchors_df.groupBy("group")).applyInArrow(
        lambda key, block, anchors: stages.send_fragments(
            key[0].as_py(), block, anchors
        ),
        _FRAGMENTS_SCHEMA,
    )
    spans_df = fragments_df.groupBy("shard").applyInArrow(
        find_duplicate_spans, _SPANS_SCHEMA
    )
    deduplicated_df = blocks.cogroup(spans_df.groupBy("group")).applyInArrow(
        remove_spans, output_schema
    )
    return deduplicated_df.select("row.*", *result_schema.names)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class _DocumentBlock:
    """A block's documents in one contiguous byte buffer, ordered identically on every pass."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by([("rank", "ascending"), ("text", "ascending")])
        self.data, self.offsets = ragged.to_byte_buffers(self.table["text"])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class _FragmentLayout(NamedTuple):
    """Fragment positions and anchors in a block. An anchor's upper 32 bits hold its shard id."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class _DeduplicationStages:
    """Executor-side stages, each of which processes one block or one shard."""

    groups: int
    window: int
    whole_characters: bool
    folder: str

    @property
    def anchor_length(self) -> int:
        return self.window // 8 * 4

    @property
    def most_windows(self) -> int:
        return self.window - self.anchor_length + 1

    @property
    def fragment_type(self) -> np.dtype:
        text_dtype = ("u1", self.window + self.most_windows - 1)
        partition_fields = [("group", "<i8"), ("shard", "<i8")]
        return np.dtype(
            [*partition_fields, *_FRAGMENT_FIELDS.items(), ("text", text_dtype)]
        )

    def report_anchors(self, group: int, table: pa.Table) -> pa.Table:
        block = _DocumentBlock(table)
        layout = self._cut(block)
        order = np.argsort(layout.anchors)
        anchors = layout.anchors[order]
        doc_indices = block.document_at(layout.starts)[order]
        offsets = ragged.run_offsets(anchors)
        run_starts = offsets[:-1]
        counts = np.diff(offsets)
        is_shared = (
            ragged.segment_sums(
                doc_indices != np.repeat(doc_indices[run_starts], counts), offsets
            )
            > 0
        )
        anchors = anchors[run_starts]
        counts = np.where(is_shared, counts, 1).astype(np.int32)
        shards, list_cols = _group_into_lists(
            anchors >> 32, anchor=anchors.astype(np.int32), copies=counts
        )
        return pa.table(
            {"group": np.full(len(shards), group), "shard": shards} | list_cols
        )

    def send_fragments(
        self, group: int, table: pa.Table, shared_anchors: pa.Table
    ) -> pa.Table:
        block = _DocumentBlock(table)
        shared_anchors = _explode_lists(shared_anchors, "anchor")
        layout = self._cut(block)
        anchor_index = pd.Index(
            shared_anchors["shard"] << 32 | shared_anchors["anchor"].astype(np.uint32)
        )
        match_indices = anchor_index.get_indexer(layout.anchors)
        layout = _FragmentLayout(*(column[match_indices >= 0] for column in layout))
        fragments = self._read(group, block, layout)

        is_hot_key = (
            shared_anchors["is_crowded"][match_indices[match_indices >= 0]]
            & ~fragments["lost"]
        )
        starts = ragged.concat_ranges(
            layout.starts[is_hot_key], layout.lengths[is_hot_key] - self.window + 1
        )
        output_tables = [_build_fragment_rows(group, fragments[~is_hot_key])]
        for chunk_offset in range(0, len(starts), _HASH_CHUNK_SIZE):
            window_starts = starts[chunk_offset : chunk_offset + _HASH_CHUNK_SIZE]
            lengths = np.full(len(window_starts), self.window)
            content_keys = self._sharded(
                ragged.slice_hashes(block.data, window_starts, lengths)
            )
            window_layout = _FragmentLayout(window_starts, lengths, content_keys)
            output_tables.append(
                _build_fragment_rows(group, self._read(group, block, window_layout))
            )
        return pa.concat_tables(output_tables)

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fragments = np.empty(0, self.fragment_type)
        for batch in batches:
            fragments = np.concatenate([fragments, self._records(batch)])
            is_duplicate = fragments["lost"].copy()
            is_duplicate[~is_duplicate] = _has_earlier_copy(fragments[~is_duplicate])
            yield _build_span_rows(
                *(
                    fragments[name][is_duplicate]
                    for name in ("group", "start", "length")
                )
            )
            fragments = fragments[~is_duplicate]

        # A fragment whose anchor is now unique cannot share a window with any other fragment.
        fragments = fragments[pd.Index(fragments["anchor"]).duplicated(keep=False)]
        edges = np.diff(self._lost_windows(fragments), prepend=False, append=False)
        fragment_indices, edge_positions = np.nonzero(edges)
        fragment_indices = fragment_indices[::2]
        run_starts = edge_positions[::2]
        run_ends = edge_positions[1::2]
        starts = fragments["start"][fragment_indices] + run_starts
        yield _build_span_rows(
            fragments["group"][fragment_indices],
            starts,
            run_ends - run_starts + self.window - 1,
        )

    def cut_spans(self, table: pa.Table, spans: pa.Table) -> pa.Table:
        block = _DocumentBlock(table)
        spans = _explode_lists(spans, "start", "length")
        order = np.argsort(spans["start"])
        starts = spans["start"][order].astype(np.int64)
        ends = starts + spans["length"][order]
        doc_indices = block.document_at(starts)
        if self.whole_characters:
            is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
            is_continuation_byte[block.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation_byte[starts]
                ends = ends + is_continuation_byte[ends]
        ends = np.maximum.accumulate(ends)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
        starts = starts[is_gap[:-1]]
        doc_indices = doc_indices[is_gap[:-1]]
        ends = ends[is_gap[1:]]

        boundaries = np.column_stack([starts, ends]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(block.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = np.searchsorted(doc_indices, np.arange(len(block.offsets)))
        cumulative_removed = ragged.lengths_to_offsets(ends - starts)[span_offsets]
        merged_spans = pa.StructArray.from_arrays(
            [starts - block.offsets[doc_indices], ends - starts], ["start", "length"]
        )
        return pa.table(
            {
                "row": block.table["row"],
                "n_bytes": np.diff(block.offsets),
                "spans": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), merged_spans
                ),
                "kept": ragged.from_byte_buffers(
                    block.data[keep_mask], block.offsets - cumulative_removed
                ),
            }
        )

    def _cut(self, block: _DocumentBlock) -> _FragmentLayout:
        """Split the block into fragments that cover each window exactly once."""
        change_points, hashes = _find_anchor_changes(
            block.data, self.window, self.anchor_length
        )
        run_starts = ragged.run_offsets(hashes)[:-1]
        change_points = change_points[run_starts]
        anchors = self._sharded(hashes[run_starts])

        start_limits = np.maximum(
            block.offsets[:-1], block.offsets[1:] - self.window + 1
        )
        boundaries = np.sort(
            np.concatenate([change_points, block.offsets, start_limits])
        )
        boundaries = boundaries[ragged.run_offsets(boundaries)[:-1]]
        starts = boundaries[:-1]
        window_counts = np.diff(boundaries)
        within_document = starts < start_limits[block.document_at(starts)]
        starts = starts[within_document]
        window_counts = window_counts[within_document]

        # Only periodic text can have the same anchor for more than most_windows windows in a row.
        fragment_counts = -(-window_counts // self.most_windows)
        window_offsets = ragged.segment_positions(fragment_counts) * self.most_windows
        starts = np.repeat(starts, fragment_counts) + window_offsets
        window_counts = np.minimum(
            np.repeat(window_counts, fragment_counts) - window_offsets,
            self.most_windows,
        )
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
        return _FragmentLayout(starts, window_counts + self.window - 1, anchors)

    def _sharded(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % self.groups << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def _read(
        self, group: int, block: _DocumentBlock, layout: _FragmentLayout
    ) -> np.ndarray:
        """Build fragment records, setting ``lost`` on those with an earlier copy in this block."""
        width = self.fragment_type["text"].shape[0]
        texts = sliding_window_view(np.pad(block.data, (0, width)), width)[
            layout.starts
        ]
        fragments = np.zeros(len(texts), self.fragment_type)
        fragments["start"], fragments["length"] = layout.starts, layout.lengths
        fragments["shard"], fragments["anchor"] = (
            layout.anchors >> 32,
            layout.anchors.astype(np.int32),
        )
        fragments["rank"] = block.table["rank"].to_numpy()[
            block.document_at(layout.starts)
        ]
        fragments["text"] = texts * (np.arange(width) < layout.lengths[:, None])
        fragments["lost"] = _has_earlier_copy(fragments)
        return fragments

    def _records(self, batch: pa.RecordBatch) -> np.ndarray:
        """Deserialize rows produced by ``_build_fragment_rows`` into fragment records."""
        fields = _explode_lists(batch.drop_columns("text"), *_FRAGMENT_FIELDS)
        fragments = np.zeros(len(fields["group"]), self.fragment_type)
        for name, values in fields.items():
            fragments[name] = values
        fragments["text"][_shuffle_byte_mask(fragments)] = ragged.to_byte_buffers(
            batch["text"]
        )[0]
        return fragments

    def _lost_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Return a mask of the windows in each fragment that also occur in an earlier document."""
        is_duplicate = np.zeros((len(fragments), self.most_windows), bool)
        lengths = fragments["length"].astype(np.int64)
        window_batches = [
            [
                column[batch.start + self.window <= lengths[batch.string]]
                for column in batch
            ]
            for batch in build_suffix_array(fragments["text"], lengths, self.folder)
        ]
        if window_batches:
            fragment_indices, starts, lcp = map(np.concatenate, zip(*window_batches))
            ranks = fragments["rank"][fragment_indices]
            is_run_start = lcp < self.window
            min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_run_start))
            is_duplicate[fragment_indices, starts] = (
                ranks > min_ranks[np.cumsum(is_run_start) - 1]
            )
        return is_duplicate


def _group_into_lists(
    keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the sorted distinct keys and each column's values collected into one list per key."""
    order = np.argsort(keys, kind="stable")
    offsets = ragged.run_offsets(keys[order]).astype(np.int32)
    list_cols = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return keys[order[offsets[:-1]]], list_cols


def _explode_lists(
    rows: pa.Table | pa.RecordBatch, *list_cols: str
) -> dict[str, np.ndarray]:
    """Explode parallel list columns, repeating the other columns for each element."""
    counts = pc.list_value_length(rows[list_cols[0]]).to_numpy()
    scalar_cols = (name for name in rows.schema.names if name not in list_cols)
    exploded = {
        name: pc.list_flatten(rows[name]).to_numpy(zero_copy_only=False)
        for name in list_cols
    }
    return exploded | {
        name: np.repeat(rows[name].to_numpy(), counts) for name in scalar_cols
    }


def _shuffle_byte_mask(fragments: np.ndarray) -> np.ndarray:
    """Return a mask of the ``text`` bytes to shuffle, excluding padding and known duplicates."""
    lengths = np.where(fragments["lost"], 0, fragments["length"])
    return np.arange(fragments["text"].shape[1], dtype=np.int16) < lengths[:, None]


def _build_fragment_rows(group: int, fragments: np.ndarray) -> pa.Table:
    """Serialize fragments into one row per shard, concatenating their texts.

    Known duplicates are partitioned by block instead of by anchor.
    """
    shards = np.where(fragments["lost"], group, fragments["shard"])
    order = np.argsort(shards, kind="stable")
    fragments, shards = fragments[order], shards[order]
    byte_mask = _shuffle_byte_mask(fragments)
    offsets = ragged.lengths_to_offsets(byte_mask.sum(axis=1))[
        ragged.run_offsets(shards)
    ]
    texts = ragged.from_byte_buffers(fragments["text"][byte_mask], offsets)
    shards, list_cols = _group_into_lists(
        shards, **{name: fragments[name] for name in _FRAGMENT_FIELDS}
    )
    return pa.table(
        {
            "group": np.full(len(shards), group),
            "shard": shards,
            **list_cols,
            "text": texts,
        }
    )


def _build_span_rows(
    groups: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Group duplicate spans into one row per affected block."""
    groups, list_cols = _group_into_lists(
        groups, start=starts.astype(np.int32), length=lengths.astype(np.int16)
    )
    return pa.record_batch({"group": groups} | list_cols)


def _has_earlier_copy(fragments: np.ndarray) -> np.ndarray:
    texts = fragments["text"]
    lengths = fragments["length"]
    data = texts[np.arange(texts.shape[1], dtype=np.uint16) < lengths[:, None]]
    encoded = ragged.from_byte_buffers(
        data, ragged.lengths_to_offsets(lengths)
    ).dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    ranks = fragments["rank"].copy()
    min_ranks = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_ranks, text_ids, ranks)
    return ranks > min_ranks[text_ids]


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor may change and each new anchor's 64-bit hash."""
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_offset in range(0, len(data) - window_size + 1, _HASH_CHUNK_SIZE):
        chunk = data[chunk_offset : chunk_offset + _HASH_CHUNK_SIZE + window_size - 1]
        ngram_hashes = ragged.sliding_byte_view(chunk, "<u4") * np.uint32(0x9E3779B1)
        ngram_hashes ^= ngram_hashes >> 15
        hashes = np.zeros(len(chunk) - anchor_length + 1, np.uint32)
        for offset in range(0, anchor_length, 4):
            hashes += ngram_hashes[offset : offset + len(hashes)]
            hashes *= np.uint32(0x85EBCA6B)

        minimizers = hashes.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, window_size - anchor_length + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        minimizer_changes = ragged.run_offsets(minimizers)[:-1]
        positions = (minimizers[minimizer_changes] & 0xFFFFFFFF).astype(np.int64)
        anchor_hashes = ragged.slice_hashes(
            chunk, positions, np.full(len(positions), anchor_length)
        )
        run_starts = ragged.run_offsets(anchor_hashes)[:-1]
        change_points.append(chunk_offset + minimizer_changes[run_starts])
        anchors.append(anchor_hashes[run_starts])
    return np.concatenate(change_points), np.concatenate(anchors)
