"""Vectorized token counting for SentencePiece byte-pair encoding (BPE) models.

The distinct pre-tokens in a batch of texts are concatenated into one symbol array. Each iteration
merges the lowest-rank pair of every pre-token in a few array operations, and drops pre-tokens that
have no merges left. Only the final symbol counts are retained.
"""

import heapq
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from atalaya.llm import ragged
from atalaya.llm.runtime import ship_library

# SentencePiece replaces spaces with this marker.
_SPACE_MARKER = "▁"
_NO_MERGE = 1 << 30
_NUM_CODE_POINTS = 0x110000
# Vectorized merging takes up to one iteration per symbol, so longer sequences use a priority queue.
_MAX_VECTORIZED_LENGTH = 256


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the SentencePiece token count ``n_tokens`` for each row.

    No BOS or EOS token is added, special token names are treated as plain text, nothing is
    truncated, and null text is treated as empty. The model file is read on the driver and broadcast
    to the executors. Raises ``ValueError`` unless it is a BPE model with byte fallback.
    """
    model = Path(model_path).read_bytes()
    merge_table(model).check()
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = merge_table(broadcast_model.value)
        for batch in ragged.split_batches_by_size(
            batches, "text", 2 * ragged.BATCH_BYTES
        ):
            counts = table.count(batch["text"].to_pylist())
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    text = F.coalesce("text", F.lit("")).cast("binary")
    df = docs.select(
        "doc_id", F.length(text).cast("bigint").alias("n_bytes"), text.alias("text")
    )
    return df.mapInArrow(
        count_partition_tokens,
        df.drop("text").schema.toNullable().add("n_tokens", "long"),
    )


class MergeTable:
    """A model's BPE merge rules, mapping each symbol pair to its rank and merged symbol.

    A character's symbol id is its code point. Longer pieces get ids above the code point range.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        self._pieces = pieces = model.id_to_piece(normal_ids)
        _, ranks = np.unique(
            -np.array(model.get_score(normal_ids)), return_inverse=True
        )
        symbols = {
            piece: _NUM_CODE_POINTS + index for index, piece in enumerate(pieces)
        }
        symbols |= {character: ord(character) for character in "".join(pieces)}

        self._merges = {
            symbols[piece[:split]] << 32
            | symbols[piece[split:]]: (rank, symbols[piece])
            for piece, rank in zip(pieces, ranks.tolist())
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._ranks, self._merged = np.array(
            [*self._merges.values(), (_NO_MERGE, 0)]
        ).T.copy()

        bigrams = {pair for piece in pieces for pair in zip(piece, piece[1:])}
        self._adjacent = pd.Index(
            [ord(a) << 32 | ord(b) for a, b in bigrams], dtype=np.int64
        )
        self._spans_words = any(
            a != _SPACE_MARKER and b == _SPACE_MARKER for a, b in bigrams
        )

        # Out-of-vocabulary characters fall back to one token per UTF-8 byte.
        self._tokens = np.ones(_NUM_CODE_POINTS + len(pieces), np.int8)
        self._tokens[0x80:0x800], self._tokens[0x800:0x10000] = 2, 3
        self._tokens[0x10000:_NUM_CODE_POINTS] = 4
        self._tokens[[ord(piece) for piece in pieces if len(piece) == 1]] = 1

    def check(self) -> None:
        """Raise ``ValueError`` if counts differ from the model's on text built from its vocabulary."""
        probes = [
            "".join(self._pieces[offset::499]) + "\U000f0000" for offset in range(499)
        ]
        expected = [len(ids) for ids in self._model.encode(probes, num_threads=1)]
        if self.count([probe.encode() for probe in probes]).tolist() != expected:
            raise ValueError(
                "not a byte-pair model with byte fallback and no user-defined pieces"
            )

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = pa.array(
            [self._model.normalize(text) for text in texts], pa.large_binary()
        )
        data, offsets = ragged.to_byte_buffers(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            byte0, byte1, byte2 = _SPACE_MARKER.encode()
            is_space = (
                (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
            )
            is_boundary[3 : len(is_space)] = is_space[3:] & ~is_space[:-3]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = ragged.from_byte_buffers(data, boundaries).dictionary_encode()
        counts = self._count_words(words.dictionary)[words.indices.to_numpy()]
        return ragged.segment_sums(counts, np.searchsorted(boundaries, offsets))

    def _count_words(self, words: pa.Array) -> np.ndarray:
        data, offsets = ragged.to_byte_buffers(words)
        symbols = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        offsets = ragged.lengths_to_offsets(data & 0xC0 != 0x80)[offsets]

        # Two characters can only be merged if they are adjacent in some vocabulary piece.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._adjacent.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        counts = np.empty(len(lengths), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for i in np.flatnonzero(~is_short):
            counts[i] = self._merge_by_queue(
                symbols[boundaries[i] : boundaries[i + 1]].tolist()
            )
        return ragged.segment_sums(counts, np.searchsorted(boundaries, offsets))

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count tokens per sequence, merging every sequence's best pair in each vectorized step."""
        counts = np.empty(len(lengths), np.int64)
        active = np.arange(len(lengths))
        while len(active):
            offsets = ragged.lengths_to_offsets(lengths)
            merge_ids = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            merge_ids[offsets[1:] - 1] = -1
            candidates = self._ranks[merge_ids] << 32 | np.arange(len(symbols))
            best_pairs = np.minimum.reduceat(candidates, offsets[:-1])
            is_done = best_pairs >> 32 == _NO_MERGE
            drop_mask = np.repeat(is_done, lengths)
            token_counts = self._tokens[symbols[drop_mask]]
            counts[active[is_done]] = ragged.segment_sums(
                token_counts, ragged.lengths_to_offsets(lengths[is_done])
            )

            left = best_pairs[~is_done] & 0xFFFFFFFF
            symbols[left], drop_mask[left + 1] = self._merged[merge_ids[left]], True
            symbols = symbols[~drop_mask]
            lengths = lengths[~is_done] - 1
            active = active[~is_done]
        return counts

    def _merge_by_queue(self, symbols: list[int]) -> int:
        """Count tokens in one long sequence using a heap, in ``_merge_in_step``'s merge order."""
        num_symbols, heap = len(symbols), []
        next_index = list(range(1, num_symbols + 2))
        prev_index = list(range(-1, num_symbols))

        def get_merge(left: int) -> tuple[int, int] | None:
            if left >= 0 and next_index[left] < num_symbols:
                return self._merges.get(symbols[left] << 32 | symbols[next_index[left]])
            return None

        def enqueue_merge(left: int) -> None:
            if merge := get_merge(left):
                heapq.heappush(heap, (merge[0], left, merge[1]))

        for left in range(num_symbols):
            enqueue_merge(left)
        while heap:
            rank, left, merged = heapq.heappop(heap)
            if get_merge(left) == (rank, merged):
                right = next_index[left]
                symbols[left], symbols[right] = merged, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                enqueue_merge(prev_index[left])
                enqueue_merge(left)
        return int(self._tokens[[symbol for symbol in symbols if symbol >= 0]].sum())


@lru_cache(maxsize=1)
def merge_table(model: bytes) -> MergeTable:
    """Return the merge table for a serialized model, cached per process."""
    return MergeTable(model)
