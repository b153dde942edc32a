"""N-gram hashing, sharding and counting."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.llm import ragged, shards
from atalaya.llm.runtime import map_batches
from atalaya.llm.shards import Entries
from atalaya.session import get_shuffle_partitions

_IS_WORD_BYTE = np.arange(256) > ord(" ")
_BEGIN, _END = ragged.mix64(np.array([1, 2], np.uint64))
# Bit width of the hash keys that identify n-grams.
_KEY_BITS = 48
_ROTATION_BITS = 5
BEGIN_KEY, END_KEY = (ragged.mix64(np.array([_BEGIN, _END])) >> (64 - _KEY_BITS)).view(
    np.int64
)
# Target shard size, measured as bytes of input text times the n-gram order.
_SHARD_BYTES = 8 << 20
# Target bytes of input text per slice; the slice count is capped at _MOST_SLICES.
_SLICE_BYTES = 16 << 20
_MOST_SLICES = 8
# These fields rarely change between consecutive counted n-grams, so they are run-length encoded.
_RUN_FIELDS = {"language": "language_run", "frequency": "frequency_run"}

COUNTS_OF_COUNTS_SCHEMA = (
    "language bigint, count bigint, size bigint, frequency bigint, length bigint"
)


@dataclass(frozen=True)
class Layout:
    """Partitioning of n-grams of up to ``order`` words into shards, and of shards into slices.

    N-grams with the same last two words share a shard, and those with the same second-to-last word
    share a slice. A slice therefore holds every continuation of its contexts and can be estimated
    independently.
    """

    order: int
    slices: int
    shards: int

    @classmethod
    def fitting(cls, texts: DataFrame, order: int) -> "Layout":
        """Choose a layout that keeps shards small regardless of the total size of ``text``."""
        total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
        num_slices = min(_MOST_SLICES, math.ceil(total_bytes / _SLICE_BYTES))
        min_shards = max(
            get_shuffle_partitions(texts.sparkSession),
            total_bytes * order / _SHARD_BYTES,
        )
        return cls(order, num_slices, math.ceil(min_shards / num_slices) * num_slices)

    def shard_of(self, language: np.ndarray, words: Sequence[np.ndarray]) -> np.ndarray:
        """Return the shard ID of each n-gram, given its word keys ordered last word first."""
        suffix_keys = ngram_keys(language, words[:2])[-1]
        if len(words) == 1:
            return _range_partition_ids(suffix_keys, self.shards)
        index_in_slice = _range_partition_ids(suffix_keys, self.shards // self.slices)
        return index_in_slice * self.slices + _range_partition_ids(
            words[1], self.slices
        )

    def slice_of(self, shard: np.ndarray | Column) -> np.ndarray | Column:
        """Return the slice ID of each shard."""
        return shard % self.slices


def language_key() -> Column:
    """Return the hash key of ``lang``, which is also the key of that language's empty n-gram."""
    return F.shiftrightunsigned(F.xxhash64("lang"), 64 - _KEY_BITS).alias("language")


def word_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the token keys at lags 0 to ``order - 1``, and the token count of each text.

    A text's tokens are its begin marker, its words and its end marker.
    """
    hashes, offsets = ragged.word_hashes(texts, _IS_WORD_BYTE)
    marker_positions = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
    hashes = np.insert(hashes, marker_positions, np.tile([_BEGIN, _END], len(texts)))
    run_positions = ragged.segment_positions(np.diff(ragged.run_offsets(hashes)))
    keys = [(ragged.mix64(hashes, run_positions) >> (64 - _KEY_BITS)).view(np.int64)]
    lengths = np.diff(offsets) + 2
    starts = ragged.lengths_to_offsets(lengths)[:-1]
    for _ in range(1, order):
        keys.append(np.roll(keys[-1], 1))
        keys[-1][starts] = keys[0][starts]
    return keys, lengths


def ngram_keys(language: np.ndarray, words: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the keys of each n-gram's suffixes, shortest first; ``words`` is last word first."""
    rotated = (_rotate_keys(keys, lag) for lag, keys in enumerate(words[1:], 1))
    return list(accumulate(rotated, np.bitwise_xor, initial=language ^ words[0]))


def unpack_word_keys(ngrams: Entries) -> list[np.ndarray]:
    """Return the word keys of the n-grams, last word first."""
    return [values for name, values in ngrams.items() if name.startswith("word")]


def count_ngrams(
    texts: DataFrame, layout: Layout, slice_ids: Sequence[int]
) -> DataFrame:
    """Count the highest-order n-grams in ``text``, returning one row per shard of the given slices.

    ``classes`` holds the ``compute_counts_of_counts`` result for the shard's n-grams of two or
    more words.
    """
    is_selected_shard = np.isin(layout.slice_of(np.arange(layout.shards)), slice_ids)
    # Store word keys rather than n-gram keys, because they are far more repetitive.
    field_names = [
        "language",
        *(f"word{lag}" for lag in range(layout.order)),
        "frequency",
    ]

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_size(
            batches, "text", ragged.BATCH_BYTES // 8
        ):
            words, lengths = word_keys(batch["text"], layout.order)
            language = np.repeat(batch["language"].to_numpy(), lengths)
            is_selected = is_selected_shard[layout.shard_of(language, words)]
            is_selected[ragged.lengths_to_offsets(lengths)[:-1]] = False
            ngrams = dict(zip(field_names, [language, *words, np.ones_like(language)]))
            ngrams = _aggregate_ngrams(
                shards.take_entries(ngrams, np.flatnonzero(is_selected))
            )
            yield shards.partition_by_shard(
                layout.shard_of(ngrams["language"], unpack_word_keys(ngrams)), ngrams
            )

    def aggregate_shard(table: pa.Table) -> pa.Table:
        shard_counts = _encode_shard_counts(
            table["shard"][0].as_py(), _aggregate_ngrams(shards.flatten_entries(table))
        )
        levels = enumerate(decode_levels(shard_counts), 1)
        histogram = pa.concat_tables(
            compute_counts_of_counts(level, length) for length, level in levels
        )
        histogram = histogram.to_struct_array().combine_chunks()
        histogram = histogram.filter(histogram.field("length").to_numpy() > 1)
        return pa.table(
            shard_counts.append_column(
                "classes", shards.to_list_array(histogram, [0, len(histogram)])
            )
        )

    schema = ", ".join(
        ["shard bigint", *(f"{name} array<bigint>" for name in field_names)]
    )
    partial_counts = map_batches(
        texts.select(language_key(), "text"), extract_ngrams, schema
    )
    run_length_fields = (f"{name} array<bigint>" for name in _RUN_FIELDS.values())
    output_schema = ", ".join(
        [
            schema,
            *run_length_fields,
            f"classes array<struct<{COUNTS_OF_COUNTS_SCHEMA}>>",
        ]
    )
    return partial_counts.groupBy("shard").applyInArrow(aggregate_shard, output_schema)


def compute_counts_of_counts(level: Entries, length: int) -> pa.Table:
    """Return the number of n-grams and their total frequency for each language and ``count``."""
    group_keys = ["language", "count"]
    grouped = pa.table(
        shards.select_fields(level, [*group_keys, "frequency"])
    ).group_by(group_keys, use_threads=False)
    totals = grouped.aggregate([([], "count_all"), ("frequency", "sum")])
    totals = totals.rename_columns({"count_all": "size", "frequency_sum": "frequency"})
    return totals.append_column("length", pa.repeat(length, len(totals)))


def map_levels(
    counts: DataFrame,
    func: Callable[[int, list[Entries]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard's ID and decoded levels, and return the resulting rows."""

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, shard in enumerate(batch["shard"].to_pylist()):
                yield from func(shard, decode_levels(batch.slice(row_index, 1)))

    return map_batches(counts, process_shards, schema)


def decode_levels(counts: pa.Table | pa.RecordBatch) -> list[Entries]:
    """Decode a shard into one level per n-gram order, lowest order first.

    Each n-gram has a key, ``gram``, and a ``count``. At the highest order, ``count`` is the raw
    frequency. At lower orders it is the continuation count (the number of distinct preceding
    words), and the corresponding longer n-grams are contiguous in the next level. Unigram counts
    are local to the shard.
    """
    level = shards.flatten_entries(counts)
    for name, run_length_field in _RUN_FIELDS.items():
        level[name] = np.repeat(level[name], level.pop(run_length_field))
    words = unpack_word_keys(level)
    level |= {
        "gram": ngram_keys(level["language"], words)[-1],
        "count": level["frequency"],
    }
    levels = [level]
    for lag in range(len(words) - 1, 0, -1):
        suffixes = dict(levels[0])
        suffixes["gram"] = suffixes["gram"] ^ _rotate_keys(
            suffixes.pop(f"word{lag}"), lag
        )
        run_offsets = ragged.run_offsets(suffixes["gram"])
        levels.insert(
            0, _merge_runs(suffixes, run_offsets) | {"count": np.diff(run_offsets)}
        )
    return levels


def _encode_shard_counts(shard: int, ngrams: Entries) -> pa.RecordBatch:
    """Encode a shard's distinct n-grams as a single row that ``decode_levels`` can read."""
    fields = dict(ngrams)
    for name, run_length_field in _RUN_FIELDS.items():
        offsets = ragged.run_offsets(ngrams[name])
        fields |= {name: ngrams[name][offsets[:-1]], run_length_field: np.diff(offsets)}
    arrays = {
        name: shards.to_list_array(values, [0, len(values)])
        for name, values in fields.items()
    }
    return pa.record_batch({"shard": [shard]} | arrays)


def _aggregate_ngrams(ngrams: Entries) -> Entries:
    """Sum frequencies per distinct n-gram, clustering the result by language and then by suffix."""
    keys = [
        ngrams["language"],
        *ngram_keys(ngrams["language"], unpack_word_keys(ngrams)),
    ]
    ranks = np.zeros(len(keys[0]), np.int64)
    for key in keys:
        codes, uniques = pd.factorize(key)
        if (int(ranks.max(initial=0)) + 1) * len(uniques) >= 2**63:
            ranks = np.unique(ranks, return_inverse=True)[1]
        ranks = ranks * len(uniques) + codes
    sort_indices = np.argsort(ranks)
    return _merge_runs(
        shards.take_entries(ngrams, sort_indices),
        ragged.run_offsets(keys[-1][sort_indices]),
    )


def _merge_runs(ngrams: Entries, offsets: np.ndarray) -> Entries:
    return shards.take_entries(ngrams, offsets[:-1]) | {
        "frequency": ragged.segment_sums(ngrams["frequency"], offsets)
    }


def _rotate_keys(keys: np.ndarray, lag: int) -> np.ndarray:
    """Bit-rotate word keys according to their lag, so that their XOR identifies an n-gram."""
    shift = _ROTATION_BITS * lag
    return (keys >> shift) | ((keys & (2**shift - 1)) << (_KEY_BITS - shift))


def _range_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each key to one of ``num_partitions`` equal-width ranges."""
    return (keys >> _KEY_BITS // 2) * num_partitions >> _KEY_BITS // 2
