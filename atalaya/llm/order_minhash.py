"""Order MinHash sketches of texts (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each shingle is labelled with its number of prior occurrences, so repeats are treated as distinct.
Each permutation selects the bottom-k labelled shingles and hashes them in text order. Two texts
collide on a permutation only if they contain those shingles in the same order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from atalaya.llm import ragged

SKETCH_SCHEMA = (
    "digest binary, size bigint, buckets array<bigint>, parity array<bigint>"
)

_PARITY_WORDS = 64
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_MAX_CELLS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch parameters, and the number of collisions that guarantees a pair is a candidate.

    With the defaults, a pair of long texts at similarity 0.8 collides on 14 permutations on
    average. The probability of fewer than four collisions is below 1e-4, or 1e-11 at similarity 0.9.
    """

    shingle_words: int = 5
    picks: int = 3
    permutations: int = 48
    agreements: int = 4

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle hashes of each text.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        word_hashes, offsets = ragged.word_hashes(pc.utf8_lower(texts), _IS_WORD_BYTE)
        pad_width = self.shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_width), 0)
        hashes = np.zeros(len(padded) - pad_width, np.uint64)
        for word_index in range(self.shingle_words):
            hashes = (hashes << 7 | hashes >> 57) ^ padded[
                word_index : word_index + len(hashes)
            ]
        word_counts = np.diff(offsets)
        starts = offsets[:-1] + pad_width * np.arange(len(word_counts))
        for start, num_shingles in zip(
            starts, np.maximum(word_counts - pad_width, word_counts > 0)
        ):
            yield hashes[start : start + num_shingles]

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the ``SKETCH_SCHEMA`` columns for non-null texts.

        ``digest`` identifies the sequence of shingles, or the text itself if it has no words.
        ``buckets`` holds one hash per permutation. Each labelled shingle flips one bit of
        ``parity``, so the Hamming distance between two parities is a lower bound on the number of
        shingles in which the texts differ.
        """
        seeds = ragged.mix64(np.arange(self.permutations, dtype=np.uint64), 1)
        multipliers = (seeds >> 32).astype(np.uint32)[:, None] | 1
        bottom_k = np.zeros((len(texts), self.permutations, self.picks), np.uint64)
        parity_bits = np.zeros((len(texts), 64 * _PARITY_WORDS), np.uint8)
        digests = []
        sizes = np.zeros(len(texts), np.int64)
        for row, shingles in enumerate(self.shingles(texts)):
            sizes[row] = len(shingles)
            if not len(shingles):
                digests.append(
                    xxhash.xxh3_128_digest(texts[row].as_py().encode(), seed=1)
                )
                continue
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            labelled_hashes = ragged.mix64(shingles, _count_prior_occurrences(shingles))
            indices = _bottom_k_indices(
                labelled_hashes.astype(np.uint32), multipliers, self.picks
            )
            bottom_k[row, :, : indices.shape[1]] = labelled_hashes[np.sort(indices)]
            bit_indices = (labelled_hashes >> 32).view(np.int64) % parity_bits.shape[1]
            parity_bits[row] = (
                np.bincount(bit_indices, minlength=parity_bits.shape[1]) & 1
            )

        buckets = seeds
        for i in range(self.picks):
            buckets = ragged.mix64(buckets ^ bottom_k[sizes > 0, :, i])
        return {
            "digest": pa.array(digests, pa.binary()),
            "size": pa.array(sizes),
            "buckets": _to_list_array(buckets, (sizes > 0) * self.permutations),
            "parity": _to_list_array(
                np.packbits(parity_bits), np.full(len(texts), _PARITY_WORDS)
            ),
        }


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    prior_counts = np.zeros(len(values), np.int64)
    if (sorted_values[1:] == sorted_values[:-1]).any():
        run_lengths = np.diff(ragged.run_offsets(sorted_values))
        prior_counts[np.argsort(values, kind="stable")] = ragged.segment_positions(
            run_lengths
        )
    return prior_counts


def _bottom_k_indices(
    hashes: np.ndarray, multipliers: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` smallest permuted hashes for each odd multiplier."""
    indices = np.empty((len(multipliers), min(k, len(hashes))), np.int64)
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(hashes))
    for start in range(0, len(multipliers), chunk_size):
        permuted = multipliers[start : start + chunk_size] * hashes
        rows = np.arange(len(permuted))
        for rank in range(indices.shape[1]):
            indices[start : start + chunk_size, rank] = min_indices = permuted.argmin(
                axis=1
            )
            permuted[rows, min_indices] = 0xFFFFFFFF
    return indices


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = ragged.lengths_to_offsets(lengths).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel().view(np.int64))
