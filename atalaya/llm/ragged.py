"""Ragged array utilities: variable-length segments stored as one flat array plus offsets.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep batches small: intermediate arrays are a few dozen times the size of the input text.
BATCH_BYTES = 2 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``column`` each, overshooting by at most one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        boundaries = run_offsets(lengths_to_offsets(lengths)[:-1] // target_bytes)
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def to_byte_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array, treating nulls as empty strings."""
    array = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers; the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each value within its segment, given the segment lengths."""
    return concat_ranges(np.zeros(len(lengths), np.int64), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment; an empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash 64-bit values with a small integer salt, using the SplitMix64 finaliser."""
    mixed = values + np.multiply(np.asarray(salt).astype(np.uint64), _GOLDEN_RATIO)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def slice_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice."""
    block_counts = (lengths + 7) // 8
    block_offsets = segment_positions(block_counts) * 8
    blocks = sliding_byte_view(data, "<u8")[
        np.repeat(starts, block_counts) + block_offsets
    ]
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    block_hashes = mix64(
        blocks & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)], remaining_bytes
    )
    return segment_sums(
        block_hashes.view(np.int64), lengths_to_offsets(block_counts)
    ).view(np.uint64)


def word_hashes(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, where a word is a maximal run of word bytes."""
    data, offsets = to_byte_buffers(texts)
    delimited = np.insert(data, offsets, ord(" "))
    offsets = offsets + np.arange(len(offsets))
    word_mask = np.frombuffer(
        delimited.tobytes().translate(is_word_byte.tobytes()), bool
    )
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    return slice_hashes(delimited, starts, ends - starts), np.searchsorted(
        starts, offsets
    )
