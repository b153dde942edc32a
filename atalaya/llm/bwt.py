"""External-memory suffix array construction for short strings, built column by column.

Implements the algorithm of Bauer, Cox and Rosone ("Lightweight algorithms for constructing and
inverting the BWT of string collections", 2013), with the longest common prefix (LCP) extension of
Cox, Garofalo, Rosone and Sciortino ("Lightweight LCP construction for very large collections of
strings", 2016). Pass ``j`` inserts every string's suffix of length ``j`` using sequential file I/O.
Suffixes are never compared: the position of ``cS`` is derived from the number of occurrences of
``c`` before the position of ``S`` in the partial Burrows-Wheeler transform (BWT).
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyarrow import BufferReader, NativeFile
from pyarrow.fs import FileSystem

from atalaya.llm.ragged import lengths_to_offsets

# One row per suffix, in sorted order: the suffix ID, its preceding symbol (the BWT), and the
# length of its LCP with the previous row.
_ROW_DTYPE = np.dtype([("suffix", "<u4"), ("symbol", "<u2"), ("lcp", "<i2")])
# Symbol 0 is the sentinel that precedes each string; byte b is encoded as symbol b + 1.
_ALPHABET_SIZE = 257
_MAX_LCP = np.iinfo(np.int16).max


class SuffixArrayBlock(NamedTuple):
    """Consecutive suffix array entries, each with its LCP length against the previous entry."""

    string: np.ndarray
    start: np.ndarray
    lcp: np.ndarray


class _PassUpdates(NamedTuple):
    """Suffix insertions and LCP-only updates for one pass, sorted by position (``place``)."""

    place: np.ndarray
    is_new: np.ndarray
    suffix: np.ndarray
    lcp: np.ndarray


def build_suffix_array(
    strings: np.ndarray,
    lengths: np.ndarray,
    scratch_dir: str,
    block_rows: int = 1 << 17,
) -> Iterator[SuffixArrayBlock]:
    """Yield the suffix array in blocks. ``strings`` is a byte matrix with a padded string per row.

    Each pass reads the previous pass's file and writes a new one in ``scratch_dir``, ``block_rows``
    rows at a time. File names are unique so retries do not collide, and all files are cleaned up.
    """
    num_strings = len(strings)
    stride = strings.shape[1] + 1
    prev_symbols = np.pad(strings + np.uint16(1), ((0, 0), (1, 0))).ravel()
    ids = np.arange(num_strings)
    updates = _PassUpdates(
        ids, np.ones(num_strings, bool), ids * stride + lengths, 0 * ids
    )
    fs, dir_path = FileSystem.from_uri(scratch_dir)
    fs.create_dir(dir_path)
    temp_files, num_rows = [], 0

    def open_latest_file() -> NativeFile:
        return fs.open_input_stream(temp_files[-1]) if temp_files else BufferReader(b"")

    try:
        while updates.is_new.any():
            num_rows += int(updates.is_new.sum())
            scanner, file_path = _PassScanner(), f"{dir_path}/{uuid.uuid4().hex}"
            with open_latest_file() as source, fs.open_output_stream(
                file_path
            ) as target:
                temp_files.append(file_path)
                for start in range(0, num_rows, block_rows):
                    stop = min(start + block_rows, num_rows)
                    rows, is_new = _merged(source, updates, start, stop, prev_symbols)
                    target.write(rows.view(np.uint8))
                    scanner.feed(rows, is_new)
            if len(temp_files) > 1:
                fs.delete_file(temp_files.pop(0))
            updates = scanner.next_changes(num_strings)
        with open_latest_file() as source:
            while block := source.read(block_rows * _ROW_DTYPE.itemsize):
                rows = np.frombuffer(block, _ROW_DTYPE)
                yield SuffixArrayBlock(
                    *np.divmod(rows["suffix"].astype(np.int64), stride), rows["lcp"]
                )
    finally:
        for file_path in temp_files:
            fs.delete_file(file_path)


def _merged(
    source: NativeFile,
    updates: _PassUpdates,
    start: int,
    stop: int,
    prev_symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rows ``[start, stop)`` with the updates merged in, and a mask of the inserted rows."""
    block_slice = slice(*np.searchsorted(updates.place, (start, stop)))
    positions = updates.place[block_slice] - start
    is_insert = updates.is_new[block_slice]
    new_positions = positions[is_insert]
    new_suffixes = updates.suffix[block_slice][is_insert]
    rows = np.empty(stop - start, _ROW_DTYPE)
    is_new = np.zeros(stop - start, bool)
    is_new[new_positions] = True
    existing_bytes = source.read((len(rows) - len(new_positions)) * _ROW_DTYPE.itemsize)
    rows.view(np.uint64)[~is_new] = np.frombuffer(existing_bytes, np.uint64)
    rows["suffix"][new_positions] = new_suffixes
    rows["symbol"][new_positions] = prev_symbols[new_suffixes]
    rows["lcp"][positions] = updates.lcp[block_slice]
    return rows, is_new


class _PassScanner:
    """Computes the next pass's updates while scanning the current pass block by block.

    If ``S`` and ``T`` are adjacent among the rows with symbol ``c``, then ``cS`` and ``cT`` will
    be adjacent, and their LCP is one plus the minimum LCP between ``S`` and ``T``.
    """

    def __init__(self) -> None:
        self._seen = np.zeros(_ALPHABET_SIZE, np.int64)
        self._least_since_seen = np.full(_ALPHABET_SIZE, -1, np.int16)
        self._found = []

    def feed(self, rows: np.ndarray, is_new: np.ndarray) -> None:
        symbols = rows["symbol"].copy()
        lcp = np.concatenate([rows["lcp"], np.full(2, _MAX_LCP, np.int16)])
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=_ALPHABET_SIZE)
        offsets = lengths_to_offsets(counts)
        present_symbols = np.flatnonzero(counts)

        # Emit updates for each new row and the next with its symbol, which may be in a later block.
        is_new = is_new[order]
        needs_update = is_new | np.roll(is_new, 1)
        needs_update[offsets[present_symbols]] = True
        needs_update[: counts[0]] = False
        update_idx = np.flatnonzero(needs_update)
        row_idx = order[update_idx]
        symbol = symbols[row_idx]
        rank = update_idx - offsets[symbol]
        min_lcp = _range_minima(
            lcp, np.where(rank > 0, order[update_idx - 1] + 1, 0), row_idx + 1
        )
        min_lcp = np.where(
            rank > 0, min_lcp, np.minimum(min_lcp, self._least_since_seen[symbol])
        )
        self._found.append(
            (
                symbol,
                self._seen[symbol] + rank,
                is_new[update_idx],
                rows["suffix"][row_idx] - 1,
                min_lcp + 1,
            )
        )

        self._seen += counts
        self._least_since_seen = np.minimum(self._least_since_seen, lcp.min())
        tail_starts = order[offsets[present_symbols + 1] - 1] + 1
        self._least_since_seen[present_symbols] = _range_minima(
            lcp, tail_starts, len(rows) + 1
        )

    def next_changes(self, num_strings: int) -> _PassUpdates:
        symbol, rank, *rest = map(np.concatenate, zip(*self._found))
        positions = num_strings + lengths_to_offsets(self._seen[1:])[symbol - 1] + rank
        order = np.argsort(symbol, kind="stable")
        return _PassUpdates(*(column[order] for column in (positions, *rest)))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray | int
) -> np.ndarray:
    # Reverse the order so that reduceat does not scan the gaps between ascending ranges.
    bounds = np.column_stack(np.broadcast_arrays(starts, stops))[::-1].ravel()
    return np.minimum.reduceat(values, bounds)[::2][::-1]
