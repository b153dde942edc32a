"""Utilities for packing many small entries into rows of a ``shard`` id and parallel arrays.

Spark shuffles and groups packed rows using far less time and disk space than one row per entry.
"""

from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from atalaya.llm import ragged

Entries = dict[str, np.ndarray]


def partition_by_shard(
    shards: np.ndarray | int, entries: Entries, **constants: int
) -> pa.RecordBatch:
    """Pack entries into one row per shard, preserving their order and adding constant columns."""
    if np.ndim(shards):
        order = stable_argsort(shards)
        shards, entries = shards[order], take_entries(entries, order)
    shards = np.broadcast_to(shards, len(next(iter(entries.values()))))
    offsets = ragged.run_offsets(shards)
    return pa.record_batch(
        {"shard": shards[offsets[:-1]]}
        | {name: np.full(len(offsets) - 1, value) for name, value in constants.items()}
        | {name: to_list_array(values, offsets) for name, values in entries.items()}
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, using linear-time radix sort for small values."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def to_list_array(
    values: np.ndarray | pa.Array, offsets: Iterable[int]
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_entries(rows: pa.Table | pa.RecordBatch, *scalar_cols: str) -> Entries:
    """Flatten all list columns into entries, repeating ``scalar_cols`` for each entry."""
    list_cols = [field.name for field in rows.schema if pa.types.is_list(field.type)]
    lengths = pc.list_value_length(rows[list_cols[0]]).to_numpy()
    repeated = {name: np.repeat(rows[name].to_numpy(), lengths) for name in scalar_cols}
    return {
        name: pc.list_flatten(rows[name]).to_numpy() for name in list_cols
    } | repeated


def take_entries(entries: Entries, indexer: np.ndarray) -> Entries:
    """Select entries by integer indices or a boolean mask."""
    return {name: values[indexer] for name, values in entries.items()}


def select_fields(entries: Entries, names: Iterable[str]) -> Entries:
    """Return the entries with only the named fields."""
    return {name: entries[name] for name in names}


def reduce_by_key(
    entries: Entries, key: str, reducers: Mapping[str, np.ufunc]
) -> tuple[Entries, np.ndarray]:
    """Aggregate entries by key, returning one entry per key and each input entry's group index.

    Fields not listed in ``reducers`` take their value from the first entry for the key.
    """
    group_indices, _ = pd.factorize(entries[key])
    is_first = np.diff(np.maximum.accumulate(group_indices), prepend=-1) > 0
    aggregated = take_entries(entries, np.flatnonzero(is_first))
    duplicate_indices = np.flatnonzero(~is_first)
    for name, reducer in reducers.items():
        reducer.at(
            aggregated[name],
            group_indices[duplicate_indices],
            entries[name][duplicate_indices],
        )
    return aggregated, group_indices
