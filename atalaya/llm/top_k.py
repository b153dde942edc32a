"""Exact top-k inner product search using term-at-a-time scoring."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from atalaya.functions import ColumnOrName
from atalaya.llm import ragged
from atalaya.llm.runtime import ship_library
from atalaya.operators.ordering import top_n_per_group

_HITS_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score bigint"
_BIGINT = np.iinfo(np.int64)


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs have ``vec_id`` and an integer array ``vector``. The result has ``query_id``, a
    1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. With
    ``skip_own_id``, candidates that share the query's id are excluded. Rows with a null id or
    vector are dropped, missing components count as zero, and scores are clamped to the bigint
    range. Queries are deduplicated; a duplicated candidate can occupy several ranks.

    Both inputs are hash-partitioned into blocks of about ``block_rows`` rows. Each task scores one
    block against another and emits at most ``k`` rows per query; nothing is broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)
    num_blocks, num_shards = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    tiles = _group_by_tile(
        _select_valid_vectors(queries).distinct(),
        "block",
        num_blocks,
        "shard",
        num_shards,
    ).cogroup(
        _group_by_tile(
            _select_valid_vectors(candidates), "shard", num_shards, "block", num_blocks
        )
    )
    hits = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, skip_own_id), _HITS_SCHEMA
    )
    top_hits = top_n_per_group(
        hits, ["query_id", "query_hash"], [F.desc("score"), "vec_id"], k
    )
    return top_hits.select(
        "query_id", F.col("ordinal").alias("rank"), "vec_id", "score"
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(vec_id) AS vec_id", "vector AS vector").dropna()


def _group_by_tile(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Group rows by tile, hash-bucketing along one grid axis and replicating along the other."""
    return (
        df.withColumn("hash", F.xxhash64("vec_id", "vector"))
        .withColumn(bucket_col, F.pmod("hash", F.lit(num_buckets)).cast("int"))
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        .groupBy("block", "shard")
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    rows, terms, weights = _to_sparse_coo(candidates)
    query_rows, query_terms, query_weights = _to_sparse_coo(queries)
    max_product = math.prod(
        np.abs(x.astype(float)).max(initial=0) for x in (weights, query_weights)
    )
    score_dtype = (
        np.int64
        if max_product * (terms.max(initial=0) + 1) < _BIGINT.max / 2
        else object
    )

    term_order = np.argsort(terms, kind="stable")
    offsets = ragged.run_offsets(terms[term_order])
    postings = {
        terms[entries[0]]: (rows[entries], weights[entries].astype(score_dtype))
        for entries in (
            term_order[start:end] for start, end in zip(offsets, offsets[1:])
        )
    }

    offsets = np.searchsorted(query_rows, np.arange(len(queries) + 1))
    hits = [np.empty((3, 0), np.int64)]
    for query_idx, query_slice in enumerate(map(slice, offsets, offsets[1:])):
        scores = np.zeros(len(candidate_ids), score_dtype)
        for term, weight in zip(
            query_terms[query_slice].tolist(), query_weights[query_slice].tolist()
        ):
            if term in postings:
                np.add.at(scores, postings[term][0], postings[term][1] * weight)
        eligible = (
            np.flatnonzero(candidate_ids != query_ids[query_idx])
            if skip_own_id
            else np.arange(len(candidate_ids))
        )
        scores = np.clip(scores[eligible], _BIGINT.min, _BIGINT.max).astype(np.int64)
        top_idx = _top_k_indices(scores, k)
        hits.append(
            np.stack(
                [
                    np.full(len(top_idx), query_idx),
                    candidate_ids[eligible[top_idx]],
                    scores[top_idx],
                ]
            )
        )
    query_idx, hit_ids, scores = np.concatenate(hits, axis=1)
    columns = [
        query_ids[query_idx],
        queries["hash"].to_numpy()[query_idx],
        hit_ids,
        scores,
    ]
    return pa.table(columns, names=["query_id", "query_hash", "vec_id", "score"])


def _to_sparse_coo(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term index and weight of each nonzero component (COO format)."""
    list_array = vectors["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    weights = list_array.flatten().fill_null(0).to_numpy().astype(np.int64)
    rows = ragged.segment_ids(ragged.lengths_to_offsets(lengths))
    terms = ragged.segment_positions(lengths)
    return rows[weights != 0], terms[weights != 0], weights[weights != 0]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted; ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
