"""Near-duplicate document clustering using Order MinHash, verified by banded alignment.

Exact duplicates are first collapsed into a single *node*. Nodes whose sketches match on a
permutation share an LSH *bucket*. Three steps avoid expanding a bucket into all of its pairs:

1. Prefix filtering: a pair that matches on ``t`` permutations still shares a bucket after each side
   drops its ``t - 1`` largest buckets. This empties most buckets created by boilerplate.
2. Each bucket member is aligned with the bucket's *hub*, the member with the most collisions across
   its buckets. This links a near-duplicate group of any size with one alignment per member.
3. Members still outside the hub's cluster are joined to the other members in tiles of bounded size,
   and only in the pair's smallest shared bucket. Exact edit distance bounds prune nearly all of
   these candidates within the join, and the rest are aligned.

Bucket sizes are therefore never capped, and a candidate pair is skipped only if it is already in
the same cluster or provably below the similarity threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atalaya.llm import ragged
from atalaya.llm.alignment import is_within_edit_distance
from atalaya.llm.order_minhash import SKETCH_SCHEMA, OrderMinHash
from atalaya.llm.runtime import (
    Store,
    map_batches,
    filter_by_document_keys,
    scratch_tables,
    settle,
    ship_library,
)
from atalaya.operators.graph import connected_components
from atalaya.operators.joins import null_safe_join

_DOCUMENT_KEYS = ["doc_id", "fingerprint"]
_EDGES_PER_TASK = 250_000


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    sketcher: OrderMinHash = OrderMinHash(),
    tile_rows: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``class_id``, ``class_size`` and ``is_first`` per row.

    Words are lowercased runs of ASCII letters, digits and any non-ASCII characters. Two texts are
    linked if the edit distance between their shingle sequences is at most ``1 - similarity`` times
    the longer sequence's length. Clusters are the connected components of these links. Texts with
    no words are linked only if they are identical, and null text is treated as empty.

    ``class_id`` is the smallest ``doc_id`` in the cluster, with nulls last. ``is_first`` flags that
    document, breaking ties by the smallest ``fingerprint`` (``xxhash64`` of the text). Duplicate
    rows get the same result and all count toward ``class_size``.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    ship_library(docs.sparkSession)
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("fingerprint"), text.alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, sketcher))
        nodes = store(_deduplicate_sketches(sketches))
        memberships = store(
            _assign_candidate_buckets(nodes, sketcher.agreements, store)
        )
        verifier = _CandidateVerifier(
            store(_join_candidate_texts(nodes, memberships, texts)),
            sketcher,
            similarity,
        )

        members = memberships.select(
            "node", "company", F.explode("buckets").alias("bucket")
        )
        hubs = members.groupBy("bucket").agg(
            F.max(F.struct("company", "node")).node.alias("hub")
        )
        spokes = store(
            members.join(store(hubs), "bucket").filter("node != hub").drop("company")
        )
        clusters = _find_components(store(verifier.link_to_hubs(spokes)))
        extra_edges = store(
            verifier.link_outsiders(
                _find_unresolved_buckets(spokes, clusters, store), tile_rows
            )
        )
        if not extra_edges.isEmpty():
            clusters = _find_components(
                clusters.toDF("node", "other").union(extra_edges)
            )

        nodes = store(
            _with_cluster_id(
                nodes.select("digest", "node", "first", "copies"), clusters
            )
        )
        cluster_stats = nodes.groupBy("class").agg(
            F.min("first").alias("first"), F.sum("copies").alias("class_size")
        )
        labels = nodes.select("digest", "class").join(store(cluster_stats), "class")
        labelled = sketches.select(*_DOCUMENT_KEYS, "digest").join(labels, "digest")
        class_id = F.col("first.doc_id").alias("class_id")
        is_first = (_document_sort_key() == F.col("first")).alias("is_first")
        return settle(
            labelled.select(*_DOCUMENT_KEYS, class_id, "class_size", is_first)
        )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep exactly one row for the first document of each cluster, preserving all columns."""
    clusters = cluster_near_duplicates(docs, similarity).filter("class_size > 1")
    duplicate_keys = clusters.groupBy(*_DOCUMENT_KEYS, "is_first").count()
    duplicate_keys = settle(duplicate_keys.filter("count > 1 OR NOT is_first"))
    fingerprint = F.xxhash64(docs["text"])
    repeated_first_keys = duplicate_keys.filter("is_first")
    unique_docs = filter_by_document_keys(docs, fingerprint, duplicate_keys, "anti")
    if repeated_first_keys.isEmpty():
        return unique_docs
    duplicate_groups = filter_by_document_keys(
        docs, fingerprint, repeated_first_keys, "semi"
    ).groupBy("doc_id", fingerprint)
    return unique_docs.union(
        duplicate_groups.agg(F.first(F.struct("*")).alias("row")).select("row.*")
    )


def _compute_sketches(texts: DataFrame, sketcher: OrderMinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches_by_size(batches, "text"):
            keys = {name: batch[name] for name in _DOCUMENT_KEYS}
            yield pa.record_batch(keys | sketcher.sketch(batch["text"]))

    schema = StructType(
        [*texts.select(_DOCUMENT_KEYS).schema, *StructType.fromDDL(SKETCH_SCHEMA)]
    )
    return map_batches(texts, sketch_batches, schema.toNullable())


def _document_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("lacks_id"), *_DOCUMENT_KEYS)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle sequence, with a node ID and its first document."""
    nodes = sketches.groupBy("digest").agg(
        F.min(_document_sort_key()).alias("first"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("size", "buckets", "parity")),
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _assign_candidate_buckets(
    nodes: DataFrame, min_matches: int, store: Store
) -> DataFrame:
    """List each node's shared ``buckets``, largest first, dropping the top ``min_matches - 1``."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = store(entries.groupBy("bucket").count().filter("count > 1"))
    sorted_buckets = F.sort_array(
        F.collect_list(F.struct("count", "bucket")), asc=False
    ).bucket
    return (
        entries.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(sorted_buckets.alias("buckets"), F.sum("count").alias("company"))
        .filter(F.size("buckets") >= min_matches)
        .withColumn("buckets", F.slice("buckets", min_matches, F.size("buckets")))
    )


def _join_candidate_texts(
    nodes: DataFrame, memberships: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the profile and text of each node that has at least one candidate bucket."""
    profile = F.struct("size", "parity", "buckets").alias("profile")
    candidates = nodes.drop("buckets").join(memberships, "node")
    candidates = candidates.select("node", "first.doc_id", "first.fingerprint", profile)
    return (
        null_safe_join(texts, candidates, _DOCUMENT_KEYS)
        .drop(*_DOCUMENT_KEYS)
        .dropDuplicates(["node"])
    )


def _find_components(edges: DataFrame) -> DataFrame:
    num_partitions = max(1, math.ceil(edges.count() / _EDGES_PER_TASK))
    return connected_components(
        edges, F.pmod(F.xxhash64("node", "other"), F.lit(num_partitions))
    )


def _with_cluster_id(
    df: DataFrame,
    clusters: DataFrame,
    node_col: str = "node",
    output_col: str = "class",
) -> DataFrame:
    joined = df.join(clusters.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))


def _find_unresolved_buckets(
    spokes: DataFrame, clusters: DataFrame, store: Store
) -> DataFrame:
    """Collect each node's buckets that have a member outside the hub's cluster (``apart``)."""
    spokes = _with_cluster_id(
        _with_cluster_id(spokes, clusters), clusters, "hub", "hub_class"
    )
    spokes = store(
        spokes.selectExpr("bucket", "node", "class", "class != hub_class AS apart")
    )
    bucket_sizes = spokes.groupBy("bucket").agg(
        F.count_if("apart").alias("outsiders"), F.count("*").alias("spokes")
    )
    unresolved = spokes.join(
        store(bucket_sizes.filter("outsiders > 0 AND spokes > 1")), "bucket"
    )
    entry = F.struct("bucket", "class", "apart", "outsiders", "spokes")
    return unresolved.groupBy("node").agg(F.collect_list(entry).alias("open"))


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs within buckets and emits matches as (``node``, ``other``) edges."""

    forms: DataFrame
    sketcher: OrderMinHash
    similarity: float

    def link_to_hubs(self, spokes: DataFrame) -> DataFrame:
        pairs = spokes.select("node", F.col("hub").alias("other")).distinct()
        return self._aligned(
            self._with_both(pairs, "profile").filter(self._may_be_similar())
        )

    def link_outsiders(
        self, unresolved_buckets: DataFrame, tile_rows: int
    ) -> DataFrame:
        with_profiles = unresolved_buckets.join(self.forms.drop("text"), "node")

        def explode_buckets(entries: Column) -> DataFrame:
            buckets = F.col("profile.buckets")
            next_position = F.array_position(buckets, F.col("bucket")) + 1
            return (
                with_profiles.select("node", "profile", F.inline(entries))
                .withColumn("smaller", F.slice(buckets, next_position, F.size(buckets)))
                .withColumn("profile", F.col("profile").dropFields("buckets"))
            )

        def assign_salt(count_col: str) -> Column:
            return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_col) / tile_rows))

        def explode_salts(count_col: str) -> Column:
            return F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(count_col) / tile_rows) - 1)
            )

        join_keys = ["bucket", "row", "column"]
        value_cols = ["class", "apart", "smaller", "profile"]
        unmatched_spokes = explode_buckets(
            F.filter("open", lambda entry: entry.apart)
        ).select(
            "bucket",
            assign_salt("outsiders"),
            explode_salts("spokes"),
            "node",
            *value_cols,
        )
        all_spokes = explode_buckets(F.col("open")).select(
            "bucket",
            explode_salts("outsiders"),
            assign_salt("spokes"),
            "node",
            *value_cols,
        )
        pairs = (
            unmatched_spokes.toDF(*join_keys, "node", *value_cols)
            .join(
                all_spokes.toDF(
                    *join_keys, "other", *(f"other_{name}" for name in value_cols)
                ),
                join_keys,
            )
            .filter("class != other_class AND (node < other OR NOT other_apart)")
            .filter(
                "NOT exists(smaller, shared -> array_contains(other_smaller, shared))"
            )
        )
        return self._aligned(pairs.filter(self._may_be_similar()))

    def _with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        left = self.forms.select("node", column)
        right = left.toDF("other", f"other_{column}")
        return pairs.select("node", "other").join(left, "node").join(right, "other")

    def _may_be_similar(self) -> Column:
        """Build a predicate that prunes pairs using lower bounds on their edit distance.

        A single edit either flips at most two parity bits, or flips one and changes length by one.
        """
        size = F.col("profile.size")
        other_size = F.col("other_profile.size")
        bit_diffs_sql = (
            "zip_with(profile.parity, other_profile.parity, (a, b) -> bit_count(a ^ b))"
        )
        hamming_distance = F.expr(f"reduce({bit_diffs_sql}, 0, (a, b) -> a + b)")
        length_diff = F.abs(size - other_size)
        max_distance = _max_edit_distance(F.greatest(size, other_size), self.similarity)
        return (length_diff <= max_distance) & (
            hamming_distance + length_diff <= 2 * max_distance
        )

    def _aligned(self, pairs: DataFrame) -> DataFrame:
        sketcher = self.sketcher
        similarity = self.similarity

        def is_similar(a, b) -> bool:
            max_distance = int(_max_edit_distance(max(len(a), len(b)), similarity))
            return is_within_edit_distance(a.tolist(), b.tolist(), max_distance)

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in ragged.split_batches_by_size(batches, "text"):
                shingles = (
                    sketcher.shingles(batch[name]) for name in ("text", "other_text")
                )
                yield batch.select(["node", "other"]).filter(
                    list(map(is_similar, *shingles))
                )

        return map_batches(
            self._with_both(pairs, "text"), verify_pairs, "node bigint, other bigint"
        )


def _max_edit_distance(max_length: Column | int, similarity: float) -> Column | float:
    return max_length * (1 - similarity) + 1e-6
