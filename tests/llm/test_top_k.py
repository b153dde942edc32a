import math
import random

from atalaya.llm import queries
from atalaya.llm.top_k import top_k_search
from tests.llm import brute_force
from tests.llm.corpora import sample, write_corpus
from tests.support import assert_same_rows, make_dataframe

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def test_returns_top_five_neighbors_for_every_fiftieth_vector(spark, tmp_path):
    valid_rows = sample("embeddings", "vec_id", "embedding")
    valid_rows += [
        (-50, valid_rows[7][1]),
        valid_rows[7],
        (1000, []),
        (1050, [-0.001, 1.0]),
    ]
    invalid_rows = [
        (1100, None),
        (1150, [None]),
        (1151, [math.nan]),
        (1152, [math.inf]),
        (None, [9.0]),
    ]
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    actual_df = queries.nearest_vectors(
        spark, write_corpus(tmp_path, embeddings=valid_rows + invalid_rows)
    )
    assert_same_rows(
        actual_df,
        brute_force.top_k([row for row in vectors if row[0] % 50 == 0], vectors, 5),
    )


def test_breaks_ties_by_smallest_id_across_blocks(spark, as_if_large):
    rng = random.Random(1)
    vectors = [
        (vec_id, rng.choices([0, 0, 0, 1, -1], k=6)) for vec_id in range(150, 0, -1)
    ]
    input_dfs = make_dataframe(spark, VECTOR_SCHEMA, vectors[:50] * 2), make_dataframe(
        spark, VECTOR_SCHEMA, vectors
    )
    actual_df = top_k_search(*input_dfs, k=7, block_rows=20)
    assert_same_rows(actual_df, brute_force.top_k(vectors[:50], vectors, 7))


def test_handles_fewer_than_k_candidates_and_keeps_large_scores_exact(spark):
    vectors = [
        (1, [2**31 + 1, 3]),
        (2, [2**31 + 3, 1]),
        (3, [2**62, 0]),
        (4, [-(2**62), 1]),
    ]
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, vectors)
    assert_same_rows(
        top_k_search(vectors_df, vectors_df), brute_force.top_k(vectors, vectors, 5)
    )
    assert top_k_search(vectors_df, vectors_df.limit(0)).isEmpty()
