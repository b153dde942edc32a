import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from atalaya.llm.alignment import banded_edit_distance, is_within_edit_distance
from atalaya.llm.near_duplicates import cluster_near_duplicates
from atalaya.llm.order_minhash import OrderMinHash
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_words,
    make_edge_case_documents,
    generate_text,
    sample,
    table,
)
from tests.support import assert_same_rows

SHORT_TEXT_STRATEGY = st.text("abc", max_size=40)


def agreements(a, b, sketcher=OrderMinHash()):
    buckets_a, buckets_b = sketcher.sketch(pa.array([a, b]))["buckets"].to_pylist()
    return sum(x == y for x, y in zip(buckets_a, buckets_b))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(SHORT_TEXT_STRATEGY, SHORT_TEXT_STRATEGY, st.integers(0, 30), st.integers(1, 12))
def test_banded_edit_distance_is_exact_within_band_and_never_underestimates(
    a, b, band_width, strip_size
):
    exact = brute_force.edit_distance(a, b)
    actual = banded_edit_distance(a, b, band_width, strip_size)
    assert actual == exact if exact <= band_width else actual >= exact
    assert is_within_edit_distance(a, b, band_width) == (exact <= band_width)


def test_band_widens_for_off_diagonal_alignment():
    a = list(range(9000))
    b = list(range(1700, 10_700))
    assert is_within_edit_distance(a, b, 3400)
    assert not is_within_edit_distance(a, b, 3399)


def test_sketch_is_sensitive_to_order_and_repetition():
    sketcher = OrderMinHash(permutations=400)
    parts = [generate_text(n, 400) for n in range(8)]
    text = " ".join(parts)
    assert agreements(text, text.upper().replace(" ", ", "), sketcher) == 400
    assert agreements(text, " ".join(reversed(parts)), sketcher) < 40
    assert agreements(text, " ".join(parts * 2), sketcher) < 80


def test_pairs_at_similarity_threshold_become_candidates():
    texts = [generate_text(seed, 104) for seed in range(500)]
    agreement_counts = [
        agreements(text, replace_words(text, 10, 30, 50, 70)) for text in texts
    ]
    assert min(agreement_counts) >= OrderMinHash().agreements


def test_clusters_pair_when_neither_matches_a_bucket_representative(spark):
    # Every bucket containing the pair also contains shuffled texts, one of which represents it.
    parts = [generate_text(n, 10) for n in range(12)]
    texts = [" ".join(parts), " ".join([parts[1], parts[0], *parts[2:]])]
    texts += [
        " ".join([*random.Random(n).sample(parts, 12), generate_text("more", 40)])
        for n in range(9)
    ]
    sketcher = OrderMinHash(shingle_words=1, picks=1)
    docs = table(spark, "documents", enumerate(texts))
    actual = cluster_near_duplicates(docs, sketcher=sketcher, tile_rows=3).filter(
        "class_size > 1"
    )
    assert_same_rows(actual.select("doc_id", "class_id"), [(0, 0), (1, 0)])


def test_clusters_match_brute_force_pairwise_alignment(spark, as_if_large):
    base = generate_text("base", 104)
    passage = generate_text("passage", 80)
    sample_positions = random.Random(1).sample
    on_threshold = replace_words(base, 10, 30, 50, 70)
    texts = [
        base,
        base.title(),
        on_threshold,
        replace_words(on_threshold, 20, 40, 60, 80),
    ]
    texts += [
        generate_text("apart", 104),
        replace_words(generate_text("apart", 104), 0, 10, 30, 50, 70),
    ]
    texts += [
        replace_words(generate_text("crowd", 104), *sample_positions(range(104), n % 8))
        for n in range(150)
    ]
    texts += [f"{passage} {generate_text(n // 2, 25)} end{n}" for n in range(80)]
    texts += ["two words", "Two words!", "two other words", "la " * 650]
    texts += [replace_words(generate_text("long", 30_000), *range(0, 30_000, 500))]
    docs = [
        *enumerate(texts, 1000),
        *make_edge_case_documents(),
        *sample("documents", "doc_id", "text"),
    ]

    actual = cluster_near_duplicates(
        table(spark, "documents", docs), tile_rows=16
    ).toArrow()
    expected = brute_force.find_near_duplicate_clusters(docs)
    assert_same_rows(actual.select(["doc_id", "class_id", "class_size"]), expected)
    assert [size for *_, size in expected[:6]] == [4, 4, 4, 4, 1, 1]
    assert all(
        row["is_first"] == (row["doc_id"] == row["class_id"])
        for row in actual.to_pylist()
    )
