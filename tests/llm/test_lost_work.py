"""Fault-tolerance tests that simulate executor loss by repeatedly dropping shuffle output."""

from atalaya.llm.near_duplicates import cluster_near_duplicates
from atalaya.llm.repeats import remove_duplicate_spans
from tests.llm import brute_force
from tests.llm.corpora import replace_words, generate_text, table
from tests.support import assert_same_rows, losing_shuffle_output

DOCS = [(n, replace_words(generate_text(n % 20, 80), n)) for n in range(100)]


def test_span_deduplication_is_correct_after_shuffle_loss(spark, as_if_large):
    deduplicated = remove_duplicate_spans(
        table(spark, "documents", DOCS), block_bytes=8000
    )
    with losing_shuffle_output(spark):
        actual = deduplicated.select("doc_id", "kept").toArrow()
    assert_same_rows(
        actual, [(row[0], row[-1]) for row in brute_force.remove_repeated_spans(DOCS)]
    )


def test_near_duplicate_clustering_is_correct_after_shuffle_loss(spark, as_if_large):
    with losing_shuffle_output(spark):
        actual = cluster_near_duplicates(table(spark, "documents", DOCS))
    expected = brute_force.find_near_duplicate_clusters(DOCS)
    assert_same_rows(actual.select("doc_id", "class_id", "class_size"), expected)
