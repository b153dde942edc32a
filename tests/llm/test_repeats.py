import hashlib
import random

import numpy as np
import pytest

from atalaya.llm import queries
from atalaya.llm.bwt import build_suffix_array
from atalaya.llm.repeats import remove_duplicate_spans
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    replace_words,
    make_edge_case_documents,
    generate_text,
    sample,
    table,
    write_corpus,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("block_rows", [3, 40, 10_000])
def test_suffix_array_is_sorted_with_common_prefix_lengths(tmp_path, block_rows):
    rng = np.random.default_rng(block_rows)
    strings = rng.choice(np.array([0, 7, 255], np.uint8), (30, 12))
    lengths = rng.integers(0, 13, len(strings))
    blocks = build_suffix_array(strings, lengths, str(tmp_path), block_rows)
    actual = [row for block in blocks for row in zip(*block)]

    expected, previous_suffix = [], b""
    for suffix, string_id, start in sorted(
        (strings[string_id, start:length].tobytes(), string_id, start)
        for string_id, length in enumerate(lengths)
        for start in range(length + 1)
    ):
        lcp_length = max(
            n for n in range(len(suffix) + 1) if previous_suffix.startswith(suffix[:n])
        )
        expected.append((string_id, start, lcp_length))
        previous_suffix = suffix
    assert actual == expected
    assert list(tmp_path.iterdir()) == []


def test_removed_bytes_match_brute_force_window_comparison(spark, tmp_path):
    digits = "".join(map(str, range(100, 200)))
    texts = [
        digits,
        f"<{digits[:49]}>",
        f"<{digits[100:150]}>",
        digits[200:250] + digits[:50],
    ]
    texts += [
        "p" * 25,
        "q" * 25,
        "p" * 25 + "q" * 25,
        generate_text(1, 30) * 3,
        "la " * 20,
        "a" * 50,
    ]
    texts += [
        replace_words(generate_text("long", 30_000), *range(0, 30_000, 90)),
        generate_text("twice", 40),
    ]
    docs = [
        *enumerate(texts, 8995),
        *make_edge_case_documents(),
        *sample("documents", "doc_id", "text"),
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.remove_repeated_spans(
            docs
        )
    ]
    assert [row[2:4] for row in expected[:8]] == [(0, 0)] * 2 + [(50, 1), (100, 1)] + [
        (0, 0)
    ] * 4
    actual_df = queries.repeated_passages(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(("min_length", "crowded_above"), [(13, 10_000), (20, 3)])
def test_small_blocks_and_split_anchors_preserve_results(
    spark, min_length, crowded_above
):
    rng = random.Random(min_length)
    docs = [(n // 2, "".join(rng.choices(["a", "b", "ab"], k=n))) for n in range(120)]
    options = {"block_bytes": 900, "crowded_above": crowded_above}
    actual_df = remove_duplicate_spans(
        table(spark, "documents", docs), min_length, **options
    )
    assert set(CONFLICTING_COLUMN_NAMES) < set(actual_df.columns)
    rows = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual_df.collect()
    ]
    assert_same_rows(rows, brute_force.remove_repeated_spans(docs, min_length))


def test_spans_can_expand_to_character_boundaries(spark):
    # In UTF-8, é and ĩ share their last byte, and é and è share their first byte.
    shared_text = "0123456789" * 5
    docs_df = table(
        spark, "documents", [(1, f"é{shared_text}é"), (2, f"xĩ{shared_text}èy")]
    )
    deduplicated_df = remove_duplicate_spans(
        docs_df.withColumn("kept", docs_df["lang"]), whole_characters=True
    )
    assert deduplicated_df.filter("doc_id = 2").first().kept == b"xy"


def test_anchors_are_shuffled_and_counted_as_columns(spark, executed_plans):
    docs_df = table(
        spark, "documents", [(n, generate_text("same", 40)) for n in range(2)]
    )
    assert sorted(
        len(row.spans) for row in remove_duplicate_spans(docs_df).collect()
    ) == [0, 1]
    plans = executed_plans()
    assert "hashpartitioning(shard" in plans and "sum(copies" in plans
