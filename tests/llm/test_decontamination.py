import re

from atalaya.llm import queries
from atalaya.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_words,
    make_edge_case_documents,
    generate_text,
    sample,
    table,
    generate_words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_WORDS = generate_words("item", 25)
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[5:16])),
    (10, " ".join(BENCHMARK_WORDS[5:16])),
    (3, "Just THREE words"),
    (4, "solo"),
    (5, "one two three four five six seven"),
    (6, "la " * 12),
    (7, "?!"),
    (8, None),
    (None, generate_text("nameless", 10)),
]
DOCS = [
    (1, ", ".join(BENCHMARK_WORDS[:10])),
    (2, " ".join(BENCHMARK_WORDS[:9])),
    (
        3,
        f"{generate_text(3, 30)} {' '.join(BENCHMARK_WORDS)}\n{' '.join(BENCHMARK_WORDS[-10:])}",
    ),
    (4, replace_words(" ".join(BENCHMARK_WORDS), 9, 18)),
    (5, " ".join(BENCHMARK_WORDS[5:10] + BENCHMARK_WORDS[:5])),
    (6, "just_three-WORDS. Solo! sólo SOLO"),
    (7, "zero one two three four five six"),
    (8, "ONE two three four five six seven"),
    *make_edge_case_documents(),
]


def test_contamination_matches_brute_force(spark, tmp_path):
    docs = DOCS + sample("documents", "doc_id", "text")
    items = BENCHMARK_ITEMS + sample("benchmark", "item_id", "text")
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    actual = queries.benchmark_contamination(spark, data_dir)
    assert_same_rows(actual, brute_force.contamination(docs, items))


def test_contamination_matches_brute_force_without_broadcast(spark, as_if_large):
    docs = table(spark, "documents", DOCS)
    items = table(spark, "benchmark", BENCHMARK_ITEMS)
    actual = find_contamination(docs, items, broadcast_shingles=0)
    expected = [row[:4] for row in brute_force.contamination(DOCS, BENCHMARK_ITEMS)]
    assert_same_rows(
        actual.selectExpr("doc_id", "n_words", "n_hit", "size(item_ids)"), expected
    )
    assert actual.where("doc_id = 6").first().hits == [(0, 3), (3, 1), (5, 1)]


def test_lower_containment_threshold_tolerates_one_edit_at_any_position(spark):
    item = " ".join(f"w{n}" for n in range(20))
    docs = [(position, replace_words(item, position)) for position in range(20)] + [
        (20, replace_words(item, 5, 12))
    ]
    tables = table(spark, "documents", docs), table(spark, "benchmark", [(1, item)])
    actual = find_contamination(*tables, 20, shingle_words=3, containment=15 / 18)
    assert_same_rows(
        actual.select("doc_id", "n_hit"), [(n, 20 * (n < 20)) for n in range(21)]
    )


def test_empty_benchmark_yields_no_hits_and_runs_no_python_udfs(spark, executed_plans):
    actual = find_contamination(
        table(spark, "documents", DOCS[:2]), table(spark, "benchmark", [])
    )
    assert sorted(collect_rows(actual.select("n_words", "n_hit"))) == [(9, 0), (10, 0)]
    assert "Generate" in executed_plans()
    assert not re.search("EvalPython|InPandas|InArrow", executed_plans())
