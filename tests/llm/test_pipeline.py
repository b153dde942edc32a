"""End-to-end pipeline tests and empty-table tests for all queries. Low-quality data is synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from atalaya.llm import queries
from atalaya.llm.tables import read_corpus_table
from tests.llm.corpora import (
    replace_words,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_rows, get_selected_cases, side_by_side, stages_run

JOBS = queries.named_queries() | {"pipeline": corpus_pipeline.run}


def test_each_stage_removes_expected_documents(spark, tmp_path):
    passage = generate_text("passage", 60)
    benchmark_text = generate_text("item", 15)
    texts = {n: generate_text(n, 100) for n in range(60)}
    texts |= {
        n: generate_text(n, 100).upper().replace(" ", "!! ") for n in range(60, 70)
    }
    texts |= {100: texts[61], 101: texts[1], 102: replace_words(texts[2], 50)}
    texts |= {
        103: f"{passage} {generate_text(103, 60)}",
        104: f"{generate_text(104, 60)} [{passage}]",
    }
    texts |= {105: f"{generate_text(105, 80)} {benchmark_text}", 106: passage}
    docs = [
        (doc_id, text, "en", "s", len(text)) for doc_id, text in texts.items()
    ] + make_edge_case_documents()
    labels = [(n, int(n < 60), 0) for n in range(70)]
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
    )

    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.schema.names == corpus_pipeline.DOCUMENT_COLUMNS
        for output in stage_outputs
    )
    ids_by_stage = [
        set(texts),
        *(set(output["doc_id"].to_pylist()) & set(texts) for output in stage_outputs),
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{*range(60, 70), 100}, {101, 102}, {106}, {105}]

    retained_rows = collect_rows(stage_outputs[-1])
    deduplicated_text = f"{generate_text(104, 60)} []"
    assert set(docs[:60]) < set(retained_rows)
    assert (104, deduplicated_text, "en", "s", len(deduplicated_text)) in retained_rows
    assert [row for row in retained_rows if not row[1]] == [
        (9001, None, None, None, None)
    ]
    assert sorted(row[0] for row in retained_rows if row[0] in (9009, 9010)) == [
        9009,
        9010,
        9010,
    ]
    assert packed_df.filter("piece = 0").count() == len(retained_rows)
    assert packed_df.filter(
        "crc32(ids) != ids_crc32 OR offset + length > 4096"
    ).isEmpty()


def test_quality_stage_shuffles_far_fewer_rows_than_words(spark, tmp_path):
    docs = [(n, generate_text(n, 1000), "en") for n in range(50)]
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=[(n, 1, 0) for n, *_ in docs]
    )
    docs_df = read_corpus_table(spark, data_dir, "documents")
    with stages_run(spark) as stages:
        assert corpus_pipeline.filter_quality(spark, docs_df, data_dir).count() == len(
            docs
        )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 5000


@pytest.fixture(scope="module")
def counts_on_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))

    def count_output_rows(session, job_name):
        return JOBS[job_name](session, data_dir).toArrow().num_rows

    with side_by_side(spark, count_output_rows, get_selected_cases(request)) as futures:
        yield futures


@pytest.mark.parametrize("case", list(reversed(JOBS)))
def test_empty_tables_produce_no_rows(counts_on_empty_tables, case):
    assert counts_on_empty_tables[case].result() == 0
