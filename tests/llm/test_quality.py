"""Tests for the language model and quality thresholds. Low-quality documents are synthetic."""

import pickle
import uuid
from contextlib import closing

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from atalaya.llm import kneser_ney, ngrams, queries, runtime
from atalaya.llm.kneser_ney import KneserNey
from atalaya.llm.quality import score_quality
from atalaya.sources import filesystem
from atalaya.sources.scratch import get_checkpoint_root
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    table,
    generate_words,
    write_corpus,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings, stages_run

LOW_QUALITY_TRANSFORMS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:4] for _ in range(20)),
    lambda words: " ".join(f"{word}###" for word in words),
)


def test_reference_model_probabilities_sum_to_one_in_each_context():
    probability, _, vocabulary = brute_force.fit_kneser_ney(
        [generate_text(n, 200) for n in range(9)], 3
    )
    seen_context = [(word, 0) for word in generate_words(0, 2)]
    for context in (
        ("begin", "begin"),
        seen_context,
        ("never", seen_context[1]),
        ("never", "seen"),
    ):
        total = sum(probability((*context, word)) for word in (*vocabulary, "unknown"))
        assert total == pytest.approx(1)


def test_join_based_perplexity_matches_reference_model(spark):
    training_texts = {
        "en": [generate_text(n, 200) for n in range(40)] + ["a a a b", ""],
        None: ["uno dos uno"],
    }
    rows = [(0, text, lang) for lang, texts in training_texts.items() for text in texts]
    model = KneserNey.train(table(spark, "documents", rows))
    reference_scorers = {
        lang: brute_force.fit_kneser_ney(texts, 3)[1]
        for lang, texts in training_texts.items()
    }

    docs = [
        (*doc, "en")
        for doc in (
            *make_edge_case_documents(),
            (1, generate_text(0, 200)),
            (2, "a a a a b"),
        )
    ]
    docs += [(3, "dos uno dos tres", None), (4, "no model", "xx")]
    expected = sorted(
        (str(doc_id), reference_scorers[lang](text)) for doc_id, text, lang in docs[:-1]
    )
    for options in ({}, {"head_grams": 300}, {"head_grams": 0, "screen_bytes": 8}):
        scores = model.score(table(spark, "documents", docs), **options).collect()
        assert [row.lang for row in scores if row.log_perplexity is None] == ["xx"]
        actual = sorted(
            (str(row.doc_id), row.log_perplexity) for row in scores if row.lang != "xx"
        )
        assert actual == [
            (doc_id, pytest.approx(value, abs=1e-4)) for doc_id, value in expected
        ]


@pytest.mark.parametrize("order", [1, 2, 5])
def test_slicing_and_shard_replication_preserve_perplexity(spark, monkeypatch, order):
    monkeypatch.setattr(ngrams, "_SLICE_BYTES", 1)
    monkeypatch.setattr(ngrams, "_MOST_SLICES", 3)
    monkeypatch.setattr(kneser_ney, "_SLICE_BYTES", 1)
    monkeypatch.setattr(kneser_ney, "_ASKING_BYTES", 200)
    texts = [generate_text(n, 100) for n in range(20)] + ["a a a b", ""]
    docs = [(n, generate_text(n, 100), "en") for n in range(15, 25)] + [
        (None, None, "en")
    ]
    docs += docs[-3:]
    training_df = table(spark, "documents", [(0, text, "en") for text in texts])
    with closing(KneserNey.train(training_df, order)) as model:
        assert model.layout.slices == 3
        weights = model.weights.toPandas()
        scores_df = model.score(table(spark, "documents", docs), head_grams=50)
    assert weights.gram.is_unique and set(weights.length) == set(range(order + 1))
    reference_scorer = brute_force.fit_kneser_ney(texts, order)[1]
    expected = sorted((str(doc_id), reference_scorer(text)) for doc_id, text, _ in docs)
    actual = sorted(
        (str(row.doc_id), row.log_perplexity) for row in scores_df.collect()
    )
    assert actual == [
        (doc_id, pytest.approx(value, abs=1e-4)) for doc_id, value in expected
    ]


def test_model_shuffles_far_fewer_rows_than_words(spark):
    docs_df = table(
        spark, "documents", [(n, generate_text(n, 1000), "en") for n in range(50)]
    )
    with stages_run(spark) as stages:
        KneserNey.train(docs_df).score(docs_df, head_grams=0)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 5000


def test_scoring_does_not_broadcast_model(spark, monkeypatch):
    def record_broadcast(value, original_broadcast=spark.sparkContext.broadcast):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    texts = [
        " ".join(f"w{n}x{position}" for position in range(1000)) for n in range(20)
    ]
    docs_df = table(
        spark, "documents", [(n, text, "en") for n, text in enumerate(texts)]
    )
    broadcast_sizes = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    with closing(KneserNey.train(docs_df)) as model:
        assert model.score(docs_df).dropna().count() == len(texts)
    assert sum(broadcast_sizes) < 10_000


def test_scores_match_on_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    def make_viewfs_path(spark, label):
        return f"viewfs://scores/shared/{label}-{uuid.uuid4().hex}"

    mount_key = "fs.viewfs.mounttable.scores.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    docs_df = table(
        spark, "documents", [(n, generate_text(n, 100), "en") for n in range(30)]
    )
    with closing(KneserNey.train(docs_df.where("doc_id < 20"))) as model:
        expected = model.score(docs_df, head_grams=300).collect()
        monkeypatch.setattr(runtime, "scratch_folder", make_viewfs_path)
        assert_same_rows(model.score(docs_df, head_grams=300), expected)


def test_ngram_counts_run_length_encode_language_and_frequency(spark):
    texts = [" ".join(f"w{n}x{position}" for position in range(200)) for n in range(10)]
    docs = [
        (n, text, ("en", "es")[n % 2]) for n, text in enumerate([*texts, "a b c a b c"])
    ]
    counts = ngrams.count_ngrams(
        table(spark, "documents", docs), ngrams.Layout(3, 1, 1), [0]
    )
    counts = counts.drop("classes").toArrow()
    (row,) = counts.to_pylist()
    assert len(row["language"]) == 2 and len(row["frequency"]) <= 3
    assert sorted(ngrams.decode_levels(counts)[-1]["frequency"]) == [1] * (
        10 * 201 + 5
    ) + [2]


@pytest.fixture(scope="module")
def labelled_corpus():
    """Build a corpus where every fifth document is low quality. Only the first half is labelled."""

    def make_document(n):
        lang = ("en", "es")[n % 2]
        words = generate_words(n, 80, lang)
        return (
            n,
            (LOW_QUALITY_TRANSFORMS[n % 3] if n % 5 == 0 else " ".join)(words),
            lang,
        )

    labels = [(n, int(n % 5 != 0), 0) for n in range(400)]
    return list(map(make_document, range(800))), labels + [
        labels[1],
        (None, 1, 0),
        (3, None, None),
    ]


def test_filters_only_low_quality_held_out_documents(spark, labelled_corpus):
    docs, labels = labelled_corpus
    docs = [*docs, *make_edge_case_documents()]
    input_dfs = table(spark, "documents", docs), table(spark, "labels", labels)
    actual = score_quality(*input_dfs, training_docs=100).collect()
    assert len(actual) == len(docs)
    assert all(
        row.keep and row.perplexity is None for row in actual if row.lang is None
    )
    held_out = [row for row in actual if row.lang and row.doc_id >= 400]
    assert all(row.keep for row in held_out if row.doc_id % 5)
    assert sum(row.keep for row in held_out if row.doc_id % 5 == 0) <= 4


def test_results_match_when_labels_are_too_large_to_broadcast(spark, labelled_corpus):
    def get_storage_state():
        names = filesystem.children(spark, get_checkpoint_root(spark))
        scratch_dirs = {
            name for name in names if name.startswith(("buckets", "slices", "tables"))
        }
        return scratch_dirs, spark.sql("SHOW TABLES").count()

    docs_df, labels_df = map(
        table, [spark] * 2, ("documents", "labels"), labelled_corpus
    )
    initial_state = get_storage_state()
    expected = score_quality(docs_df, labels_df).collect()
    with settings(spark, LARGE_DATA_CONF):
        actual_df = score_quality(
            docs_df, labels_df.withColumn("doc_id", F.col("doc_id").cast("int"))
        )
        assert_same_rows(actual_df, expected)
    assert get_storage_state() == initial_state


def test_fixed_quantile_applies_per_language(spark, labelled_corpus):
    input_dfs = map(table, [spark] * 2, ("documents", "labels"), labelled_corpus)
    actual = score_quality(
        *input_dfs, order=1, training_docs=None, quantile=0.5
    ).toPandas()
    assert actual.groupby("lang").keep.mean().between(0.5, 0.55).all()
    assert (actual.keep == (actual.perplexity < actual.max_perplexity)).all()
    assert actual.max_perplexity.nunique() == 2


@pytest.mark.parametrize("job", [queries.document_quality, corpus_pipeline.run])
def test_trains_on_all_trusted_texts_except_held_out(spark, tmp_path, monkeypatch, job):
    class TrainingIntercepted(Exception):
        """Raised to abort the job and capture the training texts."""

    def fake_train(docs_df, order):
        raise TrainingIntercepted([row.text for row in docs_df.collect()])

    docs = [(n, f"{generate_text(n, 5)} {n}", "en") for n in range(2000)]
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=[(n, 1, 0) for n, *_ in docs]
    )
    monkeypatch.setattr(KneserNey, "train", fake_train)
    with pytest.raises(TrainingIntercepted) as exc_info:
        job(spark, data_dir)
    (texts,) = exc_info.value.args
    training_rows = spark.range(len(docs)).where("pmod(xxhash64(id), 4) != 0").collect()
    assert len(texts) == len(training_rows)
    assert set(texts) == {docs[row.id][1] for row in training_rows}
