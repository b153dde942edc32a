from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from atalaya.llm import queries
from atalaya.llm.token_counts import MergeTable
from tests.llm.corpora import make_edge_case_documents, sample, write_corpus
from tests.support import assert_same_rows

TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "   ", "▁", "\n", "the", "ing", "aa", "é", "<s>", "<0x41>", "=="]
)


@pytest.fixture(scope="module")
def model():
    model_proto = Path(queries.tokenizer_path(queries.COUNTING_TOKENIZER)).read_bytes()
    return MergeTable(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENT_STRATEGY | st.text(max_size=4))
        .map("".join)
        .map(str.encode)
        | st.binary()
    )
)
def test_batched_merge_token_counts_match_sentencepiece(model, texts):
    merge_table, tokenizer = model
    assert merge_table.count(texts).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("unit", [" ", "a", "ha", "=", "thereisnospace", "中国"])
def test_long_pre_token_counts_match_sentencepiece(model, unit):
    merge_table, tokenizer = model
    texts = [(unit * count).encode() for count in (254, 255, 256, 257, 20_001)]
    assert merge_table.count(texts).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_counts_tokens_and_flags_documents_over_limit(spark, tmp_path, model):
    docs = [*make_edge_case_documents(), *sample("documents", "doc_id", "text")]
    docs += [(count, " ".join("a" * count)) for count in (4096, 4097)]
    counts = [
        (doc_id, len((text or "").encode()), len(model[1].encode(text or "")))
        for doc_id, text in docs
    ]
    actual_df = queries.token_counts(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(actual_df, [(*row, row[2] > 4096) for row in counts])
