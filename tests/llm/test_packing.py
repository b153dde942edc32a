import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from atalaya.llm import queries, token_ids
from atalaya.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    sample,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, make_dataframe

EDGE_CASE_TEXTS = [
    "It's <|endoftext|>x <|ENDOFTEXT|>",
    "ΟΔΟΣ Σ",
    "a\x1cb\x85c\u2003d \u0301e",
    " 1 23 ",
]


def get_sequence_lengths(pieces):
    """Return the sorted sequence lengths, asserting that pieces are contiguous from offset 0."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(token_ids, "_WORDS_PER_GENERATION", 10)
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    encoder = token_ids.Encoder(tokenizer.to_str())
    for texts in (
        EDGE_CASE_TEXTS,
        [text or "" for _, text in make_edge_case_documents()],
        [""],
        EDGE_CASE_TEXTS,
    ):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [x.tolist() for x in np.split(ids, offsets[1:-1])] == [
            x.ids for x in expected
        ]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_best_fit_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), 2 + seed), k=200)
    placements = [
        (first_sequence + n // per_sequence, offset + n % per_sequence * length, length)
        for length, low, high, first_sequence, per_sequence, offset in plan_slots(
            Counter(lengths), 40
        )
        for n in range(high - low + 1)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert get_sequence_lengths(placements) == brute_force.best_fit_loads(lengths, 40)


def test_plan_size_is_bounded_for_large_counts():
    histogram = {length: 10**13 // length for length in range(1, 4097)}
    assert len(plan_slots(histogram, 4096)) < 30_000


def test_packs_each_token_once_and_matches_best_fit(spark, tmp_path):
    docs = [
        *make_edge_case_documents(),
        *sample("documents", "doc_id", "text"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs += [(-1, "a " * 4095), (-2, "a " * 4096)]
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    actual = queries.packed_pieces(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert sequence_lengths == brute_force.best_fit_loads(
        (row.length for row in actual), 4096
    )


def test_sequences_preserve_piece_order_with_skewed_lengths(spark, as_if_large):
    docs_df = table(
        spark,
        "documents",
        [(n, generate_text(n, n % 9) if n % 2 else "a") for n in range(90)],
    )
    pieces_df = tokenize_and_split(
        docs_df, queries.tokenizer_path(queries.PACKING_TOKENIZER), 16, end_id=1
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "0 AS rank", "0 AS row", "0 AS offset"), 16
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 16
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_pieces(
            make_dataframe(
                spark, "doc_id int, piece int, length int", [(1, 0, length)]
            ),
            16,
        )
