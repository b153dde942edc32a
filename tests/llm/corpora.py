"""Small test corpora. All text is synthetic, including the low-quality and duplicate documents."""

import random
from collections.abc import Iterable
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atalaya.llm.tables import SCHEMAS
from tests.support import (
    make_arrow_table,
    make_dataframe,
    collect_rows,
    get_sample_data_dir,
)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "bin block bucket content count digest fingerprint first group hash host length node path "
    "position rank row size strip token words a.b"
).split()


@cache
def _build_vocabulary(language: str) -> tuple[list[str], list[float]]:
    rng = random.Random(language)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnñprst" for vowel in "aeiouéü"
    ]
    words = ["".join(rng.choices(syllables, k=1 + rank % 3)) for rank in range(600)]
    return words, list(accumulate(1 / (rank + 3) for rank in range(len(words))))


def generate_words(seed: object, num_words: int, language: str = "en") -> list[str]:
    """Generate Zipf-distributed words, deterministically for a given seed."""
    vocabulary, cum_weights = _build_vocabulary(language)
    return random.Random(str(seed)).choices(
        vocabulary, cum_weights=cum_weights, k=num_words
    )


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    return " ".join(generate_words(seed, num_words, language))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at the given positions with placeholders prefixed by ``mark``."""
    return " ".join(
        f"{mark}{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with edge-case texts and IDs.

    Covers null, empty, wordless, repetitive and very long texts, null and duplicate IDs, and
    duplicate rows.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (9004, "?!"),
        (
            9005,
            "日本語のテキスト 🙂 \x00 İß ǅ e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}▁x "
            * 3,
        ),
        (9006, "la " * 700),
        (9007, "a" * 3000),
        (9008, generate_text("long", 30_000)),
        (9009, generate_text("twice", 40)),
        (9009, generate_text("twice", 40)),
        (9010, generate_text("one of two", 40)),
        (9010, generate_text("other of two", 40)),
        (None, generate_text("twice", 40)),
        (None, generate_text("nameless", 40)),
        (None, None),
        (-(2**63), generate_text("least", 40)),
    ]


def table(spark: SparkSession, name: str, rows: Iterable) -> DataFrame:
    """Build a corpus DataFrame from ``rows``, with an extra column for each conflicting name."""
    return make_dataframe(spark, SCHEMAS[name], rows).select(
        "*", *(F.lit("?").alias(col_name) for col_name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(data_dir: Path, **tables: Iterable) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = make_arrow_table(StructType.fromDDL(schema), tables.get(name, ()))
        for col_name in CONFLICTING_COLUMN_NAMES:
            arrow_table = arrow_table.append_column(col_name, arrow_table[0])
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def sample(name: str, *columns: str) -> list[tuple]:
    """Read the given columns from a sample table at the smallest scale factor."""
    return collect_rows(
        pq.read_table(f"{get_sample_data_dir('sf0.001')}/{name}.parquet").select(
            columns
        )
    )
