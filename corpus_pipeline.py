"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing the ``labels`` and ``benchmark`` tables. Every stage
except the last returns exactly the columns of ``documents``. Null text is treated as empty, nulls
in other columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.llm.decontamination import drop_contaminated
from atalaya.llm.near_duplicates import drop_near_duplicates
from atalaya.llm.packing import pack_pieces
from atalaya.llm.quality import drop_low_quality
from atalaya.llm.queries import SEQUENCE_TOKENS, build_checksummed_pieces
from atalaya.llm.repeats import remove_duplicate_spans
from atalaya.llm.tables import read_corpus_table
from atalaya.sources.scratch import scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity for their language; keep those with no language model."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(docs.select(DOCUMENT_COLUMNS), labels)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the smallest ID."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in an earlier document.

    Removal respects character boundaries. A shortened document has its ``n_chars`` recomputed, and
    is dropped if no text remains.
    """
    flagged_docs = docs.select(
        *DOCUMENT_COLUMNS, F.col("text").isNotNull().alias("has_text")
    )
    has_removed_spans = F.size("spans") > 0
    return (
        remove_duplicate_spans(flagged_docs, whole_characters=True)
        .filter(~has_removed_spans | (F.length("kept") > 0))
        .withColumn("text", F.when(F.col("has_text"), F.col("kept").cast("string")))
        .withColumn(
            "n_chars",
            F.when(has_removed_spans, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(DOCUMENT_COLUMNS)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence."""
    return pack_pieces(build_checksummed_pieces(docs), SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``output/<stage name>`` and read back for the next
    stage. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
