"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atalaya.llm.decontamination import find_contamination
from atalaya.llm.html_extraction import extract_main_text
from atalaya.llm.near_duplicates import cluster_near_duplicates
from atalaya.llm.packing import tokenize_and_split, pack_pieces
from atalaya.llm.quality import score_quality
from atalaya.llm.repeats import remove_duplicate_spans
from atalaya.llm.tables import read_corpus_table
from atalaya.llm.token_counts import count_tokens
from atalaya.llm.top_k import quantize, top_k_search
from atalaya.llm.url_filter import RULES_SCHEMA, filter_urls
from atalaya.llm.warc import read_warc, write_warc
from atalaya.sources.scratch import scratch_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
# Vectors whose ID is a multiple of this value are used as search queries.
QUERY_ID_STEP = 50
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into training pieces and add a CRC-32 checksum of each piece's ``ids``."""
    pieces = tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id", "class_id", "class_size", F.col("is_first").alias("keep")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation.

    A page counts as bad if its path ends in the ID of a document labelled low-quality or toxic.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    doc_id = F.regexp_extract("url", r"://[^?#]*/(\d+)(?:\.html?|/)?(?:[?#]|\z)", 1)
    labelled_urls = (
        pages.select("url", doc_id.try_cast("bigint").alias("doc_id"))
        .join(labels.select("doc_id", "quality", "toxic"), "doc_id")
        .selectExpr("url", "quality = 0 OR toxic = 1 AS is_bad")
    )
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules_array.cast(f"array<struct<{RULES_SCHEMA}>>"))
    return filter_urls(pages, labelled_urls, rules)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_pieces(build_checksummed_pieces(docs).drop("ids"), SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product of every 50th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    archive_dir = scratch_folder(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on removing spans of 50+ bytes seen in earlier documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_spans(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, its quantile within the language, and its ``keep`` flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels).drop("fingerprint")


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all corpus queries, keyed by name."""
    queries = (
        benchmark_contamination,
        near_duplicates,
        url_verdicts,
        packed_pieces,
        page_texts,
        nearest_vectors,
        archived_pages,
        token_counts,
        repeated_passages,
        document_quality,
    )
    return {query.__name__: query for query in queries}


def equivalent_sql() -> dict[str, str]:
    """Return the DuckDB equivalent of each query expressible in SQL, keyed by query name.

    The statements read from views named after the corpus tables.
    """
    sql_files = files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
