"""Benchmark decontamination with a prefix-filtered set similarity join, using only Spark built-ins.

Each window of a benchmark item is a set of word shingles. A passage that meets the containment
threshold must contain one of the window's rarest shingles, its *prefix* (Chaudhuri, Ganti and
Kaushik, 2006). Only prefix shingles are joined to the documents. Length and positional filters then
narrow each match to one candidate span (Xiao, Wang, Lin and Yu, 2008), which is verified word by
word.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions import evaluate_once
from atalaya.llm.runtime import filter_by_document_keys, scratch_tables, settle
from atalaya.operators.joins import null_safe_join, lookup_join

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DOCUMENT_KEYS = ["doc_id", "fingerprint"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    shingle_words: int = 5,
    containment: float = 1.0,
    broadcast_shingles: int = 2_000_000,
) -> DataFrame:
    """Find the spans in each document that match a window of a benchmark item.

    Text is tokenized with ``WORD_PATTERN`` after ASCII lowercasing. A window is ``window_words``
    consecutive words of an item, or the whole of a shorter, non-empty item. It matches a span of
    equal length if at least a ``containment`` fraction of its shingles appear at the same offsets.
    The default requires an exact match.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (``xxhash64`` of the text),
    ``n_words``, the sorted ``hits`` (0-based ``start`` and ``length``, in words), ``n_hit`` (number
    of words covered by any hit) and the sorted, distinct ``item_ids``. Null text has no words.
    Items with a null ID produce hits but are omitted from ``item_ids``.

    Document text is scanned once and not shuffled, unless the benchmark has more distinct shingles
    than ``broadcast_shingles``.
    """
    if not (1 <= shingle_words <= window_words and 0 < containment <= 1):
        raise ValueError(
            "need 1 <= shingle_words <= window_words and 0 < containment <= 1"
        )
    docs = docs.select("doc_id", "text")
    with scratch_tables(docs.sparkSession) as materialize:
        shingles = materialize(
            _build_window_shingles(benchmark, window_words, shingle_words)
        )
        scan_results = materialize(
            _find_shingle_matches(docs, shingles, window_words, broadcast_shingles)
        )
        matches = scan_results.filter(F.col("shingle").isNotNull())
        candidates = lookup_join(
            matches,
            _select_prefix_shingles(shingles, matches, containment),
            ["shingle"],
        )
        hits = _verify_candidates(candidates).groupBy(_DOCUMENT_KEYS)
        hits = hits.agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("hits"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        doc_lengths = scan_results.filter("is_first").select(*_DOCUMENT_KEYS, "n_words")
        hit_positions = F.transform(
            "hits", lambda hit: F.sequence(hit.start + 1, hit.start + hit.length)
        )
        return settle(
            null_safe_join(doc_lengths, hits, _DOCUMENT_KEYS, "left")
            .withColumns(
                {name: F.coalesce(name, F.array()) for name in ("hits", "item_ids")}
            )
            .withColumn(
                "n_hit",
                F.size(F.array_distinct(F.flatten(hit_positions))).cast("bigint"),
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all input columns."""
    contaminated = find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    return filter_by_document_keys(docs, F.xxhash64(docs["text"]), contaminated, "anti")


def _tokenize_words(text_col: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _shingle_at(words_col: str, position: Column) -> Column:
    return F.slice(words_col, position + 1, F.col("size"))


def _build_window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per shingle of each distinct benchmark window, with the window's item IDs."""
    items = benchmark.select(
        "item_id", evaluate_once(_tokenize_words("text")).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", "start", F.lit(window_words)).alias("passage"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    return (
        windows.withColumn("size", F.least(F.size("passage"), F.lit(shingle_words)))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.size("passage") - F.col("size")))
        )
        .withColumn("shingle", F.xxhash64(_shingle_at("passage", F.col("offset"))))
    )


def _find_shingle_matches(
    docs: DataFrame, shingles: DataFrame, window_words: int, broadcast_shingles: int
) -> DataFrame:
    """Return each occurrence of a benchmark shingle in a document, with its surrounding words.

    Exactly one row per document has ``is_first`` set; its shingle is null if that row has no match.
    """
    sizes, num_shingles = shingles.agg(
        F.collect_set("size"), F.count_distinct("shingle")
    ).first()
    sizes = sorted(sizes) or [window_words]
    benchmark_hashes = shingles.select(F.col("shingle").alias("known")).distinct()
    tokenized_docs = docs.withColumn("fingerprint", evaluate_once(F.xxhash64("text")))
    tokenized_docs = tokenized_docs.select(
        *_DOCUMENT_KEYS, _tokenize_words("text").alias("words")
    )
    doc_shingles = (
        tokenized_docs.select(
            "*", F.posexplode_outer("words").alias("position", "word")
        )
        .withColumn("size", F.explode(F.lit(sizes)))
        .withColumn("hash", F.xxhash64(_shingle_at("words", F.col("position"))))
    )
    join_condition = F.col("hash") == F.col("known")
    if num_shingles <= broadcast_shingles:
        is_first = (F.zeroifnull("position") == 0) & (F.col("size") == sizes[0])
        doc_shingles = doc_shingles.join(
            F.broadcast(benchmark_hashes), join_condition, "left"
        ).withColumn("is_first", is_first)
        doc_shingles = doc_shingles.filter("is_first OR known IS NOT NULL")
    else:
        matches_by_doc = doc_shingles.join(benchmark_hashes, join_condition).groupBy(
            _DOCUMENT_KEYS
        )
        matches_by_doc = matches_by_doc.agg(
            F.collect_set(F.struct("position", "known")).alias("places")
        )
        doc_shingles = (
            null_safe_join(tokenized_docs, matches_by_doc, _DOCUMENT_KEYS, "left")
            .select("*", F.posexplode_outer("places").alias("index", "place"))
            .select("*", "place.*", (F.zeroifnull("index") == 0).alias("is_first"))
        )
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    context = F.slice("words", context_start + 1, F.lit(2 * window_words - 1))
    return doc_shingles.select(
        *_DOCUMENT_KEYS,
        "is_first",
        "position",
        F.size("words").cast("bigint").alias("n_words"),
        F.col("known").alias("shingle"),
        context_start.alias("context_start"),
        F.when(F.col("known").isNotNull(), context).alias("context"),
    )


def _select_prefix_shingles(
    shingles: DataFrame, matches: DataFrame, containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles in the corpus that any match includes one."""
    frequencies = matches.groupBy("shingle").count()
    num_shingles = F.size("passage") - F.col("size") + 1
    frequency_rank = F.row_number().over(
        Window.partitionBy("passage").orderBy("count", "offset")
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumns(
            {
                "needed": F.ceil(num_shingles * containment - 1e-9),
                "rarity": frequency_rank,
            }
        )
        .filter(
            (F.col("rarity") <= num_shingles - F.col("needed") + 1)
            & F.col("count").isNotNull()
        )
        .select("shingle", "passage", "size", "offset", "needed", "item_ids")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return in-bounds candidate spans that meet the containment threshold, one row per item."""
    start, length = F.col("start"), F.col("length")
    matching_offsets = F.filter(
        F.sequence(F.lit(0), length - F.col("size")),
        lambda offset: _shingle_at("stretch", offset) == _shingle_at("passage", offset),
    )
    start_in_context = F.greatest(start - F.col("context_start"), F.lit(0)) + 1
    return (
        candidates.withColumn("start", F.col("position") - F.col("offset"))
        .withColumn("length", F.size("passage"))
        .filter(
            (length <= F.col("n_words")) & start.between(0, F.col("n_words") - length)
        )
        .withColumn("stretch", F.slice("context", start_in_context, length))
        .filter(F.size(matching_offsets) >= F.col("needed"))
        .select(
            *_DOCUMENT_KEYS,
            "start",
            "length",
            F.explode_outer("item_ids").alias("item_id"),
        )
    )
