"""Perplexity-based quality filtering, using a language model trained on trusted text."""

from contextlib import closing

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atalaya.functions.numeric import uniform_hash
from atalaya.llm.kneser_ney import KneserNey
from atalaya.llm.runtime import filter_by_document_keys, scratch_tables, settle
from atalaya.operators.joins import LookupTable, lookup_join
from atalaya.operators.ordering import top_n_per_group

# Quantiles are exact over log-perplexity bins, each spanning about 1% in perplexity.
_BINS_PER_NAT = 100
# Hold out one in N trusted texts from training to calibrate the threshold.
_HOLD_OUT_ONE_IN = 4
# Maximum number of 64-bit words in the broadcast bitmap of training document IDs.
_BITMAP_WORDS = 1 << 19


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    order: int = 3,
    training_docs: int | None = None,
    quantile: float | None = None,
    rejection_cost: float = 3.0,
) -> DataFrame:
    """Score each document (``doc_id``, ``text``, ``lang``) and decide whether to ``keep`` it.

    ``labels`` has ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``. A document is good if all
    its non-null quality labels are 1, and trusted if it is also never labelled toxic. A Kneser-Ney
    model is fitted per language on all trusted documents except a 25% holdout used to calibrate the
    threshold, so the model grows with the corpus. Set ``training_docs`` to train on a sample of
    that size per language instead.

    A document is kept if its perplexity is within a cutoff quantile of *all* documents in its
    language. Unless ``quantile`` is given, each language uses the highest quantile that minimizes
    the misclassification cost on labelled documents not used for training, with false rejections
    weighted by ``rejection_cost``. A language with no negative examples thus keeps every document.

    The result has ``doc_id``, ``lang``, ``fingerprint``, ``n_words``, ``perplexity``, its
    ``quantile``, the language's ``max_perplexity`` and ``keep``. Identical texts get the same
    result, null text is treated as empty, and a null ``lang`` is a separate language. Documents in
    a language with no trusted text get null scores and are kept. Fluent text is kept even if toxic.
    """
    docs = docs.select("doc_id", "lang", "text")
    is_good = (F.min("quality") == 1).alias("is_good")
    is_safe = (F.zeroifnull(F.max("toxic")) == 0).alias("is_safe")
    labels = settle(labels.groupBy("doc_id").agg(is_good, is_safe).dropna())
    with scratch_tables(docs.sparkSession) as materialize:
        training_texts = materialize(
            _select_training_texts(
                docs, labels.filter("is_good AND is_safe"), training_docs
            )
        )
        fingerprints = training_texts.select(
            F.xxhash64("lang", "text").alias("fingerprint")
        )
        training_lookup = LookupTable(fingerprints, ["fingerprint"])
        model = KneserNey.train(training_texts, order)
    with closing(model):
        scores = model.score(docs)
    scores = scores.withColumn("bin", F.floor(F.col("log_perplexity") * _BINS_PER_NAT))

    holdout_scores = training_lookup.join(scores, "anti").join(labels, "doc_id")
    bins = _compute_bin_thresholds(scores, holdout_scores, quantile, rejection_cost)
    return lookup_join(scores, bins, ["lang", "bin"], "left").select(
        "doc_id",
        "lang",
        "fingerprint",
        "n_words",
        F.exp("log_perplexity").alias("perplexity"),
        "quantile",
        F.exp((F.col("last_bin") + 1) / _BINS_PER_NAT).alias("max_perplexity"),
        F.coalesce(F.col("bin") <= F.col("last_bin"), F.lit(True)).alias("keep"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop the documents that ``score_quality`` rejects, preserving all input columns."""
    rejected = score_quality(docs, labels, **options).filter("NOT keep")
    return filter_by_document_keys(
        docs, F.xxhash64(docs["lang"], docs["text"]), rejected, "anti"
    )


def _select_training_texts(
    docs: DataFrame, trusted_labels: DataFrame, limit: int | None
) -> DataFrame:
    """Select deduplicated training texts; duplicates would distort the counts of counts."""
    # Cast to the documents' ID type, because equal IDs of different types hash differently.
    trusted_ids = trusted_labels.select(
        F.col("doc_id").try_cast(docs.schema["doc_id"].dataType)
    ).dropna()
    training_ids = trusted_ids.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(_HOLD_OUT_ONE_IN)) != 0
    )
    if limit is not None:
        candidates = (
            docs.select("doc_id", "lang").join(training_ids, "doc_id").distinct()
        )
        # Pre-sample at twice the required rate, so that each language's task sorts few rows.
        with_counts = lookup_join(
            candidates, candidates.groupBy("lang").count(), ["lang"]
        )
        sampled = with_counts.filter(
            uniform_hash("doc_id") * F.col("count") <= 2 * limit
        )
        training_ids = top_n_per_group(
            sampled, ["lang"], [uniform_hash("doc_id")], limit
        ).select("doc_id")
    return (
        _filter_by_ids(docs, LookupTable(training_ids, ["doc_id"]))
        .select("lang", "text")
        .distinct()
    )


def _filter_by_ids(docs: DataFrame, ids: LookupTable) -> DataFrame:
    """Semi-join documents to ``ids``, pre-filtering with a bitmap if the join needs a shuffle."""
    if not ids.is_small:
        word_index = F.expr(f"pmod(xxhash64(doc_id), {_BITMAP_WORDS})")
        bit_mask = F.expr(
            "shiftleft(1L, int(shiftrightunsigned(xxhash64(doc_id), 58)))"
        )
        bitmap = settle(
            ids.table.groupBy(word_index.alias("word")).agg(
                F.bit_or(bit_mask).alias("bits")
            )
        )
        is_bit_set = (word_index == F.col("word")) & (
            bit_mask.bitwiseAND(F.col("bits")) != 0
        )
        docs = docs.join(F.broadcast(bitmap), is_bit_set, "semi")
    return ids.join(docs, "semi")


def _compute_bin_thresholds(
    scores: DataFrame,
    holdout_scores: DataFrame,
    quantile: float | None,
    rejection_cost: float,
) -> DataFrame:
    """Compute each bin's cumulative ``quantile`` and its language's cutoff, ``last_bin``."""
    gain = F.when(F.col("is_good"), rejection_cost).otherwise(-1.0)
    bins = (
        scores.select("lang", "bin", F.lit(1).alias("docs"), F.lit(0.0).alias("gain"))
        .union(holdout_scores.select("lang", "bin", F.lit(0), gain))
        .filter(F.col("bin").isNotNull())
        .groupBy("lang", "bin")
        .agg(F.sum("docs").alias("docs"), F.sum("gain").alias("gain"))
    )
    language_window = Window.partitionBy("lang")
    cumulative_window = language_window.orderBy("bin")
    bins = bins.withColumns(
        {
            "quantile": F.sum("docs").over(cumulative_window)
            / F.sum("docs").over(language_window),
            "gain": F.sum("gain").over(cumulative_window),
        }
    )
    if quantile is None:
        cutoff_bin = F.max(F.struct("gain", "bin")).over(language_window).bin
    else:
        cutoff_bin = F.min(F.when(F.col("quantile") >= quantile, F.col("bin"))).over(
            language_window
        )
    return bins.select("lang", "bin", "quantile", cutoff_bin.alias("last_bin"))
