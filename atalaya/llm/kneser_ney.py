"""Per-language word n-gram models with interpolated modified Kneser-Ney (Chen and Goodman, 1998).

The model is stored as a table with one *weight* per n-gram. The log-probability of a text is the
sum of its n-gram weights, with unseen n-grams contributing zero. Each weight is the n-gram's log
gain over the backed-off lower-order estimate, plus its log back-off weight as a context (following
Heafield, Koehn and Lavie, 2012). This reduces scoring to one join and one sum.

N-grams take several times the space of the source text, so training and scoring run in sequential
slices. Each slice frees its shuffle files before the next one starts.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.llm import ngrams, ragged, shards
from atalaya.llm.ngrams import Layout
from atalaya.llm.runtime import (
    BucketedTable,
    SideTable,
    SlicedTable,
    map_batches,
    release_memory,
    scratch_tables,
    settle,
    ship_library,
)
from atalaya.llm.shards import Entries
from atalaya.operators.joins import lookup_join

# Fixed-point unit for weights, in nats. Integer weights make sums independent of row order.
_LOG_WEIGHT_UNIT = 2.0**-20
# Maps 12 bits of a key to the two bits they set in a 64-bit Bloom filter block.
_BLOOM_BIT_MASKS = np.bitwise_or.outer(1 << np.arange(64), 1 << np.arange(64)).ravel()
_MAX_ORDER = 8
_SHARDS_PER_BUCKET = 4
# Counting uses less disk than estimation, so each pass over the corpus counts several slices.
_COUNTING_PASSES = 2
# Scoring uses one slice per _SLICE_BYTES of input text, capped at _MOST_SLICES.
_SLICE_BYTES = 64 << 20
_MOST_SLICES = 6
# Maximum lookup volume (text bytes times model order) sent to one shard replica at a time.
_ASKING_BYTES = 32 << 20

# Partial counts from the shard ``sender``: unigram counts at length 1, and context counts for
# longer n-grams. They are merged on the shard that owns the unigram or context.
_PARTIAL_COUNTS_SCHEMA = (
    "shard bigint, sender bigint, length bigint, "
    "gram array<bigint>, count array<bigint>, frequency array<bigint>"
)
_OWNER_SHARD_MARKER = -1
# Both terms of an n-gram carry its length and frequency; only the first counts toward ``size``.
_TERMS_SCHEMA = (
    "shard bigint, length bigint, frequency bigint, size bigint, "
    "gram array<bigint>, weight array<int>"
)


@dataclass(frozen=True)
class KneserNey:
    """A trained model. ``terms`` holds the one or two additive terms of each weight, by shard.

    ``summary`` has one row per language and n-gram length. The model remains in shared storage
    until it is closed.
    """

    terms: BucketedTable
    summary: DataFrame
    layout: Layout

    @classmethod
    def train(cls, docs: DataFrame, order: int = 3) -> "KneserNey":
        """Train one model per ``lang`` (including null) on the ``text`` of all documents.

        Text is split on whitespace without normalization. An immediately repeated word is treated
        as a distinct token, so repetition is scored as unlikely as it is in the training corpus.
        """
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
        spark = docs.sparkSession
        ship_library(spark)
        layout = Layout.fitting(docs, order)
        terms = BucketedTable(
            spark, "shard", math.ceil(layout.shards / _SHARDS_PER_BUCKET)
        )
        with ExitStack() as on_failure:
            on_failure.callback(terms.close)
            summary = _fit_model(docs, layout, terms)
            on_failure.pop_all()
        return cls(terms, summary, layout)

    @property
    def order(self) -> int:
        """The maximum n-gram length, in words."""
        return self.layout.order

    @property
    def weights(self) -> DataFrame:
        """One row per ``gram``, with its ``length`` in words, ``frequency`` and ``weight``.

        Each language also has a zero-length gram, whose weight is the log-probability of an
        out-of-vocabulary (OOV) word.
        """

        def sum_terms(terms: pa.Table) -> pa.Table:
            reducers = {"length": np.minimum, "frequency": np.maximum, "weight": np.add}
            entries = shards.flatten_entries(terms, "length", "frequency")
            entries["weight"] = entries["weight"].astype(np.int64)
            return pa.table(shards.reduce_by_key(entries, "gram", reducers)[0])

        schema = "gram bigint, length bigint, frequency bigint, weight bigint"
        return (
            self.terms.read()
            .groupBy("shard")
            .applyInArrow(sum_terms, schema)
            .union(self._floors())
        )

    def score(
        self, docs: DataFrame, head_grams: int = 1_000_000, screen_bytes: int = 32 << 20
    ) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``fingerprint``, ``n_words`` and ``log_perplexity`` per row.

        The end-of-text token counts as an extra word, so empty and null texts are also scored.
        Languages without a model get a null score. ``fingerprint`` is ``xxhash64(lang, text)``.

        N-grams are joined to the model shards. Two bounded structures reduce the size and skew of
        that join without affecting results: a map-side cache of up to ``head_grams`` of the most
        frequent n-grams, and a Bloom filter of up to ``screen_bytes`` that drops most unseen ones.
        Both are built on executors and passed to the scoring tasks through shared storage.
        """
        spark = docs.sparkSession
        ship_library(spark)
        fingerprint = F.xxhash64("lang", "text").alias("fingerprint")
        texts = docs.select(
            "doc_id", "lang", fingerprint, ngrams.language_key(), "text"
        )
        texts = texts.withColumn("row", F.xxhash64("doc_id", "language", "fingerprint"))
        with scratch_tables(spark) as store:
            bloom_filters = SideTable(store(self._screen(screen_bytes)))
            hot_terms = SideTable(store(self._head(head_grams)))
            summaries_bc = spark.sparkContext.broadcast(
                _LazyModelSummaries(bloom_filters, hot_terms, self.layout.shards)
            )
            rows = store(
                texts.withColumn("size", F.octet_length("text") + 1).drop("text")
            )
            total_bytes = rows.agg(F.sum("size")).first()[0] or 1
            num_slices = min(_MOST_SLICES, math.ceil(total_bytes / _SLICE_BYTES))
            copies = math.ceil(
                total_bytes
                * self.order
                / (num_slices * self.layout.shards * _ASKING_BYTES)
            )
            slice_sums = [
                store(
                    self._sums(
                        texts.where(F.pmod("row", num_slices) == slice_id),
                        summaries_bc,
                        copies,
                    )
                )
                for slice_id in range(num_slices)
            ]
            oov_weights = self._floors().selectExpr(
                "gram AS language", "weight AS floor"
            )
            mean_weight = F.col("weight") / (F.col("n_words") + 1)
            scores = settle(
                lookup_join(rows, oov_weights, ["language"], "left")
                .join(reduce(DataFrame.union, slice_sums), "row")
                .withColumn(
                    "log_perplexity", -(mean_weight + F.col("floor")) * _LOG_WEIGHT_UNIT
                )
                .select("doc_id", "lang", "fingerprint", "n_words", "log_perplexity")
            )
        summaries_bc.destroy()
        return scores

    def close(self) -> None:
        """Release the model's storage. Previously returned scores remain readable."""
        self.terms.close()

    def _sums(
        self, texts: DataFrame, summaries_bc: Broadcast, copies: int
    ) -> DataFrame:
        """Compute ``n_words`` and the total n-gram ``weight`` for each ``row`` key.

        Inputs much larger than the training corpus are spread over ``copies`` replicas per shard.
        """
        layout, terms = self.layout, self.terms.read().select("shard", "gram", "weight")
        if copies > 1:
            max_shard_id = F.lit(copies * layout.shards - 1)
            replica_ids = F.sequence("shard", max_shard_id, F.lit(layout.shards))
            terms = terms.withColumn("shard", F.explode(replica_ids))

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in ragged.split_batches_by_size(
                batches, "text", ragged.BATCH_BYTES // 4
            ):
                bloom_filters = summaries_bc.value.screen
                hot_weights = summaries_bc.value.head
                yield from _build_lookup_requests(
                    batch, layout, copies, bloom_filters, hot_weights
                ).to_batches()

        def lookup_weights(requests: pa.Table, terms: pa.Table) -> pa.Table:
            return _lookup_shard_weights(requests, terms, copies * layout.shards)

        return (
            texts.select("row", "language", "text")
            .transform(
                map_batches,
                build_requests,
                _shard_schema("row", "size", "gram", "n_words", "weight"),
            )
            .groupBy("shard")
            .cogroup(terms.groupBy("shard"))
            .applyInArrow(lookup_weights, _shard_schema("row", "n_words", "weight"))
            .groupBy("shard")
            .applyInArrow(
                _sum_text_weights, "row bigint, n_words bigint, weight bigint"
            )
        )

    def _floors(self) -> DataFrame:
        """Return each language's OOV weight as a zero-length gram."""
        # Unigrams back off to a uniform distribution over the vocabulary plus one OOV token.
        terms = (
            f"bigint(rint(ln({x}) / {_LOG_WEIGHT_UNIT}D))"
            for x in ("1 / (size + 1)", "freed / count")
        )
        return self.summary.where("length = 1").selectExpr(
            "language AS gram",
            "0L AS length",
            "frequency",
            f"{' + '.join(terms)} AS weight",
        )

    def _head(self, limit: int) -> DataFrame:
        """Return terms for up to ``limit`` hot n-grams, in whole (frequency, length) groups."""
        priority = F.col("frequency") * (_MAX_ORDER + 1) - F.col("length")
        # Safe to collect: n words yield fewer than sqrt(2n) distinct frequencies per n-gram length.
        group_sizes = sorted(
            self.terms.read().groupBy(priority).sum("size").collect(), reverse=True
        )
        num_selected = np.searchsorted(
            np.cumsum([size for _, size in group_sizes]), limit, "right"
        )
        is_hot = (
            priority >= group_sizes[num_selected - 1][0]
            if num_selected
            else F.lit(False)
        )
        terms = self.terms.read().where(is_hot)
        return terms.select("frequency", F.inline(F.arrays_zip("gram", "weight")))

    def _screen(self, limit: int) -> DataFrame:
        """Build a blocked Bloom filter per shard; each n-gram sets bits in one 64-bit block."""
        num_grams = self.summary.agg(F.sum("size")).first()[0] or 0
        num_blocks = max(
            1, min(limit // 8, math.ceil(num_grams / 3)) // self.layout.shards
        )

        def build_filter(terms: pa.Table) -> pa.Table:
            blocks = np.zeros(num_blocks, np.int64)
            np.bitwise_or.at(
                blocks,
                *_bloom_filter_bits(shards.flatten_entries(terms)["gram"], num_blocks),
            )
            return pa.table({"shard": terms["shard"][:1], "bits": [blocks.tobytes()]})

        by_shard = self.terms.read().select("shard", "gram").groupBy("shard")
        return by_shard.applyInArrow(build_filter, "shard bigint, bits binary").hint(
            "rebalance"
        )


@dataclass(frozen=True)
class _LazyModelSummaries:
    """A model's Bloom filters and hot n-gram cache, loaded lazily on each worker."""

    screen_rows: SideTable
    head_rows: SideTable
    shards: int

    @cached_property
    def screen(self) -> np.ndarray:
        """Bloom filter blocks, one row per shard. Rows for empty shards are all zeros."""
        bloom_filters = np.zeros((self.shards, 1), np.int64)
        for batch in self.screen_rows.batches():
            for shard, bits in zip(batch["shard"].to_pylist(), batch["bits"]):
                blocks = np.frombuffer(bits.as_buffer(), np.int64)
                if len(blocks) > bloom_filters.shape[1]:
                    bloom_filters = np.zeros((self.shards, len(blocks)), np.int64)
                bloom_filters[shard] = blocks
        return bloom_filters

    @cached_property
    def head(self) -> pd.Series:
        """Weights of the most frequent n-grams, indexed by n-gram key."""
        schema = pa.schema(
            {"frequency": pa.int64(), "gram": pa.int64(), "weight": pa.int32()}
        )
        terms = pa.Table.from_batches(self.head_rows.batches(), schema)
        # Insert the hottest keys first so they need fewer hash probes and stay in the CPU cache.
        sort_indices = np.argsort(-terms["frequency"].to_numpy(), kind="stable")
        terms = {
            name: terms[name].to_numpy()[sort_indices] for name in ("gram", "weight")
        }
        release_memory()
        totals, _ = shards.reduce_by_key(terms, "gram", {"weight": np.add})
        return pd.Series(totals["weight"], totals["gram"])


def _shard_schema(*array_columns: str) -> str:
    return ", ".join(
        ["shard bigint", *(f"{name} array<bigint>" for name in array_columns)]
    )


def _bloom_filter_bits(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's block index and bit mask in a Bloom filter of ``size`` blocks."""
    masks = _BLOOM_BIT_MASKS[grams & 0xFFF] | _BLOOM_BIT_MASKS[(grams >> 12) & 0xFFF]
    return (grams >> 24).astype(np.uint32) % size, masks


def _build_lookup_requests(
    batch: pa.RecordBatch,
    layout: Layout,
    copies: int,
    bloom_filters: np.ndarray,
    hot_weights: pd.Series,
) -> pa.Table:
    """Sum each text's cached weights and request the uncached n-grams that pass the Bloom filter.

    Within a shard's request, each ``row`` owns the next ``size`` elements of ``gram``.
    """
    words, lengths = ngrams.word_keys(batch["text"], layout.order)
    language = np.repeat(batch["language"].to_numpy(), lengths)
    offsets = ragged.lengths_to_offsets(lengths)
    row_keys = batch["row"].to_numpy()
    row_indices = ragged.segment_ids(offsets)
    cached = {
        "row": row_keys,
        "n_words": lengths - 2,
        "weight": np.zeros_like(row_keys),
    }
    positions, lookups = np.arange(len(language)), []
    for length, keys in enumerate(ngrams.ngram_keys(language, words), 1):
        if length <= 2:
            shard_ids = layout.shard_of(language, words[:length])
        # An n-gram with an unseen suffix is also unseen, so candidate positions only shrink.
        block_ids, masks = _bloom_filter_bits(keys[positions], bloom_filters.shape[1])
        positions = positions.compress(
            bloom_filters.take(
                shard_ids[positions] * bloom_filters.shape[1] + block_ids
            )
            & masks
            == masks
        )
        cache_indices = hot_weights.index.get_indexer(keys[positions])
        hits = np.flatnonzero(cache_indices >= 0)
        misses = positions.compress(cache_indices < 0)
        weights = hot_weights.to_numpy().take(cache_indices[hits])
        cached["weight"] += ragged.segment_sums(
            weights, np.searchsorted(positions[hits], offsets)
        )
        lookups.append((shard_ids[misses], row_indices[misses], keys[misses]))

    shard_ids, row_indices, grams = map(np.concatenate, zip(*lookups))
    # Partition on the high bits, since row keys within a slice have correlated low bits.
    groups = (row_keys >> 32) % (copies * layout.shards)
    shard_ids += (groups - groups % layout.shards)[row_indices]
    sort_keys = shard_ids * len(row_keys) + row_indices
    sort_indices = shards.stable_argsort(sort_keys)
    run_offsets = ragged.run_offsets(sort_keys[sort_indices])
    run_starts = sort_indices[run_offsets[:-1]]
    requests = shards.partition_by_shard(
        shard_ids[run_starts],
        {"row": row_keys[row_indices[run_starts]], "size": np.diff(run_offsets)},
    )
    grams = shards.to_list_array(
        grams[sort_indices], ragged.run_offsets(shard_ids[sort_indices])
    )
    parts = requests.append_column("gram", grams), shards.partition_by_shard(
        groups, cached
    )
    return pa.concat_tables(map(pa.table, parts), promote_options="default")


def _lookup_shard_weights(requests: pa.Table, terms: pa.Table, groups: int) -> pa.Table:
    """Sum each text's weights in one shard, split by row key into ``groups`` partitions."""
    cached, lookups = _split_head_entries(requests, "row", "size", "gram")
    terms = shards.flatten_entries(terms)
    positions, grams = pd.factorize(lookups["gram"])
    # Unrequested terms get index -1 and accumulate in an unused trailing slot.
    weights = np.zeros(len(grams) + 1, np.int64)
    # np.add.at is about 20x faster when no dtype conversion is needed.
    np.add.at(
        weights,
        pd.Index(grams).get_indexer(terms["gram"]),
        terms["weight"].astype(np.int64),
    )
    sums = ragged.segment_sums(
        weights[positions], ragged.lengths_to_offsets(lookups["size"])
    )
    parts = cached, {"row": lookups["row"], "weight": sums}
    parts = (
        shards.partition_by_shard((part["row"] >> 32) % groups, part) for part in parts
    )
    return pa.concat_tables(map(pa.table, parts), promote_options="default")


def _sum_text_weights(answers: pa.Table) -> pa.Table:
    """Sum each text's cached weight and its partial weights from all shards."""
    cached, shard_sums = _split_head_entries(answers, "row", "weight")
    sums, positions = shards.reduce_by_key(cached, "row", {"weight": np.add})
    row_indices = pd.Index(sums["row"]).get_indexer(shard_sums["row"])
    np.add.at(sums["weight"], row_indices, shard_sums["weight"])
    # Duplicate rows share a key and each contributed its weight, so divide by the row count.
    sums["weight"] //= np.bincount(positions)
    return pa.table(sums)


def _split_head_entries(rows: pa.Table, *fields: str) -> tuple[Entries, Entries]:
    """Split rows into cached entries (word count and weight) and ``fields`` of the rest."""
    is_cached = pc.is_valid(rows["n_words"])
    cached = shards.flatten_entries(
        rows.select(["row", "n_words", "weight"]).filter(is_cached)
    )
    return cached, shards.flatten_entries(
        rows.select(fields).filter(pc.invert(is_cached))
    )


def _fit_model(docs: DataFrame, layout: Layout, terms: BucketedTable) -> DataFrame:
    """Fit the model, append its weight terms to ``terms`` and return the model summary."""
    spark = docs.sparkSession
    slice_col = layout.slice_of(F.col("shard"))
    with closing(SlicedTable(spark)) as counts, closing(
        SlicedTable(spark)
    ) as word_counts:
        for pass_id in range(min(_COUNTING_PASSES, layout.slices)):
            slice_ids = range(pass_id, layout.slices, _COUNTING_PASSES)
            counts.append(
                ngrams.count_ngrams(docs, layout, slice_ids).withColumn(
                    "slice", slice_col
                )
            )
        totals = _aggregate_word_counts(counts.read().drop("classes"), layout)
        word_counts.append(totals.withColumn("slice", slice_col))
        summary = settle(_summarize_model(counts.read(), word_counts.read()))
        stats = summary.toPandas().sort_values(["language", "length"])
        for slice_id in range(layout.slices):
            with counts.take(slice_id) as slice_counts, word_counts.take(
                slice_id
            ) as slice_words:
                terms.append(
                    _compute_weight_terms(
                        slice_counts.drop("classes"), slice_words, stats, layout
                    )
                )
    return summary


def _merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts on each gram's owner shard and emit totals for the owner and each sender.

    Skew is bounded: even a very frequent gram has at most one partial count per shard.
    """
    reducers = {
        name: np.add
        for name in ("count", "frequency", "freed")
        if name in partial_counts.columns
    }

    def merge_counts(key: tuple, rows: pa.Table) -> pa.Table:
        owner_shard, length = (part.as_py() for part in key)
        entries = shards.flatten_entries(rows, "sender")
        senders = entries.pop("sender")
        totals, positions = shards.reduce_by_key(entries, "gram", reducers)
        sender_totals = shards.partition_by_shard(
            senders,
            shards.take_entries(totals, positions),
            sender=owner_shard,
            length=length,
        )
        owner_totals = shards.partition_by_shard(
            owner_shard, totals, sender=_OWNER_SHARD_MARKER, length=length
        )
        return pa.Table.from_batches([sender_totals, owner_totals])

    return partial_counts.groupBy("shard", "length").applyInArrow(
        merge_counts, partial_counts.schema
    )


def _aggregate_word_counts(counts: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate unigram ``count`` and ``frequency`` across shards, retaining ``language``."""

    def emit_partial_counts(
        shard: int, levels: list[Entries]
    ) -> Iterator[pa.RecordBatch]:
        words = shards.select_fields(
            levels[0], ["gram", "count", "frequency", "language"]
        )
        owner_shards = layout.shard_of(
            words["language"], ngrams.unpack_word_keys(levels[0])
        )
        yield shards.partition_by_shard(owner_shards, words, sender=shard, length=1)

    return _merge_partial_counts(
        ngrams.map_levels(
            counts,
            emit_partial_counts,
            f"{_PARTIAL_COUNTS_SCHEMA}, language array<bigint>",
        )
    )


def _aggregate_context_counts(
    counts: DataFrame, stats: pd.DataFrame, layout: Layout
) -> DataFrame:
    """Aggregate ``count``, ``frequency`` and discounted mass (``freed``) by n-gram context."""

    def emit_partial_counts(
        shard: int, levels: list[Entries]
    ) -> Iterator[pa.RecordBatch]:
        for length, level in enumerate(levels[1:], 2):
            context = level["language"], ngrams.unpack_word_keys(level)[1:]
            measures = shards.select_fields(level, ["count", "frequency"])
            measures["freed"] = _lookup_discounts(level, length, stats)
            entries = {
                "gram": ngrams.ngram_keys(*context)[-1],
                "home": layout.shard_of(*context),
            }
            partial_counts, _ = shards.reduce_by_key(
                entries | measures, "gram", dict.fromkeys(measures, np.add)
            )
            yield shards.partition_by_shard(
                partial_counts.pop("home"), partial_counts, sender=shard, length=length
            )

    return _merge_partial_counts(
        ngrams.map_levels(
            counts,
            emit_partial_counts,
            f"{_PARTIAL_COUNTS_SCHEMA}, freed array<double>",
        )
    )


def _summarize_model(counts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Compute the ``discounts`` for counts of 1, 2 and 3+ per language and n-gram length.

    ``size`` is the number of n-grams; ``count``, ``frequency`` and ``freed`` are totals over them.
    """

    def count_unigram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from ngrams.compute_counts_of_counts(
                shards.flatten_entries(batch), 1
            ).to_batches()

    def count_grams_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("size")).otherwise(0))

    counts_of_counts = {k: count_grams_where(F.col("count") == k) for k in range(1, 5)}
    base_discount = F.try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * base_discount * F.try_divide(
            counts_of_counts[k + 1], counts_of_counts[k]
        )
        # Fall back to k / 2 when sparse data leaves the estimate undefined or out of range.
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounted_mass = sum(
        estimate_discount(k) * count_grams_where(F.least("count", F.lit(3)) == k)
        for k in (1, 2, 3)
    )
    return (
        word_counts.where(F.col("sender") == _OWNER_SHARD_MARKER)
        .select("language", "count", "frequency")
        .transform(map_batches, count_unigram_counts, ngrams.COUNTS_OF_COUNTS_SCHEMA)
        .union(counts.select(F.inline("classes")))
        .groupBy("language", "length")
        .agg(
            F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts"),
            discounted_mass.alias("freed"),
            F.sum("size").alias("size"),
            F.sum("frequency").alias("frequency"),
            F.sum(F.col("count") * F.col("size")).alias("count"),
        )
    )


def _lookup_discounts(level: Entries, length: int, stats: pd.DataFrame) -> np.ndarray:
    """Return the discount for each n-gram in ``level``, based on its language and count."""
    stats = stats[stats["length"] == length]
    language_indices = np.searchsorted(stats["language"], level["language"])
    return np.stack(stats["discounts"].tolist())[
        language_indices, np.minimum(level["count"], 3) - 1
    ]


def _compute_weight_terms(
    counts: DataFrame, word_counts: DataFrame, stats: pd.DataFrame, layout: Layout
) -> DataFrame:
    """Compute the n-gram gain terms and context back-off terms for one slice."""

    def interpolate(
        level: Entries, length: int, context: Entries, lower_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        discounted = (
            level["count"] - _lookup_discounts(level, length, stats)
        ) / context["count"]
        backed_off = context["freed"] / context["count"] * lower_probs
        return discounted + backed_off, (discounted + backed_off) / backed_off

    def estimate_unigrams(level: Entries) -> tuple[np.ndarray, np.ndarray]:
        sums = {
            name: column.to_numpy()
            for name, column in stats[stats["length"] == 1].items()
        }
        sums = _lookup_ngram_totals(
            sums | {"gram": sums["language"]}, level["language"], "freed", "size"
        )
        return interpolate(level, 1, sums, 1 / (sums["size"] + 1))

    def build_gain_terms(
        shard: int, length: int, level: Entries, gain: np.ndarray
    ) -> pa.RecordBatch:
        weights = _quantize_log_weights(gain)
        if length < layout.order:
            # Most n-grams are singletons, whose back-off is their only continuation's discount.
            singletons = np.flatnonzero(
                (level["frequency"] == 1) & (level["word0"] != ngrams.END_KEY)
            )
            continuations = shards.take_entries(
                shards.select_fields(level, ["language", "count"]), singletons
            )
            weights[singletons] += _quantize_log_weights(
                _lookup_discounts(continuations, length + 1, stats)
            )
        return _build_term_rows(shard, length, level, weights, is_first=True)

    def build_backoff_terms(
        shard: int, length: int, contexts: Entries
    ) -> pa.RecordBatch:
        start_keys = ngrams.ngram_keys(
            stats["language"].unique(), [ngrams.BEGIN_KEY] * length
        )[-1]
        needs_backoff = (contexts["frequency"] > 1) | np.isin(
            contexts["gram"], start_keys
        )
        contexts = shards.take_entries(contexts, np.flatnonzero(needs_backoff))
        weights = _quantize_log_weights(contexts["freed"] / contexts["count"])
        return _build_term_rows(shard, length, contexts, weights, is_first=False)

    def compute_shard_terms(
        key: tuple, shard_counts: pa.Table, totals: pa.Table
    ) -> pa.Table:
        def select_totals(length: int, is_owner: bool) -> Entries:
            matches_ownership = (
                totals["sender"].to_numpy() == _OWNER_SHARD_MARKER
            ) == is_owner
            row_indices = np.flatnonzero(
                matches_ownership & (totals["length"].to_numpy() == length)
            )
            unused_column = "freed" if length == 1 else "language"
            return shards.flatten_entries(
                totals.drop_columns(unused_column).take(row_indices)
            )

        shard = key[0].as_py()
        owned_unigrams = select_totals(1, True)
        owned_unigrams["word0"] = owned_unigrams["gram"] ^ owned_unigrams["language"]
        terms = [
            build_gain_terms(
                shard, 1, owned_unigrams, estimate_unigrams(owned_unigrams)[1]
            )
        ]
        levels = ngrams.decode_levels(shard_counts)
        suffix_totals = select_totals(1, False)
        lower_probs, _ = estimate_unigrams(
            _lookup_ngram_totals(suffix_totals, levels[0]["gram"], "language")
        )
        for length, (lower_level, level) in enumerate(zip(levels, levels[1:]), 2):
            terms.append(
                build_backoff_terms(shard, length - 1, select_totals(length, True))
            )
            contexts = ngrams.ngram_keys(
                level["language"], ngrams.unpack_word_keys(level)[1:]
            )[-1]
            contexts = _lookup_ngram_totals(
                select_totals(length, False), contexts, "freed"
            )
            lower_probs, gain = interpolate(
                level, length, contexts, np.repeat(lower_probs, lower_level["count"])
            )
            terms.append(build_gain_terms(shard, length, level, gain))
        return pa.Table.from_batches(terms)

    totals = _aggregate_context_counts(counts, stats, layout).unionByName(
        word_counts, allowMissingColumns=True
    )
    return (
        counts.groupBy("shard")
        .cogroup(totals.groupBy("shard"))
        .applyInArrow(compute_shard_terms, _TERMS_SCHEMA)
    )


def _quantize_log_weights(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factors) / _LOG_WEIGHT_UNIT).astype(np.int32)


def _build_term_rows(
    shard: int, length: int, grams: Entries, weights: np.ndarray, is_first: bool
) -> pa.RecordBatch:
    """Pack one weight term per n-gram into rows grouped by frequency."""
    terms = shards.select_fields(grams, ["frequency", "gram"]) | {"weight": weights}
    # Sort the keys so Parquet's delta encoding roughly halves their size.
    terms = shards.take_entries(terms, np.argsort(terms["gram"]))
    rows = shards.partition_by_shard(terms.pop("frequency"), terms, length=length)
    sizes = rows["gram"].value_lengths().to_numpy().astype(np.int64)
    return (
        rows.rename_columns({"shard": "frequency"})
        .append_column("shard", pa.repeat(shard, len(rows)))
        .append_column("size", pa.array(sizes * is_first))
    )


def _lookup_ngram_totals(totals: Entries, grams: np.ndarray, *fields: str) -> Entries:
    """Look up ``count`` and the given ``fields`` in ``totals`` for each n-gram key."""
    positions = pd.Index(totals["gram"]).get_indexer(grams)
    return shards.take_entries(
        shards.select_fields(totals, ["count", *fields]), positions
    )
