"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

import numpy as np


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def contamination(
    docs: Iterable[tuple], benchmark_items: Iterable[tuple]
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    rows = []
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    return rows


def remove_repeated_spans(docs: Sequence[tuple], min_length: int = 50) -> list[tuple]:
    """Return each document's ID, byte length, removed (start, length) spans and remaining bytes."""
    encoded_docs = [
        (math.inf if id_ is None else id_, (text or "").encode()) for id_, text in docs
    ]
    min_rank_by_span = {}
    for rank, data in sorted(encoded_docs, reverse=True):
        min_rank_by_span.update(
            (data[start : start + min_length], rank)
            for start in range(len(data) - min_length + 1)
        )
    rows = []
    for (doc_id, _), (rank, data) in zip(docs, encoded_docs):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if min_rank_by_span[data[start : start + min_length]] < rank:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", removal_mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return rows


def edit_distance(a: Sequence, b: Sequence) -> int:
    symbol_ids = {symbol: index for index, symbol in enumerate((*a, *b))}
    b_ids = np.array([symbol_ids[symbol] for symbol in b], int)
    offsets = np.arange(len(b) + 1)
    row = offsets
    for i, symbol in enumerate(a, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (b_ids != symbol_ids[symbol]))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def find_near_duplicate_clusters(docs: Sequence[tuple]) -> list[tuple]:
    """Return each document's ID, the smallest ID in its cluster, and the cluster size."""

    def hash_shingles(text: str | None) -> tuple:
        words = tokenize_words((text or "").lower())
        shingles = (
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        return tuple(map(hash, shingles)) if words else (text or "",)

    shingle_seqs = [hash_shingles(text) for _, text in docs]
    shingle_counts = [Counter(seq) for seq in shingle_seqs]
    shingle_sets = [set(seq) for seq in shingle_seqs]
    cluster_labels = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        min_len, max_len = sorted((len(shingle_seqs[a]), len(shingle_seqs[b])))
        if (
            cluster_labels[a] == cluster_labels[b]
            or 5 * min_len < 4 * max_len
            or shingle_sets[a].isdisjoint(shingle_sets[b])
        ):
            continue
        overlap = (shingle_counts[a] & shingle_counts[b]).total()
        if (
            5 * overlap >= 4 * max_len
            and 5 * edit_distance(shingle_seqs[a], shingle_seqs[b]) <= max_len
        ):
            cluster_labels = [
                cluster_labels[a] if label == cluster_labels[b] else label
                for label in cluster_labels
            ]
    members = defaultdict(list)
    for (doc_id, _), label in zip(docs, cluster_labels):
        members[label].append(doc_id)
    return [
        (doc_id, min(set(members[label]) - {None}, default=None), len(members[label]))
        for (doc_id, _), label in zip(docs, cluster_labels)
    ]


def fit_kneser_ney(texts: Iterable[str], order: int):
    """Fit a Kneser-Ney n-gram language model.

    Return a P(word | context) function, a text log-perplexity function, and the vocabulary.
    """

    def extract_ngrams(text: str | None) -> list[tuple]:
        runs = groupby(re.findall(r"[^\x00-\x20]+", text or ""))
        words = [
            (word, repeat_index)
            for word, run in runs
            for repeat_index, _ in enumerate(run)
        ]
        padded = ["begin"] * (order - 1) + words + ["end"]
        return [tuple(padded[start : start + order]) for start in range(len(words) + 1)]

    counts = {order: Counter(ngram for text in texts for ngram in extract_ngrams(text))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts, continuations = {}, defaultdict(list)
    for length, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        for k in (1, 2, 3):
            is_defined = n[k] and n[1] + n[2]
            discount = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if is_defined
                else 0
            )
            discounts[length, k] = discount if 0 < discount < k else k / 2
        for ngram, count in ngram_counts.items():
            continuations[ngram[:-1]].append((count, discounts[length, min(count, 3)]))

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        if ngram[:-1] not in continuations:
            return probability(ngram[1:])
        total_count, total_discount = map(sum, zip(*continuations[ngram[:-1]]))
        count = counts[len(ngram)][ngram]
        discounted_count = count - discounts[len(ngram), min(count, 3)] if count else 0
        return (
            discounted_count + total_discount * probability(ngram[1:])
        ) / total_count

    def log_perplexity(text: str | None) -> float:
        return -float(
            np.mean([math.log(probability(ngram)) for ngram in extract_ngrams(text)])
        )

    return probability, log_perplexity, [word for (word,) in counts[1]]


def best_fit_loads(lengths: Iterable[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def top_k(queries: Iterable[tuple], candidates: Sequence[tuple], k: int) -> list[tuple]:
    def clamped_dot_product(a: Sequence[int], b: Sequence[int]) -> int:
        return min(max(sum(x * y for x, y in zip(a, b)), -(2**63)), 2**63 - 1)

    rows = []
    for query_id, query in queries:
        ranked = sorted(
            (-clamped_dot_product(query, candidate), id_)
            for id_, candidate in candidates
            if id_ != query_id
        )
        rows += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(ranked[:k], 1)
        ]
    return rows


def build_archive_index(pages: Sequence[tuple]) -> list[tuple]:
    page_ids_by_html = defaultdict(set)
    for page_id, html in pages:
        page_ids_by_html[html or ""].add(page_id)
    rows = []
    for page_id, html in pages:
        payload = (html or "").encode()
        original_id = max(page_ids_by_html[html or ""] - {None}, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), digest, *record_fields))
    return rows
