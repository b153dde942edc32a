"""Batch encoding of texts into token ids using a ``tokenizers`` file."""

import os
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from atalaya.llm import ragged

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_GENERATION = 250_000
_TEXTS_PER_CALL = 5000

# A plain word consists of Latin letters with optional trailing punctuation.
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
_PROBE_TEXT = " It's  A\tTest,\n\nOF 12 SPACES?! \r\n(\v\f) \N{COMBINING ACUTE ACCENT}é. Déjà: x&%$#*; "


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace, ignores case and splits punctuation from letters, words
    and punctuation are encoded separately and cached, so the tokenizer runs only on cache misses.
    Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._recent, self._older = {}, {}
        probe_ids, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
        self._goes_by_word = [probe_ids.tobytes()] == self._encode([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and per-text offsets."""
        if self._goes_by_word:
            return self._encode_by_word(texts)
        return _flatten_token_ids(self._encode(texts.to_pylist()))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        vocab = words.dictionary
        is_plain = pc.match_substring_regex(vocab, _PLAIN_WORD_PATTERN)
        data, offsets = ragged.to_byte_buffers(
            pc.if_else(is_plain, pc.ascii_lower(vocab), vocab)
        )
        trimmed_lengths = pc.binary_length(
            pc.if_else(is_plain, pc.ascii_rtrim(vocab, _PUNCTUATION), vocab)
        )
        boundaries = np.insert(
            offsets,
            np.arange(1, len(offsets)),
            offsets[:-1] + trimmed_lengths.to_numpy(),
        )
        pre_tokens = (
            ragged.from_byte_buffers(data, boundaries)
            .view(pa.string())
            .dictionary_encode()
        )

        ids, offsets = _flatten_token_ids(
            self._recall(pre_tokens.dictionary.to_numpy(False).tolist())
        )
        ids, offsets = _taken(ids, offsets, pre_tokens.indices.to_numpy())
        ids, offsets = _taken(ids, offsets[::2], words.indices.to_numpy())
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _recall(self, words: list[str]) -> list[bytes]:
        if len(self._recent) > _WORDS_PER_GENERATION:
            self._recent, self._older = {}, self._recent
        cache, previous_cache = self._recent, self._older
        cache_misses = {
            word: previous_cache.pop(word, None) for word in words if word not in cache
        }
        uncached_words = [word for word, ids in cache_misses.items() if ids is None]
        cache.update(cache_misses)
        cache.update(zip(uncached_words, self._encode(uncached_words)))
        return list(map(cache.get, words))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcastable wrapper around a tokenizer's JSON definition.

    Tasks on the same worker share one encoder and its word cache. Both are released when the worker
    moves on to other work.
    """

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder, initialized lazily on first access."""
        # Each task has one core, but by default the library starts a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self.definition)


def _flatten_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    byte_lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ids = np.frombuffer(b"".join(encoded), np.uint32).astype(ID_TYPE, copy=False)
    return ids, ragged.lengths_to_offsets(byte_lengths // ID_TYPE.itemsize)


def _taken(
    ids: np.ndarray, offsets: np.ndarray, picks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Gather the sequences at indices ``picks`` and return their concatenated ids and offsets."""
    lengths = np.diff(offsets)[picks]
    return ids[
        ragged.concat_ranges(offsets[picks], lengths)
    ], ragged.lengths_to_offsets(lengths)
