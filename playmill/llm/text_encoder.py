"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from playmill.llm.arrays import lengths_to_offsets
from playmill.llm.word_cache import (
    CACHE_CAPACITY,
    WordTokenCache,
    WordIndexer,
    find_safe_split_offsets,
)
from playmill.llm.words import to_utf8_bytes

# A separator that rarely occurs in text. It allows batching many words into one tokenizer call, halving the cost.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 500


class TextEncoder:
    """Encodes batches of whole texts without adding special tokens. Null is treated as empty; invalid UTF-8 becomes U+FFFD.

    Set ``by_words`` for a tokenizer that drops whitespace and splits off punctuation. Its tokens never depend on
    neighbouring words, so each distinct word is encoded once and cached, giving the same ids several times faster.
    """

    def __init__(
        self,
        tokenizer_path: str,
        by_words: bool = False,
        cached_words: int = CACHE_CAPACITY,
    ):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._by_words = by_words
        self._numbers = WordIndexer(cached_words)
        self._word_ids = WordTokenCache()
        self._divider_ids = self._encode_each([_SEPARATOR])[1]

        sample = " It's\t1 2, a;b:c!d?\r\n\x0b\x0c  again.\n"
        words = [
            sample[start:end]
            for start, end in pairwise(
                find_safe_split_offsets(sample.encode(), np.array([0, len(sample)]))
            )
        ]
        if by_words and not np.array_equal(
            self._encode_each([sample])[1], self._encode_words(words)[1]
        ):
            raise ValueError(
                "by_words needs a tokenizer that drops white space and splits off punctuation"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts and return the per-text offsets and the concatenated token ids."""
        if not self._by_words:
            lengths, ids = self._encode_each(
                [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
            )
            return lengths_to_offsets(lengths), ids
        indexed = self._numbers.number(texts)
        for batch_start in range(0, len(indexed.new_words), _WORDS_PER_CALL):
            word_batch = indexed.new_words[batch_start : batch_start + _WORDS_PER_CALL]
            self._word_ids.store(
                indexed.first_new + batch_start, *self._encode_words(word_batch)
            )
        return self._word_ids.gather(indexed.offsets, indexed.numbers)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(map(len, ids_per_text), np.int64), np.fromiter(
            chain.from_iterable(ids_per_text), np.int32
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        _, ids = self._encode_each([f" {_SEPARATOR} ".join([*words, ""])])
        separator_positions = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(separator_positions) != len(words):
            return self._encode_each(words)
        return np.diff(separator_positions, prepend=-1) - 1, np.delete(
            ids, separator_positions
        )
