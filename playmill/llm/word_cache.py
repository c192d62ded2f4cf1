"""A cache that tokenises each distinct word once: words are dictionary-encoded, and token ids are looked up by index."""

from __future__ import annotations

from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from playmill.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from playmill.llm.words import joined, read_uint64_at

# Maximum number of cached words before the cache is reset; with their token ids they take about 100 MB.
CACHE_CAPACITY = 2_000_000

# Words shorter than this are keyed by their bytes and length. All others are keyed by a digest.
_KEY_BYTES = 16

_OTHER, _LETTER, _STOP, _DOUBTFUL, _SPACE, _BREAK = range(6)
_BYTE_CLASS_MEMBERS = {
    _LETTER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    _STOP: b".,;:!?",
    # UTF-8 lead bytes of non-ASCII whitespace characters.
    _DOUBTFUL: b"\xc2\xe1\xe2\xe3",
    _SPACE: b" ",
    _BREAK: b"\t\n\x0b\x0c\r",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTE_CLASS_MEMBERS.items()
            if byte in members
        ),
        _OTHER,
    )
    for byte in range(256)
)


def find_safe_split_offsets(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets in ``data``, plus the offsets within texts where a tokenizer is guaranteed to split.

    Splits fall before the last character of a run of ASCII whitespace, also after it unless it is a space, and between
    a letter and a punctuation mark.
    """
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    run_ends = (byte_classes[:-1] >= _SPACE) & (byte_classes[1:] < _DOUBTFUL)
    run_ends[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = run_ends & (byte_classes[:-1] == _BREAK) | (
        byte_classes[:-1] == _LETTER
    ) & (byte_classes[1:] == _STOP)
    is_split[: len(run_ends)] |= run_ends
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _keys(data: bytes, word_offsets: np.ndarray) -> np.ndarray:
    """Compute each word's 128-bit key, returned as two rows of 64-bit halves."""
    padded = np.frombuffer(data + bytes(_KEY_BYTES), np.uint8)
    starts = word_offsets[:-1]
    lengths = np.diff(word_offsets)
    keys = np.stack(
        [read_uint64_at(padded, starts + shift, lengths - shift) for shift in (0, 8)]
    )
    long_words = np.flatnonzero(lengths >= _KEY_BYTES)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, _extract_word_bytes(data, word_offsets, long_words))
    )
    keys[:, long_words] = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    keys[1] |= np.minimum(lengths, _KEY_BYTES).view(np.uint64) << 56
    return keys


def _extract_word_bytes(
    data: bytes, word_offsets: np.ndarray, positions: np.ndarray
) -> list[bytes]:
    return [
        data[start:end]
        for start, end in zip(
            word_offsets[positions].tolist(), word_offsets[positions + 1].tolist()
        )
    ]


class IndexedTexts(NamedTuple):
    """Texts encoded as word indices. ``new_words`` are previously unseen words, indexed from ``first_new``."""

    offsets: np.ndarray
    numbers: np.ndarray
    first_new: int
    new_words: list[str]


class WordIndexer:
    """Indexes the words delimited by :func:`find_safe_split_offsets`, restarting from 0 if ``capacity`` would be exceeded."""

    def __init__(self, capacity: int = CACHE_CAPACITY):
        self._capacity = capacity
        self._clear(0)

    def _clear(self, capacity: int) -> None:
        self._slots, self._keys = np.full(
            2 << capacity.bit_length(), -1, np.int32
        ), np.empty((2, capacity), np.uint64)
        self._n_words = self._n_bytes = 0

    def number(self, texts: pa.Array) -> IndexedTexts:
        """Map the words of each text to indices. Invalid UTF-8 in new words is replaced with U+FFFD."""
        data, offsets = joined(texts, b"")
        word_offsets = find_safe_split_offsets(data, offsets)
        if (
            max(self._n_words, self._n_bytes // _KEY_BYTES) + len(word_offsets)
            > self._keys.shape[1]
        ):
            self._clear(max(self._capacity, len(word_offsets)))
        first_new = self._n_words
        word_indices, new_positions = self._find_or_add(_keys(data, word_offsets))
        self._n_bytes += int(
            (word_offsets[new_positions + 1] - word_offsets[new_positions]).sum()
        )
        new_words = [
            word.decode(errors="replace")
            for word in _extract_word_bytes(data, word_offsets, new_positions)
        ]
        return IndexedTexts(
            np.searchsorted(word_offsets, offsets), word_indices, first_new, new_words
        )

    def _find_or_add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up or insert keys by vectorised linear probing. Return their indices and the positions of inserted keys."""
        word_indices = np.empty(keys.shape[1], np.int32)
        pending = np.arange(keys.shape[1])
        added = [np.empty(0, np.int64)]
        slots = mix64(mix64(keys[0]) + keys[1]).view(np.int64)
        while len(pending):
            slots &= len(self._slots) - 1
            vacant = np.flatnonzero(self._slots.take(slots) < 0)
            to_insert = vacant[np.unique(slots[vacant], return_index=True)[1]]
            new_indices = self._n_words + np.arange(len(to_insert))
            self._slots[slots[to_insert]], self._keys[:, new_indices] = (
                new_indices,
                keys[:, to_insert],
            )
            self._n_words += len(to_insert)
            added.append(pending[to_insert])

            word_indices[pending] = stored_indices = self._slots.take(slots)
            collisions = np.flatnonzero(
                (self._keys.take(stored_indices, axis=1) != keys).any(axis=0)
            )
            pending = pending[collisions]
            keys = keys[:, collisions]
            slots = slots[collisions] + 1
        return word_indices, np.concatenate(added)


class WordTokenCache:
    """Caches token ids by word index."""

    def __init__(self):
        self._ids = array("i")
        self._offsets = array("q", [0])

    def store(self, first_index: int, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Store the token ids of consecutive words starting at ``first_index``, evicting any later entries."""
        start = self._offsets[first_index]
        del self._ids[start:], self._offsets[first_index + 1 :]
        self._ids.frombytes(ids.astype(np.int32).tobytes())
        self._offsets.frombytes((start + lengths_to_offsets(lengths)[1:]).tobytes())

    def gather(
        self, offsets: np.ndarray, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert texts from word indices to token ids. Both input and output are offsets and values."""
        word_offsets = np.frombuffer(self._offsets, np.int64)
        word_indices = word_indices.astype(np.int64)
        starts = word_offsets.take(word_indices)
        lengths = word_offsets[1:].take(word_indices) - starts
        return lengths_to_offsets(lengths)[offsets], np.frombuffer(
            self._ids, np.int32
        ).take(concat_ranges(starts, lengths))
