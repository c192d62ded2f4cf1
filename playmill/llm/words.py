"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from playmill.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64

WORD_CHAR_PATTERN = r"[A-Za-z0-9]|[^\x00-\x7F]"

# Lowercases word bytes and maps all other bytes to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text; null is treated as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def joined(texts: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the buffer and their offsets in it."""
    encoded_texts = to_utf8_bytes(texts)
    return terminator.join([*encoded_texts, b""]), lengths_to_offsets(
        np.fromiter(map(len, encoded_texts), np.int64) + len(terminator)
    )


def read_uint64_at(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start as a uint64. ``data`` must extend eight bytes past the last start."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        starts
    ] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def word_set(text: bytes) -> set[bytes]:
    """Return the distinct words in a text."""
    return set(text.translate(_NORMALIZATION_TABLE).split())


class TokenizedTexts:
    """Texts split into words. Text ``i`` has words ``offsets[i]:offsets[i + 1]``; ``starts`` are byte offsets in ``data``."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_starts = joined(texts, b"\n")
        self._folded = np.frombuffer(
            self.data.translate(_NORMALIZATION_TABLE) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._folded != 0x20, prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all its bytes, in eight-byte chunks."""
        hashes = mix64(read_uint64_at(self._folded, self.starts, self.lengths))

        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
        chunks = read_uint64_at(
            self._folded,
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the normalised bytes of each word, for exact comparison."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(self._folded[self._folded != 0x20]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words, indexed by its first word. N-grams may cross text boundaries."""
    count = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, length):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return hashes
