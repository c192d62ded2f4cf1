"""Elias-Fano encoding: ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each, with random access.

The low bits of the values are bit-packed. The high bits are unary-encoded: value ``i`` sets bit
``high + i``, so it is decoded by selecting the ``i``-th set bit.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from playmill.llm.arrays import lengths_to_offsets

# Header fields: value count, low bits per value, and number of high-bit blocks.
_HEADER_FORMAT = "<IBI"
_BLOCK_BYTES = 64

# Lookup table: entry [byte, k] is the position of the k-th set bit in that byte.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. ``ones_before`` holds the number of set bits before each block of ``high``, as uint32."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)

        value_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        unary = np.zeros(
            (
                ((max_value >> low_bits) + count) // (8 * _BLOCK_BYTES) + 1,
                8 * _BLOCK_BYTES,
            ),
            bool,
        )
        unary.flat[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        return cls(
            count,
            low_bits,
            np.packbits(value_bits[:, :low_bits], bitorder="little"),
            np.packbits(unary, axis=1, bitorder="little"),
            lengths_to_offsets(unary.sum(axis=1))[:-1].astype("<u4"),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices. Each lookup costs a binary search and a scan of one block."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        block = np.searchsorted(self.ones_before, indices, "right") - 1
        rank = indices - self.ones_before[block]
        popcounts = np.bitwise_count(self.high[block])
        is_before_target = popcounts.cumsum(axis=1, dtype=np.int16) <= rank[:, None]
        byte = is_before_target.sum(axis=1)
        bit = _SELECT_IN_BYTE[
            self.high[block, byte],
            rank - popcounts.sum(axis=1, where=is_before_target, dtype=np.int64),
        ]

        values = ((block * _BLOCK_BYTES + byte) * 8 + bit - indices).astype(
            np.uint64
        ) << self.low_bits
        for bit_index in range(self.low_bits):
            bit_offsets = indices * self.low_bits + bit_index
            values |= (self.low[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
                np.uint64
            ) << bit_index
        return values

    def to_bytes(self) -> bytes:
        """Serialize the header, block counts, high bits and low bits, in that order."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.high))
        return (
            header
            + self.ones_before.tobytes()
            + self.high.tobytes()
            + self.low.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialize the output of :meth:`to_bytes` without decoding the values."""
        count, low_bits, n_blocks = struct.unpack_from(_HEADER_FORMAT, data)
        payload = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        ones_before, high, low = np.split(
            payload, [4 * n_blocks, (4 + _BLOCK_BYTES) * n_blocks]
        )
        return cls(
            count,
            low_bits,
            low,
            high.reshape(n_blocks, _BLOCK_BYTES),
            ones_before.view("<u4"),
        )
