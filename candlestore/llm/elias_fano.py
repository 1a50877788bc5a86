"""Elias-Fano encoding of a non-decreasing sequence, with sampled select for random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from candlestore.llm.arrays import lengths_to_offsets

# Header fields: value count, low bits per value and number of high words.
_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SAMPLE_EVERY = 256


@dataclass(frozen=True)
class EliasFano:
    """A compressed sequence of n values bounded by u, using about 2 + log2(u / n) bits per value.

    The low bits are packed contiguously. The value at index i sets bit `(value >> low_width) + i` of the high words,
    so its high part is the position of the i-th set bit minus i. For every 256th set bit, `samples` stores its word
    index and the number of set bits before that word.
    """

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values) -> EliasFano:
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        high = np.zeros(((max_value >> low_width) + count) // 64 * 64 + 64, dtype=bool)
        high[(values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)] = (
            True
        )
        words = np.packbits(high, bitorder="little").view("<u8")
        word_ranks = lengths_to_offsets(np.bitwise_count(words))
        sampled_words = (
            np.searchsorted(
                word_ranks, np.arange(0, count, _SAMPLE_EVERY), side="right"
            )
            - 1
        )
        samples = np.column_stack([sampled_words, word_ranks[sampled_words]]).astype(
            "<u4"
        )
        return cls(
            count,
            low_width,
            np.packbits(_unpack_bits(values)[:, :low_width], bitorder="little"),
            words,
            samples,
        )

    def select(self, indexes) -> np.ndarray:
        """Return the values at the given indexes without decoding the rest of the sequence."""
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self.count)):
            raise IndexError(f"an index is outside the {self.count} values")
        values = (self._position_of_one(indexes) - indexes).astype(
            np.uint64
        ) << np.uint64(self.low_width)
        for bit in range(self.low_width):
            bit_offsets = indexes * self.low_width + bit
            values |= ((self.low[bit_offsets >> 3] >> (bit_offsets & 7)) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def _position_of_one(self, ranks: np.ndarray) -> np.ndarray:
        word_indexes, word_ranks = (
            self.samples[ranks // _SAMPLE_EVERY].astype(np.int64).T
        )
        remaining = ranks - word_ranks
        active = np.arange(len(ranks))
        while len(active):
            popcounts = np.bitwise_count(self.high[word_indexes[active]])
            should_advance = remaining[active] >= popcounts
            active = active[should_advance]
            remaining[active] -= popcounts[should_advance]
            word_indexes[active] += 1
        prefix_popcounts = _unpack_bits(self.high[word_indexes]).cumsum(
            axis=1, dtype=np.uint8
        )
        return 64 * word_indexes + (prefix_popcounts <= remaining[:, None]).sum(axis=1)

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_width, len(self.high))
        return (
            header + self.high.tobytes() + self.samples.tobytes() + self.low.tobytes()
        )

    @classmethod
    def from_bytes(cls, buffer) -> EliasFano:
        """Return a zero-copy view of a buffer produced by `to_bytes`, without decoding any values."""
        count, low_width, n_words = struct.unpack_from(_HEADER_FORMAT, buffer)
        high = np.frombuffer(buffer, "<u8", n_words, _HEADER_BYTES)
        samples = np.frombuffer(
            buffer, "<u4", 2 * -(-count // _SAMPLE_EVERY), _HEADER_BYTES + high.nbytes
        )
        low = np.frombuffer(
            buffer, np.uint8, offset=_HEADER_BYTES + high.nbytes + samples.nbytes
        )
        return cls(count, low_width, low, high, samples.reshape(-1, 2))


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
