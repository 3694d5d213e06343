"""Compressed integer sequences with vectorised lookups, backed by in-memory or memory-mapped arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ONE = np.uint64(1)
_PACK_BATCH_SIZE = 1 << 15

# Lookup table of the position of the n-th set bit in each byte value.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()


@dataclass(frozen=True)
class PackedIntegers:
    """Bit-packed integers, stored as `width`-bit offsets from `floor`."""

    words: np.ndarray
    width: int
    floor: int = 0

    @classmethod
    def of(cls, values: np.ndarray) -> PackedIntegers:
        floor = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - floor).bit_length()
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        for start in range(0, len(values), _PACK_BATCH_SIZE):
            offsets = (values[start : start + _PACK_BATCH_SIZE] - floor).astype(
                np.uint64
            )
            word_idx, shift = cls._locate(start + np.arange(len(offsets)), width)
            np.add.at(words, word_idx, offsets << shift)
            np.add.at(words, word_idx + 1, offsets >> _ONE >> (63 - shift))
        return cls(words, width, floor)

    @staticmethod
    def _locate(indices: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        bit_positions = indices.astype(np.int64) * width
        return bit_positions >> 6, (bit_positions & 63).view(np.uint64)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = self._locate(indices, self.width)
        aligned_bits = self.words[word_idx] >> shift | self.words[
            word_idx + 1
        ] << _ONE << (63 - shift)
        return (aligned_bits & np.uint64((1 << self.width) - 1)).view(
            np.int64
        ) + self.floor

    def to_arrays(self) -> list[np.ndarray]:
        return [self.words, np.array([self.width, self.floor]).view(np.uint64)]

    @classmethod
    def from_arrays(cls, arrays: Iterator[np.ndarray]) -> PackedIntegers:
        return cls(next(arrays), *next(arrays).view(np.int64).tolist())


@dataclass(frozen=True)
class EliasFano:
    """Elias-Fano encoding of n sorted integers below u, using about 3 + log2(u / n) bits per element.

    The lowest `low_bits` bits of each element are packed in `low`. The remaining bits are its bucket, unary-coded:
    element i sets bit `bucket + i` of `high`. `ones` holds the cumulative popcount before each word of `high`.
    """

    low: PackedIntegers
    high: np.ndarray
    ones: np.ndarray
    low_bits: int
    buckets: int

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        num_buckets = (max_value >> low_bits) + 1
        bit_positions = (values >> low_bits) + np.arange(len(values))
        # Use an odd number of words so that `ones` also fills a whole number of 64-bit words.
        high = np.zeros((num_buckets + len(values)) // 64 + 1 | 1, np.uint64)
        np.add.at(
            high, bit_positions >> 6, _ONE << (bit_positions & 63).view(np.uint64)
        )
        ones = np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64)).astype(
            np.uint32
        )
        return cls(
            PackedIntegers.of(values & (1 << low_bits) - 1),
            high,
            ones,
            low_bits,
            num_buckets,
        )

    def __len__(self) -> int:
        return int(self.ones[-1])

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position in `high` of the n-th occurrence of `bit`, for each zero-based n in `ranks`."""
        counts = (
            self.ones
            if bit
            else 64 * np.arange(len(self.ones), dtype=np.uint32) - self.ones
        )
        word_idx = np.searchsorted(counts, ranks.astype(np.uint32), "right") - 1
        word = self.high[word_idx] if bit else ~self.high[word_idx]
        rank = (ranks - counts[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(word_idx), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(word.astype(half_dtype))
            in_upper_half = rank >= lower_popcount
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            word = (word >> shift).astype(half_dtype)
            rank -= lower_popcount * in_upper_half
            bit_offset += shift
        return (
            64 * word_idx
            + bit_offset
            + _SELECT_IN_BYTE[word.astype(np.intp) << 3 | rank]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select(indices, 1) - indices << self.low_bits | self.low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each target, and whether that element is an exact match."""
        bucket = np.minimum(targets >> self.low_bits, self.buckets)
        target_low = targets & (1 << self.low_bits) - 1
        end = self._select(bucket, 0) - bucket
        start = np.where(
            bucket > 0, self._select(np.maximum(bucket - 1, 0), 0) + 1 - bucket, 0
        )
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            middle = start[active] + end[active] >> 1
            diff = self.low[middle] - target_low[active]
            is_equal[active[diff == 0]] = True
            start[active] = lower = np.where(diff < 0, middle + 1, start[active])
            end[active] = upper = np.where(diff < 0, end[active], middle)
            active = active[lower < upper]
        return start, is_equal

    def to_arrays(self) -> list[np.ndarray]:
        metadata = np.array([self.low_bits, self.buckets], np.uint64)
        return [*self.low.to_arrays(), self.high, self.ones.view(np.uint64), metadata]

    @classmethod
    def from_arrays(cls, arrays: Iterator[np.ndarray]) -> EliasFano:
        low = PackedIntegers.from_arrays(arrays)
        return cls(
            low, next(arrays), next(arrays).view(np.uint32), *next(arrays).tolist()
        )
