"""Compressed integer sequences that support vectorized queries without decompression.

Both classes store their data in plain arrays of 64-bit words, which may be memory-mapped.
"""

import numpy as np

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


class PackedInts:
    """Bit-packed non-negative integers of a fixed width, which is stored in `words[0]`."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.width = int(words[0])

    @staticmethod
    def pack(values: np.ndarray, width: int | None = None) -> "PackedInts":
        if width is None:
            width = int(values.max(initial=0)).bit_length()
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        words[0] = width
        packed = PackedInts(words)
        values = values.astype(np.uint64)
        word_indices, shifts = packed._locate(np.arange(len(values)))
        np.add.at(words, word_indices, values << shifts)
        np.add.at(words, word_indices + 1, values >> 1 >> (63 - shifts))
        return packed

    def _locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_offsets = indices * self.width
        return (bit_offsets >> 6) + 1, (bit_offsets & 63).view(np.uint64)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word_indices, shifts = self._locate(indices)
        bits = (self.words[word_indices] >> shifts) | (
            self.words[word_indices + 1] << 1 << (63 - shifts)
        )
        return bits.view(np.int64) & (2**self.width - 1)


class EliasFano:
    """A non-decreasing sequence encoded in about 2 + log2(mean gap) bits per value.

    `low` holds the bit-packed low bits. The remaining bits identify a bucket, and `high` encodes
    the buckets in unary: a one for each value and a zero at the end of each bucket.
    """

    def __init__(self, low: PackedInts, high: np.ndarray):
        self.low, self.high = low, high
        self._ones_before = np.append(
            0, np.cumsum(np.bitwise_count(high), dtype=np.int64)
        )
        self._zeros_before = 64 * np.arange(len(high) + 1) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> "EliasFano":
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        unary = np.zeros(64 * (((max_value >> width) + len(values)) // 64 + 2), bool)
        unary[(values >> width) + np.arange(len(values))] = True
        high = np.packbits(unary, bitorder="little").view(np.uint64)
        return EliasFano(PackedInts.pack(values & (2**width - 1), width), high)

    def __len__(self) -> int:
        return int(self._ones_before[-1])

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position in `high` of the k-th occurrence of `bit` for each zero-based rank k."""
        prefix_counts = self._ones_before if bit else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self.high[word_indices] if bit else ~self.high[word_indices]
        ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        shifts = np.zeros(len(word_indices), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count((words >> shifts) & (2**half_width - 1))
            in_upper_half = ranks >= lower_popcount
            ranks -= lower_popcount * in_upper_half
            shifts += np.uint8(half_width) * in_upper_half
        return (
            64 * word_indices
            + shifts
            + _SET_BIT_POSITIONS[(words >> shifts).astype(np.uint8), ranks]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, 1) - indices) << self.low.width | self.low[
            indices
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self.low.width, self._zeros_before[-1] - 1)
        target_low = targets & (2**self.low.width - 1)
        bucket_ends = self._select(buckets, 0) - buckets
        left = (self._select(np.maximum(buckets - 1, 0), 0) - buckets + 1) * (
            buckets > 0
        )
        right = bucket_ends.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            mid = (left[active] + right[active]) // 2
            is_below = self.low[mid] < target_low[active]
            left[active[is_below]] = mid[is_below] + 1
            right[active[~is_below]] = mid[~is_below]
            active = active[left[active] < right[active]]
        return left, (left < bucket_ends) & (self.low[left] == target_low)
