"""A wavelet matrix for counting a symbol's occurrences in any range of a sequence.

Each level stores one bit of every symbol and stably partitions the symbols by that bit, zeros
first, for the next level. Rank queries map a range down the levels along one symbol's bits, and its
final width is that symbol's count (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015). All
queries are vectorized over arrays of ranges.
"""

from collections.abc import Sequence

import numpy as np


class WaveletMatrix:
    """A sequence of symbols below `2 ** n_bits`, using about two bits of memory per input bit."""

    def __init__(self, symbols: np.ndarray, n_bits: int) -> None:
        self._levels: dict[int, _RankBitVector] = {}
        for bit in reversed(range(n_bits)):
            is_set = symbols & (1 << bit) != 0
            self._levels[bit] = _RankBitVector(is_set)
            if bit:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def count(
        self, symbols: Sequence[int], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of `symbols` in each range; `ends` are exclusive."""
        return sum(self._descend(s, ends) - self._descend(s, starts) for s in symbols)

    def select(
        self,
        symbols: Sequence[int],
        starts: np.ndarray,
        ends: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the smallest exclusive end that gives each range `counts` matches of `symbols`.

        A range with too few matches returns its own end. Uses binary search on the counts, since
        only counts are additive across multiple symbols.
        """
        low, high = starts, ends
        while (is_active := low < high).any():
            middle = (low + high) // 2
            too_few = is_active & (self.count(symbols, starts, middle) < counts)
            low = np.where(too_few, middle + 1, low)
            high = np.where(too_few, high, middle)
        return low

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels.items():
            ones = level.rank(positions)
            positions = level.zeros + ones if symbol >> bit & 1 else positions - ones
        return positions


class _RankBitVector:
    """A bit vector packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = np.r_[
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        ]
        self.zeros = len(bits) - self._ones_before[-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )
