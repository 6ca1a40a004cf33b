"""An FM-index (Ferragina and Manzini) for batched phrase search over one shard of integer symbols."""

from __future__ import annotations

import numpy as np

from pixloom.llm.arrays import bit_length, lengths_to_offsets
from pixloom.llm.suffixes import suffix_ranks


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._before[-1])

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_indices = positions >> 6
        shifted = self._words[word_indices] >> (positions & 63).astype(np.uint64)
        return (shifted & np.uint64(1)).astype(bool), self._before[
            word_indices + 1
        ] - np.bitwise_count(shifted)


class WaveletTree:
    """A wavelet tree with one bit vector for all nodes of a level.

    It branches on the least significant bit first and stores each level's left children before its right
    children, so the leaves end up in symbol order.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(bit_length(symbols)):
            right_mask = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(right_mask))
            symbols = np.concatenate(
                [symbols.compress(~right_mask), symbols.compress(right_mask)]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each position and symbol, count all smaller symbols plus the equal symbols before that position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bit_vector in enumerate(self._levels):
            bits, ones_before = bit_vector.read(positions)
            positions = np.where(
                bits if symbols is None else symbols & (1 << level),
                bit_vector.n_zeros + ones_before,
                positions - ones_before,
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of non-negative symbols, with the position of every ``sample_step``-th suffix."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        text = np.append(symbols + 1, 0).astype(np.int32)
        rows = suffix_ranks(text)
        bwt = np.empty_like(text)
        bwt[rows] = np.roll(text, 1)
        is_sampled = np.zeros(len(text), bool)
        is_sampled[rows[::sample_step]] = True
        self._size = len(text)
        self._largest = int(text.max())
        self._tree = WaveletTree(bwt)
        self._sampled = RankBitVector(is_sampled)
        self._samples = np.argsort(rows[::sample_step]) * sample_step

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and the number of rows whose suffixes start with each phrase, using backward search.

        Phrases are slices of ``symbols``. A phrase with a symbol missing from the text, such as -1, matches no rows.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        for suffix_length in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((lengths >= suffix_length) & (low < high))
            query_symbols = (
                symbols[starts[active] + lengths[active] - suffix_length] + 1
            )
            low[active] = self._tree.rank(low[active], query_symbols)
            in_alphabet = (query_symbols > 0) & (query_symbols <= self._largest)
            high[active] = np.where(
                in_alphabet, self._tree.rank(high[active], query_symbols), low[active]
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_indices = self._sampled.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._tree.rank(rows[~is_sampled])
            steps = steps + 1
        return positions
