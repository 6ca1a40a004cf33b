"""Suffix sorting for a single text shard, using prefix doubling and, for repetitive text, prefix-free parsing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from pixloom.llm.arrays import (
    TextBuffer,
    bit_length,
    expand_ranges,
    run_start_mask,
    stable_argsort,
)

_BASE = 0x9E3779B97F4A7C15
_SMALL_GROUP_SIZE = 16


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``width`` symbols. The high bits are the best mixed.

    When the window is wide enough, each term packs a full machine word of symbols, avoiding most multiplications.
    """
    per_term = 8 // symbols.itemsize
    if per_term > min(width, len(symbols)):
        hashes, per_term = symbols + np.uint64(1), 1
    else:
        hashes = np.ndarray(
            len(symbols) - per_term + 1, "<u8", symbols, strides=symbols.itemsize
        ) + np.uint64(1)
        hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(_BASE)
    for step in _doubling_steps(width, per_term):
        hashes = hashes[:-step] * np.uint64(pow(_BASE, step, 1 << 64)) + hashes[step:]
    return hashes


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Rank each suffix by the number of smaller suffixes, using prefix doubling (Larsson and Sadakane, 2007).

    ``offsets`` splits the input into sequences. Suffixes end at their sequence boundary, and ties share a rank.
    """
    n = len(symbols)
    tied = positions = np.arange(n)
    remaining = (
        n if offsets is None else np.repeat(offsets[1:], np.diff(offsets))
    ) - tied
    symbols = symbols.astype(np.int64) + 1
    bits = max(bit_length(symbols), 1)
    depth = max((63 - n.bit_length()) // bits, 1)
    keys = symbols.copy()
    for shift in range(1, depth):
        keys <<= bits
        keys[:-shift] |= symbols[shift:] * (remaining[:-shift] > shift)

    ranks, n_groups = np.zeros(n, np.int64), 1
    while len(tied):
        # Keys are only unsorted within each group of ties, so merge sort is cheap when the groups are small.
        order = (
            np.argsort(keys, kind="stable")
            if len(tied) < _SMALL_GROUP_SIZE * n_groups
            else stable_argsort(keys)
        )
        tied = tied[order]
        is_start = run_start_mask(keys[order])
        new_ranks = np.maximum.accumulate(positions * is_start)
        ranks[tied] = new_ranks
        pending = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        pending = pending.compress(remaining[tied[pending]] >= depth)
        tied = tied[pending]
        positions = positions[pending]
        n_groups = np.count_nonzero(is_start[pending])
        keys = new_ranks[pending] * (n + 1) + (
            ranks.take(tied + depth, mode="clip") + 1
        ) * (remaining[tied] > depth)
        depth *= 2
    return ranks


def build_suffix_array(
    data: np.ndarray, window: int = 8, period: int = 48
) -> np.ndarray:
    """Build the suffix array of a byte array using prefix-free parsing (Boucher et al., 2019).

    A rolling hash selects about one in ``period`` windows as triggers. Each phrase spans one trigger through the
    next. No phrase suffix longer than a window is a prefix of another, so text suffixes are ordered by their
    phrase suffixes, with ties broken by the following phrases. Only the dictionary of distinct phrases and the
    parse are suffix-sorted, and both are small for repetitive text.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    # Add 1 to each byte so that an all-zero sentinel window can serve as the final trigger.
    text = np.append(data + np.uint16(1), np.zeros(window, np.uint16))
    is_trigger = rolling_hashes(text, window) < np.uint64(((1 << 64) - 1) // period)
    is_trigger[[0, -1]] = True
    triggers = np.flatnonzero(is_trigger)
    strides = np.diff(triggers)

    buffer = text[expand_ranges(triggers[:-1], strides + window)].view(np.uint8)
    phrases = pc.dictionary_encode(
        TextBuffer(
            buffer, 2 * (triggers + window * np.arange(len(triggers)))
        ).to_arrow()
    )
    dictionary = TextBuffer.of(phrases.dictionary)
    dictionary_ranks = suffix_ranks(
        dictionary.data.view(np.uint16), dictionary.offsets // 2
    )
    phrase_starts = dictionary.offsets[phrases.indices.to_numpy()] // 2
    parse_ranks = suffix_ranks(dictionary_ranks[phrase_starts])

    next_ranks = np.repeat(np.append(parse_ranks[1:], 0), strides)
    return stable_argsort(
        dictionary_ranks[expand_ranges(phrase_starts, strides)] * len(phrase_starts)
        + next_ranks
    )


def _doubling_steps(width: int, span: int = 1) -> Iterator[int]:
    """Yield the shifts that grow a window from ``span`` to ``width`` elements, at most doubling it each step."""
    while span < width:
        yield min(span, width - span)
        span *= 2
