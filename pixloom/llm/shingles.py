"""Word shingle sets for a batch of texts, with MinHash signatures and exact intersection sizes."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash

from pixloom.llm.arrays import (
    Grouping,
    TextBuffer,
    TokenizedTexts,
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
    stable_argsort,
)

_WHITE_SPACE = b" \t\n\v\f\r"
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# Sized so that a chunk of hashes stays in the CPU cache while all permutations are applied.
_HASHES_PER_STEP = 1 << 16
# Shingles that occur in more sets than this are cheaper to count by matrix multiplication than pairwise.
_SMALL_SET_COUNT = 12
_COLUMNS_PER_STEP = 2048


class ShingleSets:
    """The distinct ``size``-word shingles of each text. A shorter text has one shingle, or none if it has no words.

    Text is split on ASCII whitespace, and only A-Z are lowercased. ``shingles`` holds the concatenated sets of
    shingle ids, each sorted ascending. Within a batch, two ids are equal if and only if their words are equal.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = TokenizedTexts.of(TextBuffer.of(texts), _WHITE_SPACE)
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - size + 1, n_words > 0)
        text_ids = parent_indices(lengths_to_offsets(n_shingles))
        starts = expand_ranges(words.offsets[:-1], n_shingles)
        word_ids = np.append(words.ids + 1, np.zeros(size, np.int32))
        n_remaining = words.offsets[text_ids + 1] - starts
        shingle_groups = Grouping(
            [
                word_ids[starts + position] * (position < n_remaining)
                for position in range(size)
            ]
        )
        self._vocabulary = words.vocabulary
        self._words = shingle_groups.keys
        self._texts, self.shingles = Grouping([text_ids, shingle_groups.numbers()]).keys
        self.sizes = np.bincount(self._texts, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.sizes)

    def digests(self) -> list[np.ndarray]:
        """Return two 64-bit hash sums for each set. They are stable across batches."""
        prefix_sums = (
            lengths_to_offsets(hashes.view(np.int64)) for hashes in self.hashes
        )
        return [np.diff(prefix_sum[self.offsets]) for prefix_sum in prefix_sums]

    def signatures(self, n_permutations: int, seed: int) -> np.ndarray:
        """Return each set's MinHash signature: its minimum hash under each permutation of the 32-bit integers."""
        hashes = (self.hashes[0] >> np.uint64(32)).astype(np.uint32)
        multipliers = np.random.default_rng(seed).integers(
            1 << 32, size=n_permutations, dtype=np.uint32
        ) | np.uint32(1)
        min_hashes = np.full(
            (len(self.sizes), n_permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(hashes), _HASHES_PER_STEP):
            chunk = hashes[start : start + _HASHES_PER_STEP]
            text_ids, text_starts = np.unique(
                self._texts[start : start + len(chunk)], return_index=True
            )
            permuted = np.empty_like(chunk)
            chunk_minima = [
                np.minimum.reduceat(
                    np.multiply(chunk, multiplier, permuted), text_starts
                )
                for multiplier in multipliers
            ]
            min_hashes[text_ids] = np.minimum(
                min_hashes[text_ids], np.transpose(chunk_minima)
            )
        return min_hashes

    def overlap(self, first: int, second: int) -> int:
        """Return the intersection size of two shingle sets."""
        combined = np.concatenate(
            [
                self.shingles[self.offsets[index] : self.offsets[index + 1]]
                for index in (first, second)
            ]
        )
        combined.sort(kind="stable")
        return np.count_nonzero(combined[1:] == combined[:-1])

    def overlaps(self, n_first: int) -> np.ndarray:
        """Return the intersection sizes of the first ``n_first`` sets with every later set. Other entries are 0."""
        order = stable_argsort(self.shingles)
        shingles = self.shingles[order]
        text_ids = self._texts[order]
        n_sets = len(self.sizes)
        doc_frequency = np.bincount(shingles)[shingles]
        intersection_sizes = np.zeros((n_first, n_sets), np.int64)

        is_rare = (doc_frequency > 1) & (doc_frequency <= _SMALL_SET_COUNT)
        rare_shingles = shingles[is_rare]
        set_ids = text_ids[is_rare]
        for lag in range(1, _SMALL_SET_COUNT):
            is_match = (rare_shingles[lag:] == rare_shingles[:-lag]) & (
                set_ids[:-lag] < n_first
            )
            np.add.at(
                intersection_sizes,
                (set_ids[:-lag][is_match], set_ids[lag:][is_match]),
                1,
            )

        is_common = doc_frequency > _SMALL_SET_COUNT
        columns = np.unique(shingles[is_common], return_inverse=True)[1]
        set_ids = text_ids[is_common]
        for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_STEP):
            low, high = np.searchsorted(columns, [start, start + _COLUMNS_PER_STEP])
            incidence = np.zeros((n_sets, columns[high - 1] - start + 1), np.float32)
            incidence[set_ids[low:high], columns[low:high] - start] = 1
            intersection_sizes += (incidence[:n_first] @ incidence.T).astype(np.int64)
        return np.triu(intersection_sizes, 1)

    @functools.cached_property
    def hashes(self) -> list[np.ndarray]:
        """Two 64-bit hashes for each shingle in each set."""
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [b"", *self._vocabulary.to_pylist()]),
            np.uint64,
        )
        hashes_by_position = [vocab_hashes[word_ids] for word_ids in self._words]
        shingle_hashes = []
        for multiplier in _HASH_MULTIPLIERS:
            hashes = np.zeros(len(hashes_by_position[0]), np.uint64)
            for word_hashes in hashes_by_position:
                hashes += word_hashes
                hashes *= multiplier
                hashes ^= hashes >> np.uint64(29)
            shingle_hashes.append(hashes[self.shingles])
        return shingle_hashes
