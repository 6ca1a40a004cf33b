"""Word and character n-gram extraction, and per-language scoring with an in-memory model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixloom.llm.arrays import (
    TextBuffer,
    TokenizedTexts,
    to_struct_array,
    parent_indices,
    expand_ranges,
)

UNDETERMINED = "und"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())


class CostTables:
    """In-memory lookup tables built from a table of ``lang``, ``size``, ``feature`` and ``cost``.

    ``features`` holds the features of all languages, by size. A feature missing from a language costs ``penalty``.
    """

    def __init__(self, costs: pa.Table, max_characters: int, penalty: float):
        self.languages = sorted(costs["lang"].unique().to_pylist())
        self.features = []
        self._costs, self._penalty = [], penalty
        for size in range(max_characters + 1):
            entries = costs.filter(pc.field("size") == size)
            encoded = pc.dictionary_encode(
                entries["feature"].combine_chunks().cast(pa.large_binary())
            )
            feature_ids, entry_costs = (
                encoded.indices.to_numpy(),
                entries["cost"].to_numpy(),
            )
            language_ids = pc.index_in(
                entries["lang"], pa.array(self.languages, pa.string())
            ).to_numpy()
            ends = np.bincount(language_ids, minlength=len(self.languages)).cumsum()
            by_language = np.split(np.argsort(language_ids, kind="stable"), ends)[:-1]
            self.features.append(encoded.dictionary)
            self._costs.append(
                [
                    (feature_ids[indices], entry_costs[indices])
                    for indices in by_language
                ]
            )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted ``lang`` and its ``score`` for each text. Texts must be valid UTF-8."""
        if not self.languages:
            return to_struct_array(
                lang=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        words = tokenize_words(texts)
        text_indices = parent_indices(words.offsets)
        matches = self._matches(words.vocabulary)
        costs = np.empty((len(self.languages), len(texts)))
        for language_id, text_costs in enumerate(costs):
            word_costs = self._word_costs(language_id, matches, len(words.vocabulary))
            text_costs[:] = np.bincount(text_indices, word_costs[words.ids], len(texts))
        # Words are far from independent, so divide the cost differences by the square root of the word count.
        margins = (costs.min(axis=0) - costs) / np.sqrt(
            np.maximum(np.diff(words.offsets), 1)
        )
        letter_mask = has_letters(texts)
        best = np.where(letter_mask, costs.argmin(axis=0), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang=labels.take(best), score=letter_mask / (10**margins).sum(axis=0)
        )

    def _matches(
        self, words: pa.Array
    ) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Map each size to (word indices, feature ids, weights) for the known features of words that back off to it."""
        matches, unmatched = {}, np.arange(len(words))
        for size in (0, *range(len(self.features) - 1, 0, -1)):
            if not len(unmatched):
                break
            features, word_indices = extract_features(words.take(unmatched), size)
            feature_ids = (
                pc.index_in(features, self.features[size]).fill_null(-1).to_numpy()
            )
            word_indices = word_indices[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            n_matches = np.bincount(word_indices, minlength=len(unmatched))
            matches[size], unmatched = (
                unmatched[word_indices],
                feature_ids,
                1 / n_matches[word_indices],
            ), unmatched[n_matches == 0]
        return matches

    def _word_costs(self, language_id: int, matches: dict, n_words: int) -> np.ndarray:
        """Compute the cost of each word in one language. Words with only unknown characters cost 0."""
        costs = np.zeros(n_words)
        for size, (word_indices, feature_ids, weights) in matches.items():
            known_ids, known_costs = self._costs[size][language_id]
            feature_costs = np.full(len(self.features[size]), self._penalty, np.float32)
            feature_costs[known_ids] = known_costs
            costs += np.bincount(
                word_indices, feature_costs[feature_ids] * weights, n_words
            )
        return costs


def has_letters(texts: pa.Array) -> np.ndarray:
    """Return whether each text contains a letter in any script."""
    return (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of letters and combining marks."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}]", " "
    )
    return TokenizedTexts.of(TextBuffer.of(normalized), _SEPARATORS)


def extract_features(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of length ``size`` (whole words if 0) and the source word index of each.

    For sizes of two or more, words are padded with a space on both sides.
    """
    if size == 0:
        return words, np.arange(len(words))
    padding = pa.scalar(b" " * (size > 1), words.type)
    separator = pa.scalar(b"", words.type)
    padded = TextBuffer.of(
        pc.binary_join_element_wise(padding, words, padding, separator)
    )
    char_offsets = np.append(
        np.flatnonzero(padded.data & 0xC0 != 0x80), len(padded.data)
    )
    word_offsets = np.searchsorted(char_offsets, padded.offsets)
    counts = np.maximum(np.diff(word_offsets) - size + 1, 0)
    starts = expand_ranges(word_offsets[:-1], counts)
    return padded.slices(
        char_offsets[starts], char_offsets[starts + size]
    ).to_arrow(), np.repeat(np.arange(len(words)), counts)
