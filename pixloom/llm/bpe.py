"""Byte-level byte-pair encoding (BPE) and decoding, using batched merge rounds.

The distinct words in a batch are stored in one flat array of symbols. Each round looks up the ranks of adjacent pairs
by binary search over the sorted pair keys, then merges the lowest-ranked pairs of all words at once.
"""

from __future__ import annotations

import functools
import json
import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from pixloom.llm.arrays import (
    TextBuffer,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
    run_start_mask,
    stable_argsort,
)
from pixloom.llm.tasks import make_arrow_udf, make_text_udf, unique_column_name
from pixloom.runtime import broadcast_model
from pixloom.storage import read_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Code points with the Unicode White_Space property, and the contraction suffixes that are split off at an apostrophe.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_ENCODING_BYTES = 1 << 21


class BytePairTokenizer:
    """A byte-level BPE tokenizer built from the vocabulary and merges in a parsed ``tokenizer.json`` file."""

    def __init__(self, description: dict):
        _check_supported(description)
        vocabulary = description["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        self._special = {
            token["content"].encode(): token["id"]
            for token in description["added_tokens"]
        }
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)

        token_bytes = [b""] * (max(*vocabulary.values(), *self._special.values()) + 1)
        byte_decoder = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        for token, token_id in self._special.items():
            token_bytes[token_id] = token
        self._size = len(token_bytes)
        self._longest = max(map(len, token_bytes))
        self._spellings = pa.array([*token_bytes, b""], pa.large_binary())

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in description["model"]["merges"]
        ]
        merges = np.array(
            [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs],
            np.int64,
        )
        left, right, self._merged = merges.reshape(-1, 3).T
        rank_by_token = np.full(self._size, -1)
        rank_by_token[self._merged] = np.arange(len(pairs))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(pairs))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = np.append(left * self._size + right, self._size**2)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        self._no_merge = len(pairs)

    @classmethod
    def load(cls, path: str) -> BytePairTokenizer:
        return cls(json.loads(read_bytes(path)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts into lists of token ids. The texts must be valid UTF-8."""
        buffer = TextBuffer.of(texts)
        boundaries = _find_word_boundaries(buffer, self._special_spans(buffer))
        words = pc.dictionary_encode(TextBuffer(buffer.data, boundaries).to_arrow())
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            tokens.offsets.to_numpy()[np.searchsorted(boundaries, buffer.offsets)],
            tokens.values,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into texts."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = TextBuffer.of(
            self._spellings.take(
                np.where((ids >= 0) & (ids < self._size), ids, self._size)
            )
        )
        offsets = tokens.offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        raw_texts = TextBuffer(tokens.data, offsets).to_arrow().to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _special_spans(self, texts: TextBuffer) -> np.ndarray:
        raw = texts.data.tobytes()
        offsets = texts.offsets.tolist()
        present_tokens = sorted(
            (token for token in self._special if token in raw), key=len, reverse=True
        )
        if not present_tokens:
            return np.zeros((0, 2), np.int64)
        find_matches = re.compile(b"|".join(map(re.escape, present_tokens))).finditer
        spans = [
            match.span()
            for start, end in zip(offsets, offsets[1:])
            for match in find_matches(raw, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        buffer = TextBuffer.of(words)
        word_ids = parent_indices(buffer.offsets)
        symbols = self._byte_ids[buffer.data]
        pos = np.arange(len(symbols))
        section_in_word = (pos - buffer.offsets[word_ids]) // (2 * self._longest)
        sections = np.cumsum(run_start_mask(word_ids, section_in_word)) + word_ids

        special_idx = (
            pc.index_in(words, pa.array(list(self._special), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        starts = buffer.offsets[:-1]
        symbols[starts[special_idx >= 0]] = np.array(
            list(self._special.values()), np.int32
        )[special_idx[special_idx >= 0]]
        pos = pos[(special_idx[word_ids] < 0) | (pos == starts[word_ids])]

        pos = self._merge_all(symbols, pos, word_ids, sections)
        return to_list_array(np.searchsorted(pos, buffer.offsets), symbols[pos])

    def _merge_all(
        self,
        symbols: np.ndarray,
        pos: np.ndarray,
        word_ids: np.ndarray,
        sections: np.ndarray,
    ) -> np.ndarray:
        """Merge the symbols at byte offsets ``pos`` in place, and return the start offsets of the final tokens."""
        finished = [pos[:0]]
        ranks = self._pair_ranks(symbols, word_ids, pos, np.arange(len(pos)))
        while len(pos):
            min_ranks, is_local_min = _min_rank_per_section(ranks, sections[pos])
            merge_idx = np.flatnonzero(
                is_local_min & (ranks == min_ranks) & (ranks < self._no_merge)
            )
            merge_idx = _resolve_overlapping_merges(merge_idx, ranks)
            symbols[pos[merge_idx]] = self._merged[ranks[merge_idx]]

            is_stale = np.zeros(len(pos), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            has_merges = np.zeros(word_ids[-1] + 1, bool)
            active_word_ids = word_ids[pos]
            has_merges[active_word_ids.compress(ranks < self._no_merge)] = True
            active = has_merges[active_word_ids]
            finished.append(pos.compress(~active))
            active[merge_idx + 1] = False
            active = np.flatnonzero(active)
            pos = pos[active]
            ranks = ranks[active]
            stale_idx = np.flatnonzero(is_stale[active])
            ranks[stale_idx] = self._pair_ranks(symbols, word_ids, pos, stale_idx)
        starts = np.concatenate(finished)
        return starts[stable_argsort(starts)]

    def _pair_ranks(
        self,
        symbols: np.ndarray,
        word_ids: np.ndarray,
        pos: np.ndarray,
        pairs: np.ndarray,
    ) -> np.ndarray:
        """Look up the merge rank of each symbol at ``pos[pairs]`` with the next symbol in the same word."""
        left = pos[pairs]
        right = pos.take(pairs + 1, mode="clip")
        keys = pc.dictionary_encode(
            pa.array(symbols[left].astype(np.int64) * self._size + symbols[right])
        )
        unique_keys = keys.dictionary.to_numpy()
        idx = np.searchsorted(self._keys, unique_keys)
        ranks = np.where(
            self._keys[idx] == unique_keys, self._ranks[idx], self._no_merge
        )[keys.indices.to_numpy()]
        return np.where(
            (left < right) & (word_ids[left] == word_ids[right]), ranks, self._no_merge
        )


def encode(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each text, without truncation.

    Null or empty texts produce an empty array, and duplicate rows are each encoded. Special token strings map to
    their token ids. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast = broadcast_model(docs.sparkSession, tokenizer)
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast.value.encode(texts),
        "ARRAY<INT>",
        _ENCODING_BYTES,
    )
    return docs.withColumn(output, encode_udf(make_valid_utf8(text)))


def decode(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    ids: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    Null arrays produce an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast = broadcast_model(df.sparkSession, tokenizer)
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda id_lists: broadcast.value.decode(id_lists), "STRING"
    )
    return df.withColumn(output, decode_udf(ids))


def round_trip(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    text: str = "text",
    ids: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Encode and then decode in a single UDF, which uses one Python worker instead of two."""
    broadcast = broadcast_model(docs.sparkSession, tokenizer)
    temp_col = unique_column_name(docs)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        encoded = broadcast.value.encode(texts)
        return to_struct_array(ids=encoded, text=broadcast.value.decode(encoded))

    round_trip_udf = make_text_udf(
        docs.sparkSession,
        encode_and_decode,
        "STRUCT<ids ARRAY<INT>, text STRING>",
        _ENCODING_BYTES,
    )
    result_df = docs.withColumn(temp_col, round_trip_udf(make_valid_utf8(text)))
    return result_df.withColumns(
        {ids: col(temp_col)["ids"], output: col(temp_col)["text"]}
    ).drop(temp_col)


def _min_rank_per_section(
    ranks: np.ndarray, sections: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair, return its section's minimum rank and a flag that is true if no adjacent section has a lower one.

    A word is a single section unless it is very long. Sections are twice the maximum token length, so a pending
    merge in a non-adjacent section cannot affect the pair, and a long word needs no more rounds than three sections.
    Sections are adjacent if their ids are consecutive.
    """
    starts = np.flatnonzero(run_start_mask(sections))
    min_ranks = np.minimum.reduceat(ranks, starts)
    lengths = np.diff(starts, append=len(ranks))
    has_gap = np.diff(sections[starts]) > 1
    is_local_min = np.ones(len(starts), bool)
    is_local_min[1:] &= has_gap | (min_ranks[1:] <= min_ranks[:-1])
    is_local_min[:-1] &= has_gap | (min_ranks[:-1] <= min_ranks[1:])
    return np.repeat(min_ranks, lengths), np.repeat(is_local_min, lengths)


def _resolve_overlapping_merges(merge_idx: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Select every other pair in each run of identical overlapping pairs, starting from the left.

    A run is deferred if its leftmost pair cannot be merged in this round.
    """
    is_run_start = np.diff(merge_idx, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, merge_idx, 0))
    return merge_idx[
        ((merge_idx - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[run_start])
    ]


def _find_word_boundaries(texts: TextBuffer, special_spans: np.ndarray) -> np.ndarray:
    """Return the start byte offset of each word, followed by the end offset of the last word.

    A word is a contraction suffix, a run of letters, numbers or other symbols with an optional leading space, or a
    run of whitespace. A whitespace run excludes its last character when another word follows it.
    """
    data = np.append(texts.data, np.zeros(3, np.uint8))
    char_classes = _classify_bytes(texts.data)
    is_hard_boundary = np.zeros(len(data), bool)
    is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans.ravel()] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[: len(char_classes)] |= run_start_mask(char_classes)

    is_space = char_classes == _SPACE
    last_space_pos = np.flatnonzero(
        is_space[:-1] > (is_space[1:] | is_hard_boundary[1 : len(char_classes)])
    )
    is_boundary[last_space_pos + 1] = data[last_space_pos] != ord(" ")
    multibyte_pos = last_space_pos[data[last_space_pos] >= 0x80]
    is_boundary[last_space_pos] = True
    is_boundary[multibyte_pos] = False
    is_boundary[multibyte_pos - np.where(data[multibyte_pos - 1] >= 0xC0, 1, 2)] = True

    apostrophe_pos = np.flatnonzero(is_boundary & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        pos = apostrophe_pos
        for offset, byte in enumerate(suffix, 1):
            pos = pos[(data[pos + offset] == byte) & ~is_hard_boundary[pos + offset]]
        is_boundary[pos + 1], is_boundary[pos + 1 + len(suffix)] = False, True

    is_boundary[
        expand_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_boundary)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    table = _build_char_class_table()
    classes = np.frombuffer(bytearray(data).translate(table[:256]), np.uint8)
    multibyte_pos = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[multibyte_pos].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[multibyte_pos] = table[code_points][
        np.cumsum(data[multibyte_pos] >= 0xC0) - 1
    ]
    return classes


@functools.cache
def _build_char_class_table() -> np.ndarray:
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = TextBuffer(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).to_arrow()
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
    ):
        table[
            code_points[
                predicate(characters.cast(pa.large_string())).to_numpy(
                    zero_copy_only=False
                )
            ]
        ] = char_class
    table[_WHITE_SPACE] = _SPACE
    return table


def _build_byte_alphabet() -> str:
    """Build the byte-to-Unicode alphabet. Visible bytes map to themselves, the rest to code points from 256 up."""
    unused = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(unused))
        for byte in range(256)
    )


def _check_supported(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported = [
        description.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in description["added_tokens"]:
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
