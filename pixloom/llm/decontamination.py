"""Finds and removes benchmark passages in training documents, with an FM-index per training shard.

The benchmark is tokenized once and stored as blocks of word ids. Documents are never shuffled. Each task indexes
a few megabytes of documents at a time and reads the benchmark blocks from shared storage. It skips windows that
contain a word or bigram missing from its shard, and searches the index for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from pixloom.llm.arrays import (
    Grouping,
    Spans,
    TextBuffer,
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    parent_indices_at,
    expand_ranges,
)
from pixloom.llm.fm_index import FMIndex
from pixloom.llm.tasks import (
    BATCH_BYTES,
    QuerySet,
    prepare_session,
    make_text_udf,
    split_by_text_size,
    unique_column_name,
)
from pixloom.runtime import estimated_bytes
from pixloom.storage import temporary_table

WINDOW_WORDS = 10

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BIGRAM_HASH_BITS = 24
_ITEM_BLOCK_SCHEMA = "item_ids ARRAY<STRING>, n_words ARRAY<BIGINT>, vocabulary ARRAY<BINARY>, words ARRAY<INT>"
_CONTAMINATION_SCHEMA = f"STRUCT<n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, spans {Spans.TYPE}, remainder BINARY>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    output_col: str = "contamination",
    shard_words: int = 1 << 20,
) -> DataFrame:
    """Add a struct column locating where each document matches ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns; an item shorter than ``window`` is matched whole. Words are
    runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The struct contains ``n_words``, the
    matched word count ``n_hit``, the matched ``item_ids`` as sorted strings, the merged ``spans`` of matched words
    as UTF-8 byte offsets, and the ``remainder`` of the text outside those spans (null if nothing matches).

    Null and empty texts have no words. Item ids are deduplicated, and items with a null id are matched but not
    listed. Duplicate documents are searched separately. Texts longer than ``shard_words`` words are indexed in
    overlapping shards, which does not affect the result.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be positive")
    blocks = _build_benchmark_blocks(benchmark)
    search_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _find_batch_contamination(texts, blocks, window, shard_words),
        _CONTAMINATION_SCHEMA,
    )
    return docs.withColumn(output_col, search_udf(col(text_col).cast("binary")))


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` and drop documents in which every word matches.

    All other rows, including those with null text, are unchanged.
    """
    temp_col = unique_column_name(docs)
    result = col(temp_col)
    annotated = find_contamination(docs, benchmark, window, text_col, temp_col)
    filtered = annotated.filter(
        (result["n_hit"] == 0) | (result["n_hit"] < result["n_words"])
    )
    return filtered.withColumn(
        text_col, coalesce(result["remainder"].cast("string"), text_col)
    ).drop(temp_col)


def _build_benchmark_blocks(benchmark: DataFrame) -> QuerySet:
    """Deduplicate and tokenize items into a few large blocks, whose ``words`` index a per-block ``vocabulary``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in (
            batch[chunk]
            for batch in batches
            for chunk in split_by_text_size(batch["text"], BATCH_BYTES)
        ):
            words = TokenizedTexts.of(TextBuffer.of(items["text"]), _SEPARATORS)
            block = {"item_ids": items["item_id"], "n_words": np.diff(words.offsets)}
            block |= {
                "vocabulary": words.vocabulary.cast(pa.binary()),
                "words": words.ids,
            }
            yield pa.record_batch(
                {
                    name: to_list_array([0, len(values)], values)
                    for name, values in block.items()
                }
            )

    spark = benchmark.sparkSession
    columns = (col("item_id").cast("string"), col("text").cast("binary"))
    prepare_session(spark)
    with temporary_table(spark, benchmark.select(*columns).distinct()) as items:
        return QuerySet(
            items.coalesce(1 + estimated_bytes(items) // BATCH_BYTES).mapInArrow(
                tokenize, _ITEM_BLOCK_SCHEMA
            ),
            1,
        )


def _find_batch_contamination(
    column: pa.Array, blocks: QuerySet, window: int, shard_words: int
) -> pa.StructArray:
    texts = TextBuffer.of(column)
    words = TokenizedTexts.of(texts, _SEPARATORS)
    hits = Spans(*np.zeros((3, 0), np.int64))
    match_tables = [pa.table({"doc": hits.rows, "item": pa.array([], pa.string())})]
    for docs, item_ids, starts, ends in _iter_matches(
        words, blocks, window, shard_words
    ):
        hits = Spans.merged(
            words.offsets, np.append(hits.starts, starts), np.append(hits.ends, ends)
        )
        match_tables.append(pa.table({"doc": docs, "item": item_ids}).drop_null())
    matches = (
        pa.concat_tables(match_tables)
        .group_by(["doc", "item"], use_threads=False)
        .aggregate([])
    )
    matches = matches.sort_by([("doc", "ascending"), ("item", "ascending")])
    doc_offsets = np.searchsorted(matches["doc"].to_numpy(), np.arange(len(column) + 1))

    n_hit = hits.covered(words.offsets)
    spans = Spans(hits.rows, words.starts[hits.starts], words.ends[hits.ends - 1])
    return to_struct_array(
        n_words=np.diff(words.offsets),
        n_hit=n_hit,
        item_ids=to_list_array(doc_offsets, matches["item"].combine_chunks()),
        spans=spans.to_arrow(texts.offsets),
        remainder=spans.cut_from(texts)
        .to_arrow()
        .take(pa.array(np.arange(len(column)), mask=n_hit == 0)),
    )


def _iter_matches(
    words: TokenizedTexts, blocks: QuerySet, window: int, shard_words: int
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Yield the matching (document, item) pairs and matched word ranges for each shard and benchmark block."""
    for shard_start in range(0, len(words.ids), shard_words):
        shard = words.ids[shard_start : shard_start + shard_words + window - 1]
        index = FMIndex(shard)
        bigram_filter = np.zeros(
            1 << min(len(shard).bit_length() + 3, _BIGRAM_HASH_BITS), bool
        )
        bigram_filter[_hash_bigrams(shard, len(bigram_filter))] = True
        for block in blocks:
            symbols, item_idx, starts, lengths = _windows(
                block, words.vocabulary, bigram_filter, window
            )
            first_rows, n_rows = index.search(symbols, starts, lengths)
            # Identical windows map to the same FM-index rows, so each distinct phrase is located only once.
            matched = np.flatnonzero(n_rows)
            phrases = Grouping([first_rows[matched], n_rows[matched], lengths[matched]])
            first_rows, n_rows, lengths = phrases.keys
            phrase_idx = np.repeat(np.arange(len(n_rows)), n_rows)
            starts = shard_start + index.locate(expand_ranges(first_rows, n_rows))
            docs = parent_indices_at(words.offsets, starts)
            ends = starts + lengths[phrase_idx]
            within_doc = ends <= words.offsets[docs + 1]

            docs, phrase_idx = Grouping([docs[within_doc], phrase_idx[within_doc]]).keys
            pair_phrases, pair_items = Grouping(
                [phrases.numbers(), item_idx[matched]]
            ).keys
            n_items = np.bincount(pair_phrases, minlength=len(n_rows))
            matched_items = pair_items[
                expand_ranges(
                    lengths_to_offsets(n_items)[phrase_idx], n_items[phrase_idx]
                )
            ]
            docs, matched_items = Grouping(
                [np.repeat(docs, n_items[phrase_idx]), matched_items]
            ).keys
            yield docs, block["item_ids"].flatten().take(matched_items), starts[
                within_doc
            ], ends[within_doc]


def _windows(
    block: pa.RecordBatch, vocab: pa.Array, bigram_filter: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return a block's words as shard vocabulary ids, plus the item, start and length of each candidate window."""
    block_vocab = block["vocabulary"].flatten().cast(vocab.type)
    n_words = block["n_words"].flatten().to_numpy()
    shard_to_block = pc.index_in(vocab, block_vocab).fill_null(-1).to_numpy()
    block_to_shard = np.full(len(block_vocab), -1, np.int32)
    block_to_shard[shard_to_block[shard_to_block >= 0]] = np.flatnonzero(
        shard_to_block >= 0
    )
    symbols = block_to_shard[block["words"].flatten().to_numpy()]
    offsets = lengths_to_offsets(n_words)

    # Split items at bigrams that cannot occur in the shard. A matching window must lie within a single segment.
    in_vocab = symbols >= 0
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~(
        bigram_filter[_hash_bigrams(symbols, len(bigram_filter))]
        & in_vocab[1:]
        & in_vocab[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    item_idx = np.repeat(
        np.arange(len(n_words)), np.diff(np.searchsorted(boundaries, offsets))
    )
    lengths = np.minimum(n_words, window)[item_idx]
    n_windows = np.diff(boundaries) - lengths + 1
    segments = np.flatnonzero(n_windows > 0)
    segment_idx = np.repeat(segments, n_windows[segments])
    return (
        symbols,
        item_idx[segment_idx],
        expand_ranges(boundaries[segments], n_windows[segments]),
        lengths[segment_idx],
    )


def _hash_bigrams(symbols: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each bigram to an index below ``n_buckets``, which must be a power of two."""
    symbols = symbols.astype(np.uint32)
    multiplier = np.uint32(0x9E3779B1)
    return (symbols[:-1] * multiplier + symbols[1:]) * multiplier >> np.uint32(
        33 - n_buckets.bit_length()
    )
