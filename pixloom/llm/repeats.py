"""Exact substring deduplication across documents, using suffix arrays built by prefix-free parsing.

A window is a substring of the minimum length that counts as a duplicate. Its anchor (minimizer) is the minimum
hash of its substrings of about two thirds that length, so equal windows have equal anchors, and roughly ten
consecutive windows share one.

1. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate.
2. For each shared anchor, use one of its locations as the routing key. The anchors of a duplicated passage get
   the same location, so the passage is shuffled as one excerpt and all its copies land in the same shard.
3. Each shard now holds highly repetitive text. Suffix-sort it with prefix-free parsing to make equal windows
   adjacent, and mark all but those of the earliest document as duplicates.
4. Salt hot anchors across several shards. The first occurrence of a window in each salted shard is compared
   with those from the other shards in a second pass, keyed by the window's bytes.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType

from pixloom.llm import exchange
from pixloom.llm.arrays import (
    Columns,
    Spans,
    TextBuffer,
    hash_rows,
    parent_indices,
    expand_ranges,
    run_start_mask,
)
from pixloom.llm.exchange import (
    ShardLayout,
    ShardReducer,
    parts_to_batch,
    serialize_batch,
    pack_columns,
    group_indices_by_target,
    deserialize_batch,
    unpack,
)
from pixloom.llm.suffixes import build_suffix_array, rolling_hashes, rolling_minima
from pixloom.llm.tasks import packed_row_schema, pack_row, unpack_row, iter_rows

MIN_BYTES = 50

_BLOCK_BYTES = 1 << 23
_SHARD_BYTES = 1 << 20
_PLACE_BYTES = 1 << 10
_TILE_SIZE = 1 << 15
_MAX_DOC_ID = (1 << 63) - 1


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "removed",
    copies_per_shard: int = 512,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Adds an ``output`` column with the maximal removed spans, as byte offsets into the input. Matches are computed
    on the original text and never cross document boundaries. Binary columns are cut at exact byte offsets, while
    spans in string columns are widened to whole characters. Null and short texts are unchanged. Null ids sort
    last, and rows with equal ids are not deduplicated against each other. Very long texts are compared in chunks.
    ``copies_per_shard`` only affects load balancing, never the result.
    """
    if min_bytes < 2 or copies_per_shard < 1:
        raise ValueError(
            "min_bytes must be at least 2, and copies_per_shard at least 1"
        )
    text_type = docs.select(text).schema[0].dataType
    sort_key = coalesce(col(doc_id).cast("long"), lit(_MAX_DOC_ID))
    packed_df = docs.select(
        pack_row(text), sort_key.alias("doc"), col(text).cast("binary").alias("text")
    )
    blocks_df = exchange.materialize_parts(
        exchange.to_blocks(packed_df, _encode_block, _BLOCK_BYTES)
    )

    matches_df = _compare_in_shards(
        _extract_candidate_excerpts(blocks_df, min_bytes, copies_per_shard), min_bytes
    )
    spans_df = _resolve_salted_matches(matches_df, min_bytes)
    remove_spans = functools.partial(
        _remove_spans, whole_characters=isinstance(text_type, StringType)
    )
    result_df = exchange.cogroup_packets(
        blocks_df,
        spans_df,
        remove_spans,
        packed_row_schema(packed_df, f"kept BINARY, spans {Spans.TYPE}"),
    )
    row = (
        col("row")
        .withField(text, col("kept").cast(text_type))
        .withField(output, col("spans"))
    )
    return unpack_row(result_df.select(row.alias("row")))


class _AnchorRuns(NamedTuple):
    """A block's windows, grouped into consecutive runs with the same anchor, document and location."""

    block: int
    texts: TextBuffer
    docs: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, block: dict, min_bytes: int) -> _AnchorRuns:
        rows = deserialize_batch(block["rows"])
        texts = TextBuffer.of(rows["text"])
        n_candidates = _anchor_candidate_count(min_bytes)
        size = len(texts.data)
        padded = np.append(texts.data, np.zeros(min_bytes, np.uint8))
        start_limits = np.maximum(texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1])
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[::_PLACE_BYTES] = is_boundary[texts.offsets] = is_boundary[
            start_limits
        ] = True
        anchors = []
        for offset in range(0, size + 1, _TILE_SIZE):
            hashes = rolling_hashes(
                padded[offset : offset + _TILE_SIZE + min_bytes - 1],
                min_bytes - n_candidates + 1,
            )
            min_hashes = rolling_minima(hashes, n_candidates)
            is_boundary[offset : offset + _TILE_SIZE] |= run_start_mask(min_hashes)
            anchors.append(
                hash_rows(
                    min_hashes.compress(is_boundary[offset : offset + _TILE_SIZE])
                )
            )
        boundaries = np.flatnonzero(is_boundary)
        row_indices = parent_indices(np.searchsorted(boundaries, texts.offsets))
        valid_runs = np.flatnonzero(boundaries[:-1] < start_limits[row_indices])
        doc_ids = rows["doc"].to_numpy()[row_indices[valid_runs]]
        return cls(
            block["part"],
            texts,
            doc_ids,
            np.concatenate(anchors)[valid_runs],
            boundaries[valid_runs],
            boundaries[valid_runs + 1],
        )

    def places(self) -> np.ndarray:
        """Return a location id for the corpus region that contains each run."""
        return (self.block % 999_999_937 << 16) + self.starts // _PLACE_BYTES


def _anchor_candidate_count(min_bytes: int) -> int:
    """Return the number of anchor candidates per window, which is also the longest run for one anchor occurrence."""
    return min_bytes * 3 // 8 + 1


def _encode_block(rows: pa.RecordBatch) -> dict:
    return {
        "rows": serialize_batch(rows),
        "tally": [len(TextBuffer.of(rows["text"]).data)],
    }


def _extract_candidate_excerpts(
    blocks_df: DataFrame, min_bytes: int, copies_per_shard: int
) -> DataFrame:
    """Extract the excerpts whose anchors occur more than once, and assign each to a shard by its routing key."""
    n_candidates, (n_bytes,) = _anchor_candidate_count(min_bytes), exchange.totals(
        blocks_df, 1
    )
    n_shards = exchange.choose_shard_count(blocks_df, n_bytes, _SHARD_BYTES)

    def map_anchors(block: dict) -> tuple[_AnchorRuns, Columns, Columns]:
        runs = _AnchorRuns.of(block, min_bytes)
        return (
            runs,
            [runs.anchors],
            [-((runs.starts - runs.ends) // n_candidates), runs.places()],
        )

    def choose_routes(reduced: Columns) -> Columns:
        """Return each anchor's routing key and salt count. Both are 0 for anchors that occur only once."""
        counts, locations = reduced
        n_salts = (counts > 1).astype(np.int64)
        # Round up to a power of four so that anchors from the same passage usually get the same salt count.
        hot_anchors = np.flatnonzero(counts > copies_per_shard)
        n_salts[hot_anchors] = 4 ** np.ceil(
            np.log2(counts[hot_anchors] / copies_per_shard) / 2
        ).astype(np.int64)
        return [locations * (counts > 1), n_salts]

    def emit_excerpts(runs: _AnchorRuns, routes: Columns) -> Iterator[pa.RecordBatch]:
        shared_runs = np.flatnonzero(routes[1])
        routing_keys, n_salts, starts, ends = (
            column[shared_runs] for column in (*routes, runs.starts, runs.ends)
        )
        shard_ids = (
            hash_rows(routing_keys, hash_rows(runs.places()[shared_runs]) % n_salts)
            % n_shards
        )
        is_salted = n_salts > 1
        doc_ids = runs.docs[shared_runs]
        is_excerpt_start = run_start_mask(shard_ids, is_salted) | (
            starts != np.roll(ends, 1)
        )
        starts = starts[is_excerpt_start]
        ends = ends[np.roll(is_excerpt_start, -1)] + min_bytes - 1
        doc_ids = doc_ids[is_excerpt_start]
        is_salted = is_salted[is_excerpt_start]
        packets = []
        for target, indices in group_indices_by_target(shard_ids[is_excerpt_start]):
            excerpts = runs.texts.slices(starts[indices], ends[indices])
            data = pack_columns(
                [
                    starts[indices],
                    doc_ids[indices],
                    is_salted[indices],
                    np.diff(excerpts.offsets),
                    excerpts.data,
                ]
            )
            packets.append({"part": target, "source": runs.block, "data": data})
        yield parts_to_batch(packets)

    layout = ShardLayout(
        exchange.choose_shard_count(blocks_df, 2 * n_bytes // (n_candidates + 1)), 1, 2
    )
    return exchange.reduce_and_lookup(
        blocks_df,
        ShardReducer([np.add, np.minimum], layout),
        map_anchors,
        emit_excerpts,
        decide=choose_routes,
    )


def _compare_in_shards(excerpts_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each shard's duplicate spans in ``data`` and its unresolved excerpts in ``rows``."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, packets in itertools.groupby(
            iter_rows(batches), operator.itemgetter("part")
        ):
            yield parts_to_batch(
                [{"part": shard_id, **_compare_excerpts(packets, min_bytes)}]
            )

    return exchange.materialize_parts(
        exchange.shuffle_by_part(excerpts_df).mapInArrow(
            compare_partition, exchange.PART_SCHEMA
        )
    )


def _compare_excerpts(packets: Iterator[dict], min_bytes: int) -> dict:
    unpacked = []
    for packet in packets:
        *columns, data = unpack(packet["data"])
        unpacked.append(
            [
                np.full(len(columns[0]), packet["source"]),
                *columns,
                data.astype(np.uint8),
            ]
        )
    block_ids, starts, doc_ids, is_salted, lengths, data = map(
        np.concatenate, zip(*unpacked, strict=True)
    )
    texts = TextBuffer(data, np.append(0, lengths.cumsum()))
    excerpt_ids = parent_indices(texts.offsets)
    is_window_start = np.arange(len(data)) + min_bytes <= texts.offsets[1:][excerpt_ids]

    suffix_array = build_suffix_array(data)
    suffix_array = suffix_array.compress(is_window_start[suffix_array])
    group_starts = np.flatnonzero(_differs_from_previous(data, suffix_array, min_bytes))
    window_doc_ids = doc_ids[excerpt_ids[suffix_array]]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array] = window_doc_ids > np.repeat(
        np.minimum.reduceat(window_doc_ids, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )

    def mask_to_spans(
        window_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        run_starts, run_ends = (
            np.flatnonzero(np.diff(window_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        return excerpt_ids[run_starts], run_starts, run_ends + min_bytes - 1

    shift = starts - texts.offsets[:-1]
    indices, span_starts, span_ends = mask_to_spans(is_duplicate)
    spans = pack_columns(
        [block_ids[indices], span_starts + shift[indices], span_ends + shift[indices]]
    )
    is_unresolved = is_window_start & ~is_duplicate & (is_salted[excerpt_ids] > 0)
    indices, span_starts, span_ends = mask_to_spans(is_unresolved)
    unresolved = {
        "block": block_ids[indices],
        "start": span_starts + shift[indices],
        "doc": doc_ids[indices],
    }
    unresolved = pa.record_batch(
        {**unresolved, "text": texts.slices(span_starts, span_ends).to_arrow()}
    )
    return {
        "data": spans,
        "rows": serialize_batch(unresolved),
        "tally": [is_unresolved.sum()],
    }


def _differs_from_previous(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows whose bytes differ from the previous window. The first entry is always true."""
    windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=1)
    differs = np.ones(len(starts), bool)
    for offset in range(1, len(starts), _TILE_SIZE):
        tile = windows[starts[offset - 1 : offset + _TILE_SIZE]]
        differs[offset : offset + _TILE_SIZE] = tile[1:] != tile[:-1]
    return differs


def _resolve_salted_matches(matches_df: DataFrame, min_bytes: int) -> DataFrame:
    """Compare first occurrences across salted shards, then route all duplicate spans to their source blocks."""
    n_columns = -(-min_bytes // 4)

    def map_windows(shard: dict) -> tuple[tuple[dict, Columns], Columns, Columns]:
        """Key each unresolved window by its bytes, packed four per column, with its document id as the value."""
        unresolved = deserialize_batch(shard["rows"])
        texts = TextBuffer.of(unresolved["text"])
        counts = np.diff(texts.offsets) - min_bytes + 1
        padded = np.append(texts.data, np.zeros(4 * n_columns, np.uint8))
        window_bytes = sliding_window_view(padded, 4 * n_columns)[
            expand_ranges(texts.offsets[:-1], counts)
        ]
        window_bytes[:, min_bytes:] = 0
        block_ids, starts, doc_ids = (
            unresolved[name].to_numpy() for name in ("block", "start", "doc")
        )
        block_ids = np.repeat(block_ids, counts)
        starts = expand_ranges(starts, counts)
        doc_ids = np.repeat(doc_ids, counts)
        return (
            (shard, [block_ids, starts, doc_ids]),
            list(window_bytes.view("<u4").T),
            [doc_ids],
        )

    def emit_spans(
        state: tuple[dict, Columns], min_doc_ids: Columns
    ) -> Iterator[pa.RecordBatch]:
        shard, (block_ids, starts, doc_ids) = state
        is_duplicate = doc_ids > min_doc_ids[0]
        new_spans = (
            block_ids[is_duplicate],
            starts[is_duplicate],
            starts[is_duplicate] + min_bytes,
        )
        block_ids, starts, ends = map(np.append, unpack(shard["data"]), new_spans)
        header = {"source": shard["part"]}
        yield parts_to_batch(
            {
                **header,
                "part": block_id,
                "data": pack_columns([starts[indices], ends[indices]]),
            }
            for block_id, indices in group_indices_by_target(block_ids)
        )

    layout = ShardLayout(
        exchange.choose_shard_count(
            matches_df, n_columns * exchange.totals(matches_df, 1)[0]
        ),
        n_columns,
        1,
    )
    return exchange.reduce_and_lookup(
        matches_df, ShardReducer([np.minimum], layout), map_windows, emit_spans
    )


def _remove_spans(
    block: dict, packets: Iterator[dict], whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    rows = deserialize_batch(block["rows"])
    texts = TextBuffer.of(rows["text"])
    starts, ends = np.hstack(
        [np.zeros((2, 0), np.int64), *(unpack(packet["data"]) for packet in packets)]
    )
    if whole_characters:
        is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
        is_continuation_byte[texts.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    spans = Spans.merged(texts.offsets, starts, ends)
    remaining_text = pc.if_else(
        rows["text"].is_valid(),
        spans.cut_from(texts).to_arrow().cast(pa.binary()),
        None,
    )
    yield pa.record_batch(
        {
            "row": rows["row"],
            "kept": remaining_text,
            "spans": spans.to_arrow(texts.offsets),
        }
    )
