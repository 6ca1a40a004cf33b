"""Aggregations and lookups for workloads with roughly one key per word of a corpus.

Shuffling one row per key would move several times the size of the corpus. Instead, the corpus is stored in blocks
of a few megabytes, and each block pre-aggregates its keys and sends one compressed packet to each shard. Spark
shuffles the packets. A block emits each key only once, however frequent it is, so hot keys do not skew the shards.

With very many shards, packets would be nearly empty. Above ``FAN_OUT`` shards, a packet therefore covers a span of
consecutive shards and goes to a relay, which merges incoming packets and repartitions them over narrower spans.
This keeps packets large at any scale, at the cost of one more shuffle per power of ``FAN_OUT``. Results are the same.

Blocks, shards and packets are all rows with a ``part``, used as the partition key, and packed ``data``.
"""

from __future__ import annotations

import functools
import io
import itertools
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pixloom.llm.arrays import (
    Columns,
    Grouping,
    bit_length,
    hash_rows,
    lengths_to_offsets,
    run_start_mask,
    stable_argsort,
)
from pixloom.llm.tasks import prepare_session, iter_rows, split_by_text_size
from pixloom.runtime import parallelism, set_if_unset
from pixloom.storage import make_scratch_path

# ``table`` and ``source`` are the sort keys for the packets of a part. ``rows`` holds a block's serialized input
# rows, and ``tally`` holds counters that are summed over all parts.
_PART_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "table": pa.int32(),
        "source": pa.int64(),
        "data": pa.binary(),
        "rows": pa.binary(),
        "tally": pa.list_(pa.int64()),
    }
)
PART_SCHEMA = from_arrow_schema(_PART_ARROW_SCHEMA)
KEYS_PER_SHARD = 1 << 19
FAN_OUT = 1 << 12

# Takes a shard's ID, keys and reduced values. Returns the keys to keep, in the same order, along with
# their final values and the shard's ``tally`` counters.
ShardFinalizer = Callable[
    [int, Columns, Columns], tuple[Columns, Columns, Sequence[int]]
]

# Step between the block IDs of one task. A prime larger than any task count, so IDs are unique across tasks.
_BLOCK_STRIDE = (1 << 31) - 1
_BLOB_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(1 << 23),
    "parquet.page.size.row.check.min": "1",
}


def pack_columns(columns: Columns) -> bytes:
    """Compress integer columns one byte plane at a time, so that small values take few bits."""
    columns = [np.ascontiguousarray(column, "<i8").view("<u8") for column in columns]
    shapes = [(len(column), (bit_length(column) + 7) // 8) for column in columns]
    packed = io.BytesIO()
    header = np.array([len(columns), *itertools.chain(*shapes)], "<i8").tobytes()
    size = len(header) + sum(itertools.starmap(operator.mul, shapes))
    with zstandard.ZstdCompressor(1).stream_writer(
        packed, size, closefd=False
    ) as writer:
        writer.write(header)
        for column, (_, width) in zip(columns, shapes, strict=True):
            for plane in range(width):
                writer.flush()
                writer.write(column.view(np.uint8)[plane::8].copy())
    return packed.getvalue()


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack_columns`` into 64-bit integer columns."""
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    offset = 8 + 16 * int(raw[:8].view("<i8")[0])
    columns = []
    for length, width in raw[8:offset].view("<i8").reshape(-1, 2).tolist():
        columns.append(np.zeros(length, "<i8"))
        for plane in range(width):
            columns[-1].view(np.uint8)[plane::8] = raw[offset : offset + length]
            offset += length
    return columns


def serialize_batch(rows: pa.RecordBatch) -> bytes:
    """Serialize a record batch of any schema to compressed Arrow IPC bytes."""
    sink = io.BytesIO()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue()


def deserialize_batch(frozen: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by ``serialize_batch``."""
    return pa.ipc.open_stream(
        frozen, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def parts_to_batch(parts: Iterable[dict]) -> pa.RecordBatch:
    """Convert blocks, shards or packets to a record batch. Missing fields are null."""
    return pa.RecordBatch.from_pylist(list(parts), _PART_ARROW_SCHEMA)


def to_blocks(
    rows: DataFrame, encode: Callable[[pa.RecordBatch], dict], block_bytes: int
) -> DataFrame:
    """Split rows into blocks by ``text`` size, using ``encode`` to build each block's fields.

    Materialize the result before relying on the block IDs.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = _generate_block_ids()
        for batch in batches:
            for row_slice in split_by_text_size(batch["text"], block_bytes):
                yield parts_to_batch(
                    [{"part": next(block_ids), **encode(batch[row_slice])}]
                )

    prepare_session(rows.sparkSession)
    return rows.mapInArrow(encode_blocks, PART_SCHEMA)


def materialize_parts(parts: DataFrame, path: str | None = None) -> DataFrame:
    """Write blocks or shards to a new table, in scratch space by default, and clean up upstream shuffle files."""
    spark = parts.sparkSession
    path = path or make_scratch_path(spark, "parts")
    changed_keys = set_if_unset(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        parts.write.options(**_BLOB_WRITE_OPTIONS).parquet(path)
    finally:
        for conf_key in changed_keys:
            spark.conf.unset(conf_key)
    return spark.read.schema(PART_SCHEMA).parquet(path)


def totals(parts: DataFrame, width: int) -> list[int]:
    """Sum each of the first ``width`` counters in ``tally`` across the given parts."""
    return [
        total or 0
        for total in parts.agg(*(F.sum(col("tally")[i]) for i in range(width))).first()
    ]


class ShardLayout(NamedTuple):
    """The number of shards, key columns and value columns in a sharded table."""

    n_shards: int
    key_width: int
    value_width: int

    def deal(
        self, keys: Columns, sender: int, span: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Hash-partition keys, returning each target part in order with the indices of its keys.

        With a ``span`` of 1, the target is the key's shard. A wider span has ``span`` relays, and each sender uses one.
        """
        shard_ids = hash_rows(*keys) % self.n_shards
        return group_indices_by_target(
            shard_ids
            if span == 1
            else shard_ids // span * span + hash_rows(np.array([sender])) % span
        )


@dataclass(frozen=True)
class ShardedTable:
    """A table of integer keys and values, stored as one row per hash shard."""

    shards: DataFrame
    layout: ShardLayout


def group_indices_by_target(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(target, indices)`` pair for each distinct target, in order. Targets must be non-negative."""
    order = stable_argsort(targets)
    sorted_targets = targets[order]
    group_starts = np.flatnonzero(run_start_mask(sorted_targets))
    return zip(
        sorted_targets[group_starts].tolist(),
        np.split(order, group_starts)[1:],
        strict=True,
    )


def choose_shard_count(
    parts: DataFrame, n_keys: int, keys_per_shard: int = KEYS_PER_SHARD
) -> int:
    """Return a shard count that fits ``n_keys`` and is at least the session's parallelism."""
    return max(parallelism(parts.sparkSession), -(-n_keys // keys_per_shard))


class ShardReducer:
    """Reduces values by key into a table with the given layout, using one of ``reducers`` per value column."""

    def __init__(self, reducers: Sequence[np.ufunc], layout: ShardLayout):
        self.reducers = reducers
        self.layout = layout
        self._spans = _spans([layout])

    def packets(
        self, sender: int, keys: Columns, values: Columns, hop: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate one block's entries and yield packets addressed to their shards or relays."""
        keys, values = self._reduced(keys, values)
        yield _build_packets(
            sender,
            0,
            [*keys, *values],
            self.layout.deal(keys, sender, self._spans[hop]),
        )

    def table(
        self,
        packets: DataFrame,
        finalize: ShardFinalizer | None = None,
        path: str | None = None,
    ) -> ShardedTable:
        """Reduce the packets from all blocks and materialize the resulting shards."""
        key_width = self.layout.key_width

        def relay_packets(
            batches: Iterator[pa.RecordBatch], hop: int
        ) -> Iterator[pa.RecordBatch]:
            for relay_id, incoming in itertools.groupby(
                iter_rows(batches), operator.itemgetter("part")
            ):
                for _, payloads in _iter_packet_batches(incoming):
                    columns = _concat_tables(payloads)
                    yield from self.packets(
                        relay_id, columns[:key_width], columns[key_width:], hop
                    )

        def reduce_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, incoming in itertools.groupby(
                iter_rows(batches), operator.itemgetter("part")
            ):
                keys = _empty_columns(key_width)
                values = _empty_columns(len(self.reducers))
                for _, payloads in _iter_packet_batches(incoming):
                    columns = _concat_tables([[*keys, *values], *payloads])
                    keys, values = self._reduced(
                        columns[:key_width], columns[key_width:]
                    )
                keys, values, counters = (
                    finalize(shard_id, keys, values) if finalize else (keys, values, [])
                )
                yield parts_to_batch(
                    [
                        {
                            "part": shard_id,
                            "data": _pack_delta_encoded([*keys, *values]),
                            "tally": counters,
                        }
                    ]
                )

        for hop in range(1, len(self._spans)):
            packets = shuffle_by_part(packets).mapInArrow(
                functools.partial(relay_packets, hop=hop), PART_SCHEMA
            )
        return ShardedTable(
            materialize_parts(
                shuffle_by_part(packets).mapInArrow(reduce_shards, PART_SCHEMA), path
            ),
            self.layout,
        )

    def _reduced(self, keys: Columns, values: Columns) -> tuple[Columns, Columns]:
        groups = Grouping(keys)
        return groups.keys, list(map(groups.reduce, self.reducers, values))


def reduce_by_key(
    blocks: DataFrame,
    extract_entries: Callable[[dict], tuple[Columns, Columns]],
    reducers: Sequence[np.ufunc],
    layout: ShardLayout,
    finalize: ShardFinalizer | None = None,
    path: str | None = None,
) -> ShardedTable:
    """Reduce the keys and values that ``extract_entries`` returns for each block into a sharded table."""
    shard_reducer = ShardReducer(reducers, layout)
    packets = flat_map_parts(
        blocks,
        lambda block: shard_reducer.packets(block["part"], *extract_entries(block)),
    )
    return shard_reducer.table(packets, finalize, path)


def unpack_entries(part: dict) -> Columns:
    """Decode a shard or packet into its key columns followed by its value columns."""
    deltas, *other_columns = unpack(part["data"])
    return [deltas.cumsum(), *other_columns]


def lookup_keys(
    blocks: DataFrame,
    tables: Sequence[ShardedTable],
    extract_keys: Callable[[dict], tuple[Any, Sequence[Columns]]],
    finalize: Callable[[Any, list[Columns]], Iterator[pa.RecordBatch]],
    schema: StructType = PART_SCHEMA,
    hop: int = 0,
) -> DataFrame:
    """Look up the keys of materialized blocks in the given sharded tables.

    ``extract_keys(block)`` must be deterministic, and returns a state and the lookup keys for each table.
    ``finalize(state, results)`` receives the values of those keys, with 0 for missing keys, and yields the output.
    ``hop`` is the number of relays that the keys have already passed through.
    """
    layouts = [table.layout for table in tables]
    span = _spans(layouts)[hop]

    def build_requests(block: dict) -> Iterator[pa.RecordBatch]:
        for table_index, (layout, requested_keys) in enumerate(
            zip(layouts, extract_keys(block)[1], strict=True)
        ):
            keys = Grouping(requested_keys).keys
            yield _build_packets(
                block["part"], table_index, keys, layout.deal(keys, block["part"], span)
            )

    def finalize_block(
        block: dict, packets: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        state, keys_by_table = extract_keys(block)
        replies = [[] for _ in layouts]
        for packet in packets:
            replies[packet["table"]].append(packet["data"])
        restore_order = functools.partial(_restore_request_order, block["part"], span)
        return finalize(
            state, list(map(restore_order, layouts, keys_by_table, replies))
        )

    if not tables:
        return flat_map_parts(
            blocks, lambda block: finalize_block(block, iter(())), schema
        )
    requests = flat_map_parts(blocks, build_requests)
    reply_packets = (
        _serve_lookups(requests, tables)
        if span == 1
        else _serve_lookups_via_relay(requests, tables, hop + 1)
    )
    return cogroup_packets(blocks, reply_packets, finalize_block, schema)


def reduce_and_lookup(
    blocks: DataFrame,
    shard_reducer: ShardReducer,
    extract_entries: Callable[[dict], tuple[Any, Columns, Columns]],
    finalize: Callable[[Any, Columns], Iterator[pa.RecordBatch]],
    schema: StructType = PART_SCHEMA,
    decide: Callable[[Columns], Columns] = list,
    hop: int = 0,
) -> DataFrame:
    """Combine ``reduce_by_key`` and ``lookup_keys`` in one round trip.

    Use this for materialized blocks that look up the same keys they contribute. ``extract_entries(block)`` must be
    deterministic, and returns a state, keys and values. ``decide`` maps the values reduced over all blocks to
    lookup results, and ``finalize(state, results)`` receives the results for the block's own keys.
    """
    layout = shard_reducer.layout
    key_width = shard_reducer.layout.key_width
    span = _spans([layout])[hop]

    def reduce_and_reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, packets in itertools.groupby(
            iter_rows(batches), operator.itemgetter("part")
        ):
            senders, payloads = zip(
                *((packet["source"], unpack_entries(packet)) for packet in packets),
                strict=True,
            )
            columns = _concat_tables(payloads)
            groups = Grouping(columns[:key_width])
            results, group_ids = (
                decide(
                    list(
                        map(groups.reduce, shard_reducer.reducers, columns[key_width:])
                    )
                ),
                groups.numbers(),
            )
            metadata = _BundleMetadata(
                shard_id, 0, senders, [len(payload[0]) for payload in payloads]
            )
            yield from metadata.replies([column[group_ids] for column in results])

    def extract_bundle_entries(
        bundle: dict,
    ) -> tuple[_BundleMetadata, Columns, Columns]:
        metadata, columns = _unpack_bundle(bundle)
        return metadata, columns[:key_width], columns[key_width:]

    def finalize_block(
        block: dict, packets: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        state, keys, _ = extract_entries(block)
        return finalize(
            state,
            _restore_request_order(
                block["part"],
                span,
                layout,
                keys,
                [packet["data"] for packet in packets],
            ),
        )

    requests = flat_map_parts(
        blocks,
        lambda block: shard_reducer.packets(
            block["part"], *extract_entries(block)[1:], hop
        ),
    )
    if span == 1:
        return cogroup_packets(
            blocks,
            shuffle_by_part(requests).mapInArrow(reduce_and_reply, PART_SCHEMA),
            finalize_block,
            schema,
        )
    reply_packets = reduce_and_lookup(
        _bundle_packets(requests),
        shard_reducer,
        extract_bundle_entries,
        _BundleMetadata.replies,
        PART_SCHEMA,
        decide,
        hop + 1,
    )
    return cogroup_packets(blocks, reply_packets, finalize_block, schema)


def cogroup_packets(
    blocks: DataFrame,
    packets: DataFrame,
    func: Callable[[dict, Iterator[dict]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Call ``func(block, packets)`` for each block. Packets need their block's ID as ``part``, and a ``source``."""

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in itertools.groupby(
            iter_rows(batches), operator.itemgetter("part")
        ):
            yield from func(next(parts), parts)

    return shuffle_by_part(blocks.union(packets)).mapInArrow(apply_to_groups, schema)


def flat_map_parts(
    parts: DataFrame,
    func: Callable[[dict], Iterator[pa.RecordBatch]],
    schema: StructType = PART_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each block or shard and flatten the results."""
    prepare_session(parts.sparkSession)
    return parts.mapInArrow(
        lambda batches: itertools.chain.from_iterable(map(func, iter_rows(batches))),
        schema,
    )


def shuffle_by_part(parts: DataFrame) -> DataFrame:
    """Repartition by ``part`` and sort so that each block or shard is followed by its packets, in order."""
    n_partitions = parallelism(parts.sparkSession)
    partitioned = parts.repartitionById(
        n_partitions, pmod("part", lit(n_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("part", "table", "source")


def _generate_block_ids() -> Iterator[int]:
    return itertools.count(TaskContext.get().partitionId(), _BLOCK_STRIDE)


def _spans(layouts: Sequence[ShardLayout]) -> list[int]:
    """Return the shards covered per packet at each hop, limiting each sender to ``FAN_OUT`` targets per table."""
    spans = [1]
    while any(layout.n_shards > spans[0] * FAN_OUT for layout in layouts):
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _serve_lookups(requests: DataFrame, tables: Sequence[ShardedTable]) -> DataFrame:
    """Return reply packets for lookup requests addressed directly to shards."""
    layouts = [table.layout for table in tables]

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard_id, table_index), parts in itertools.groupby(
            iter_rows(batches), operator.itemgetter("part", "table")
        ):
            first, layout = next(parts), layouts[table_index]
            if first["source"] is None:
                shard_entries = unpack_entries(first)
            else:
                shard_entries = _empty_columns(layout.key_width + layout.value_width)
                parts = itertools.chain([first], parts)
            for senders, requested_keys in _iter_packet_batches(parts):
                replies = zip(
                    senders, _lookup_values(shard_entries, requested_keys), strict=True
                )
                yield parts_to_batch(
                    {
                        "part": sender,
                        "table": table_index,
                        "source": shard_id,
                        "data": pack_columns(values),
                    }
                    for sender, values in replies
                )

    for index, table in enumerate(tables):
        requests = requests.union(table.shards.withColumn("table", lit(index)))
    return shuffle_by_part(requests).mapInArrow(serve_requests, PART_SCHEMA)


def _serve_lookups_via_relay(
    requests: DataFrame, tables: Sequence[ShardedTable], hop: int
) -> DataFrame:
    """Return reply packets for requests addressed to relays, which bundle them into blocks for the next lookup hop."""
    key_widths = [table.layout.key_width for table in tables]

    def extract_bundle_keys(bundle: dict) -> tuple[_BundleMetadata, list[Columns]]:
        metadata, keys = _unpack_bundle(bundle)
        return metadata, [
            keys if index == metadata.table else _empty_columns(width)
            for index, width in enumerate(key_widths)
        ]

    def build_replies(
        metadata: _BundleMetadata, results: list[Columns]
    ) -> Iterator[pa.RecordBatch]:
        return metadata.replies(results[metadata.table])

    return lookup_keys(
        _bundle_packets(requests), tables, extract_bundle_keys, build_replies, hop=hop
    )


class _BundleMetadata(NamedTuple):
    """The part and table of a bundle of concatenated packets, with each packet's sender and key count."""

    part: int
    table: int
    senders: Sequence[int]
    sizes: Sequence[int]

    def replies(self, results: Columns) -> Iterator[pa.RecordBatch]:
        """Split the lookup results into one reply packet per sender."""
        split_offsets = lengths_to_offsets(self.sizes)[1:-1]
        header = {"table": self.table, "source": self.part}
        sender_results = zip(
            self.senders,
            *(np.split(values, split_offsets) for values in results),
            strict=True,
        )
        yield parts_to_batch(
            {**header, "part": sender, "data": pack_columns(values)}
            for sender, *values in sender_results
        )


def _bundle_packets(packets: DataFrame) -> DataFrame:
    """Bundle each relay's incoming packets into blocks of bounded size and materialize them."""

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = _generate_block_ids()
        for address, incoming in itertools.groupby(
            iter_rows(batches), operator.itemgetter("part", "table")
        ):
            for senders, payloads in _iter_packet_batches(incoming):
                data = pack_columns(
                    [
                        address,
                        senders,
                        [len(columns[0]) for columns in payloads],
                        *_concat_tables(payloads),
                    ]
                )
                yield parts_to_batch([{"part": next(block_ids), "data": data}])

    return materialize_parts(
        shuffle_by_part(packets).mapInArrow(build_bundles, PART_SCHEMA)
    )


def _unpack_bundle(bundle: dict) -> tuple[_BundleMetadata, Columns]:
    address, senders, sizes, *columns = unpack(bundle["data"])
    return _BundleMetadata(*address, senders, sizes), columns


def _build_packets(
    sender: int,
    table: int,
    columns: Columns,
    assignments: Iterable[tuple[int, np.ndarray]],
) -> pa.RecordBatch:
    header = {"table": table, "source": sender}
    return parts_to_batch(
        {**header, "part": target, "data": _pack_delta_encoded(columns, indices)}
        for target, indices in assignments
    )


def _pack_delta_encoded(
    columns: Columns, rows: np.ndarray | slice = slice(None)
) -> bytes:
    first_column, *other_columns = (column[rows] for column in columns)
    return pack_columns([np.diff(first_column, prepend=0), *other_columns])


def _empty_columns(width: int) -> Columns:
    return [np.zeros(0, np.int64)] * width


def _concat_tables(tables: Sequence[Columns]) -> Columns:
    return list(map(np.concatenate, zip(*tables, strict=True)))


def _iter_packet_batches(
    packets: Iterable[dict],
) -> Iterator[tuple[list[int], list[Columns]]]:
    """Yield the senders and decoded payloads of packets, in batches with a bounded number of keys."""
    senders, payloads, n_keys = [], [], 0
    for packet in packets:
        if n_keys > KEYS_PER_SHARD * 5 // 4:
            yield senders, payloads
            senders, payloads, n_keys = [], [], 0
        senders.append(packet["source"])
        payloads.append(unpack_entries(packet))
        n_keys += len(payloads[-1][0])
    if senders:
        yield senders, payloads


def _lookup_values(entries: Columns, requests: Sequence[Columns]) -> Iterator[Columns]:
    """Yield the values in ``entries`` for each request's keys, with 0 for missing keys."""
    key_width = len(requests[0])
    n_entries = len(entries[0])
    group_ids = Grouping(_concat_tables([entries[:key_width], *requests])).numbers()
    entry_indices = np.full(len(group_ids), n_entries)
    entry_indices[group_ids[:n_entries]] = np.arange(n_entries)
    values = [np.append(column, 0) for column in entries[key_width:]]
    for indices in np.split(
        entry_indices[group_ids[n_entries:]],
        np.cumsum([len(keys[0]) for keys in requests[:-1]], dtype=int),
    ):
        yield [column[indices] for column in values]


def _restore_request_order(
    sender: int,
    span: int,
    layout: ShardLayout,
    asked: Columns,
    replies: Sequence[bytes],
) -> Columns:
    """Align reply values with the requested keys.

    Replies contain no keys: their values follow the order in which the distinct keys were sent.
    """
    groups = Grouping(asked)
    send_order = np.concatenate(
        [
            *_empty_columns(1),
            *(indices for _, indices in layout.deal(groups.keys, sender, span)),
        ]
    )
    reply_indices = np.empty_like(send_order)
    reply_indices[send_order] = np.arange(len(send_order))
    reply_indices = reply_indices[groups.numbers()]
    return [
        column[reply_indices]
        for column in _concat_tables(
            [_empty_columns(layout.value_width), *map(unpack, replies)]
        )
    ]
