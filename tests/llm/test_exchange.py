from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from pixloom.llm import exchange
from pixloom.runtime import create_small_dataframe
from tests.comparing import assert_same_rows


def test_routing_bounds_fan_out_and_reaches_target_shard_with_many_shards():
    layout = exchange.ShardLayout(40_000_000, 1, 1)
    keys, sender, spans = np.arange(1_000_000), 7, exchange._spans([layout])
    assert len(spans) == 3
    for span in spans:
        routes = list(layout.deal([keys], sender, span))
        assert len(routes) <= exchange.FAN_OUT
        sender, indices = routes[-1]
        keys = keys[indices]
    assert [shard for shard, _ in layout.deal([keys], 0, 1)] == [sender]


@pytest.mark.parametrize("fan_out", [exchange.FAN_OUT, 5, 3])
def test_counts_and_lookups_are_independent_of_shuffle_rounds(
    spark, monkeypatch, fan_out
):
    def emit_counts(block):
        (keys,) = exchange.unpack(block["data"])
        return [keys], [np.ones(len(keys), np.int64)]

    def build_requests(block):
        keys = exchange.unpack(block["data"])[0] + 1
        return keys, [[keys]]

    def build_output(keys, responses):
        yield pa.record_batch({"key": keys, "n": responses[0][0]})

    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    block_keys = [np.random.default_rng(i).zipf(1.2, 40 * i) % 5000 for i in range(12)]
    rows = [
        (i, None, None, exchange.pack_columns([keys]), None, None)
        for i, keys in enumerate(block_keys)
    ]
    blocks_df = create_small_dataframe(spark, rows, exchange.PART_SCHEMA)
    counts = Counter(np.concatenate(block_keys).tolist())
    table = exchange.reduce_by_key(
        blocks_df, emit_counts, [np.add], exchange.ShardLayout(23, 1, 1)
    )
    result_df = exchange.lookup_keys(
        blocks_df,
        [table],
        build_requests,
        build_output,
        StructType.fromDDL("key BIGINT, n BIGINT"),
    )
    assert_same_rows(
        result_df, [(key + 1, counts[key + 1]) for key in counts.elements()]
    )


@pytest.mark.parametrize("fan_out", [exchange.FAN_OUT, 3])
def test_reduce_and_lookup_returns_global_totals_for_block_keys(
    spark, monkeypatch, fan_out
):
    def emit_counts(block):
        (keys,) = exchange.unpack(block["data"])
        return keys, [keys], [np.ones(len(keys), np.int64)]

    def build_output(keys, responses):
        yield pa.record_batch({"key": keys, "others": responses[0]})

    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    block_keys = [np.random.default_rng(i).zipf(1.2, 40 * i) % 5000 for i in range(12)]
    rows = [
        (i, None, None, exchange.pack_columns([keys]), None, None)
        for i, keys in enumerate(block_keys)
    ]
    blocks_df = create_small_dataframe(spark, rows, exchange.PART_SCHEMA)
    counts = Counter(np.concatenate(block_keys).tolist())
    reducer = exchange.ShardReducer([np.add], exchange.ShardLayout(23, 1, 1))
    schema = StructType.fromDDL("key LONG, others LONG")
    result_df = exchange.reduce_and_lookup(
        blocks_df,
        reducer,
        emit_counts,
        build_output,
        schema,
        lambda totals: [totals[0] - 1],
    )
    assert_same_rows(result_df, [(key, counts[key] - 1) for key in counts.elements()])
