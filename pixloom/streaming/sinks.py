"""Sinks and query configuration for the streaming jobs.

No job sets a watermark, because rows that arrive days late must still be processed. Streaming state is
therefore kept on disk in RocksDB, unless the session configures another state store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixloom.runtime import set_if_unset
from pixloom.sources.keyed_table import KeyedTable
from pixloom.storage import temporary_table

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class SinkConfig:
    """Output ``table`` path, ``state`` directory and trigger interval of a streaming job.

    Without an ``interval``, such as ``"1 minute"``, the job processes all available data and stops. When
    restarted with the same directories, it resumes without losing or duplicating rows. Jobs that upsert
    create their tables with ``n_buckets`` buckets.
    """

    table: str
    state: str
    interval: str | None = None
    n_buckets: int | None = None


def append_to_table(
    df: DataFrame, target: SinkConfig, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append each row to a Parquet table exactly once."""
    return _start_query(
        df.writeStream.format("parquet")
        .option("path", target.table)
        .partitionBy(*partition_by),
        target,
    )


def apply_updates(
    updates: DataFrame, write_batch: Callable[[DataFrame], None], target: SinkConfig
) -> StreamingQuery:
    """Call ``write_batch`` with the new and updated rows of each micro-batch.

    A micro-batch is replayed after a failure, so ``write_batch`` must be idempotent: it must overwrite values
    rather than increment them.
    """
    spark = updates.sparkSession

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize first so stateful operators run only once, however often the micro-batch is read.
        with temporary_table(spark, batch_df) as materialized_df:
            write_batch(materialized_df)

    with _default_state_store(spark):
        return _start_query(
            updates.writeStream.outputMode("update").foreachBatch(process_batch), target
        )


def merge_changed_groups(
    table: KeyedTable, updates: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``updates`` plus the existing rows in the affected groups that they do not replace."""
    existing = table.read(matching=updates.select(*group_cols)).select(updates.columns)
    return existing.join(updates.select(table.key), table.key, "left_anti").unionByName(
        updates
    )


def _start_query(writer: DataStreamWriter, target: SinkConfig) -> StreamingQuery:
    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{target.state}/progress")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def _default_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store defaults. A query copies the session config on start, so it retains them."""
    applied_keys = set_if_unset(spark, _STATE_STORE_CONF)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
