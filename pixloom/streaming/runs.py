"""Streaming jobs that monitor live training runs. Each is eventually consistent with its batch operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from pixloom.operators import class_weights, history, metrics
from pixloom.operators.checkpoints import get_latest_checkpoints
from pixloom.sources.keyed_table import KeyedTable
from pixloom.sources.tables import SCHEMAS
from pixloom.streaming.sinks import SinkConfig, apply_updates, merge_changed_groups


def stream_class_weights(batches: DataFrame, target: SinkConfig) -> StreamingQuery:
    """Maintain label counts and balanced class weights per run. A new batch updates all weights of its run."""
    table = class_weight_table(batches.sparkSession, target.table, target.n_buckets)
    counts = class_weights.label_histogram(
        class_weights.label_entries(batches), ["run_id"]
    )

    def upsert_batch(updates: DataFrame) -> None:
        weight = class_weights.balanced_weight("n_label", ["run_id"])
        table.upsert(
            merge_changed_groups(table, updates, ["run_id"]).withColumn(
                "weight", weight
            )
        )

    return apply_updates(counts, upsert_batch, target)


def class_weight_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> KeyedTable:
    """Return the output table of ``stream_class_weights``."""
    schema = "run_id BIGINT, label INT, n_label BIGINT, weight DOUBLE"
    return KeyedTable(
        spark, path, schema, ["run_id", "label"], n_buckets, bucket_by=["run_id"]
    )


def stream_epoch_metrics(
    outputs: DataFrame, runs: DataFrame, target: SinkConfig
) -> StreamingQuery:
    """Maintain accuracy and class-weighted loss per run, epoch and phase.

    A training batch's loss is a ratio, and its rows may arrive days apart. Partial sums are therefore stored
    per batch and class, and used to recompute the metrics affected by each micro-batch.
    """
    spark = outputs.sparkSession
    table = epoch_metric_table(spark, target.table, target.n_buckets)
    class_stats = metrics.aggregate_class_stats(
        metrics.score_outputs(outputs).filter(col("loss").isNotNull())
    )
    key = [*metrics.PASS_KEY, "batch_no", "label"]
    stats_table = KeyedTable(
        spark,
        f"{target.state}/tallies",
        class_stats.schema,
        key,
        target.n_buckets,
        metrics.PASS_KEY,
    )

    def upsert_batch(updates: DataFrame) -> None:
        merged_stats = merge_changed_groups(stats_table, updates, metrics.PASS_KEY)
        table.upsert(
            metrics.epoch_metrics(
                class_weights.attach_class_weights(merged_stats, runs)
            )
        )
        stats_table.upsert(updates)

    return apply_updates(class_stats, upsert_batch, target)


def epoch_metric_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> KeyedTable:
    """Return the output table of ``stream_epoch_metrics``."""
    schema = "run_id BIGINT, epoch INT, phase STRING, n_rows BIGINT, accuracy DOUBLE, loss DOUBLE"
    return KeyedTable(spark, path, schema, metrics.PASS_KEY, n_buckets)


def stream_early_stopping(
    epochs: DataFrame, runs: DataFrame, target: SinkConfig
) -> StreamingQuery:
    """Maintain the early stopping decision for each attempt.

    A late-arriving epoch can move or undo a stop, so all scores are retained and the attempts affected by
    each micro-batch are replayed in epoch order.
    """
    spark = epochs.sparkSession
    table = stop_decision_table(spark, target.table, target.n_buckets)
    score_stream = epochs.select(*history.EPOCH_KEY, "valid_acc", "valid_loss")
    path = f"{target.state}/scores"
    score_table = KeyedTable(
        spark,
        path,
        score_stream.schema,
        history.EPOCH_KEY,
        target.n_buckets,
        history.ATTEMPT_KEY,
    )

    def upsert_batch(updates: DataFrame) -> None:
        table.upsert(
            history.early_stopping(
                merge_changed_groups(score_table, updates, history.ATTEMPT_KEY), runs
            )
        )
        score_table.upsert(updates.dropDuplicates(history.EPOCH_KEY))

    return apply_updates(score_stream, upsert_batch, target)


def stop_decision_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> KeyedTable:
    """Return the output table of ``stream_early_stopping``."""
    decision_fields = (
        "status STRING, best_epoch INT, best_score DOUBLE, counter INT, stop_epoch INT"
    )
    return KeyedTable(
        spark,
        path,
        f"run_id BIGINT, attempt INT, {decision_fields}",
        history.ATTEMPT_KEY,
        n_buckets,
    )


def stream_current_checkpoint(saves: DataFrame, target: SinkConfig) -> StreamingQuery:
    """Maintain each run's full latest checkpoint and ``n_saves``. A late checkpoint never overwrites a newer one."""
    table = current_checkpoint_table(saves.sparkSession, target.table, target.n_buckets)
    latest = get_latest_checkpoints(
        saves.dropDuplicates(["checkpoint_id"]), count("*").alias("n_saves")
    )
    return apply_updates(latest, table.upsert, target)


def current_checkpoint_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> KeyedTable:
    """Return the output table of ``stream_current_checkpoint``.

    ``load_checkpoint`` accepts it in place of the full checkpoint history.
    """
    return KeyedTable(
        spark, path, f"{SCHEMAS['checkpoints']}, n_saves BIGINT", ["run_id"], n_buckets
    )
