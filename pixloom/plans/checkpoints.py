"""Queries on the checkpoints saved by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt

from pixloom.functions.logits import array_sum
from pixloom.operators import checkpoints
from pixloom.plans.loads import CUTOVER, is_before_cutover
from pixloom.sources.tables import read_table
from pixloom.storage import make_scratch_path


def read_checkpoints_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read all saved checkpoints and the training run configurations."""
    return read_table(spark, data_dir, "checkpoints"), read_table(
        spark, data_dir, "training_runs"
    )


def save_checkpoint(
    spark: SparkSession, data_dir: str, cutover: str = CUTOVER
) -> DataFrame:
    """Populate a new checkpoint store with a backfill and an incremental load, then summarize its contents."""
    checkpoints_df = read_table(spark, data_dir, "checkpoints")
    is_backfill = is_before_cutover("saved_at", cutover)
    store = checkpoints.checkpoint_store(spark, make_scratch_path(spark, "checkpoints"))
    for batch_df in (
        checkpoints_df.filter(is_backfill),
        checkpoints_df.filter(~is_backfill),
    ):
        checkpoints.save_checkpoint(store, batch_df)
    return checkpoints.describe_checkpoints(store.read())


def load_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state each run would resume from."""
    return checkpoints.load_checkpoint(*read_checkpoints_and_runs(spark, data_dir))


def load_scoring_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's latest weights against the two-class head and compute their L2 norm."""
    norm = sqrt(array_sum(col("parameters"), lambda weight: weight * weight)).alias(
        "weight_norm"
    )
    weights = checkpoints.load_scoring_weights(
        *read_checkpoints_and_runs(spark, data_dir)
    )
    return weights.select("run_id", "status", "checkpoint_id", "best_acc", norm)
