"""Queries on the epoch histories of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from pixloom.operators import history
from pixloom.sources.tables import read_table
from pixloom.storage import make_scratch_path

_PATIENCES = (3, 5, 7, 10)
_MIN_DELTAS = ("0", "0.0001", "0.001", "0.01")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the epoch at which each attempt stops under its run's early stopping settings."""
    return history.early_stopping(
        _read_history(spark, data_dir), _read_runs(spark, data_dir)
    )


def early_stopping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the epochs used and accuracy reached for 16 combinations of ``patience`` and ``min_delta``."""
    min_deltas = [float(text) for text in _MIN_DELTAS]
    delta_str = map_from_arrays(lit(min_deltas), lit(list(_MIN_DELTAS)))[
        col("min_delta")
    ]
    return history.early_stopping_sweep(
        _read_history(spark, data_dir), _PATIENCES, min_deltas
    ).withColumn("min_delta", delta_str)


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs at which each run saves a checkpoint, flagging the best one."""
    return history.best_epoch(_read_history(spark, data_dir))


def best_run_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three runs by accuracy for each dataset."""
    return history.best_run_per_dataset(
        _read_history(spark, data_dir), _read_runs(spark, data_dir)
    )


def cosine_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine-annealed learning rate for every planned epoch of each run."""
    return history.cosine_schedule(_read_runs(spark, data_dir))


def merge_resumed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the initial attempts, merge in the resumed attempts, and return one training curve per run."""
    epochs = _read_history(spark, data_dir)
    curves = history.curve_table(spark, make_scratch_path(spark, "curves"))
    history.merge_resumed_history(curves, epochs.filter(col("attempt") <= 0))
    history.merge_resumed_history(curves, epochs.filter(col("attempt") > 0))
    return curves.read()


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epoch_history")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")
