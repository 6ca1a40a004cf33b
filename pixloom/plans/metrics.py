"""Queries on the per-sample outputs logged by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixloom.functions.logits import brier, hinge
from pixloom.operators import class_weights, metrics
from pixloom.sources.tables import read_table
from pixloom.storage import make_scratch_path, write_table


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class of every logged sample."""
    return _read_scored_outputs(spark, data_dir).select(
        *metrics.OUTPUT_KEY, "prediction"
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged sample's unweighted loss rounded to six decimals, or null for invalid samples."""
    return _read_scored_outputs(spark, data_dir).select(
        *metrics.OUTPUT_KEY, F.round("loss", 6).alias("loss")
    )


def attach_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the run-specific class weight of every logged sample."""
    outputs = _read_outputs(spark, data_dir)
    runs = _read_runs(spark, data_dir)
    samples = outputs.select(*metrics.OUTPUT_KEY, "label").distinct()
    weighted = class_weights.attach_class_weights(
        samples, runs, ["epoch", "example_id"], source=outputs
    )
    return weighted.select(*samples.columns, "status", "weight")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification accuracy per run, epoch and phase."""
    return metrics.accuracy(_read_scored_outputs(spark, data_dir))


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative accuracy after each batch, resetting for every epoch and phase."""
    return metrics.running_accuracy(_read_scored_outputs(spark, data_dir))


def accuracy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true and predicted class counts for each run's last validation epoch."""
    return metrics.accuracy_by_class(_read_scored_outputs(spark, data_dir))


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the per-sample loss for each run and phase."""
    return metrics.approx_loss_quantiles(_read_scored_outputs(spark, data_dir))


def batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class-weighted loss of every logged batch."""
    return metrics.batch_loss(
        metrics.weighted_class_stats(
            _read_outputs(spark, data_dir), _read_runs(spark, data_dir)
        )
    )


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class-weighted loss of every epoch and phase."""
    return metrics.epoch_loss(
        metrics.weighted_class_stats(
            _read_outputs(spark, data_dir), _read_runs(spark, data_dir)
        )
    )


def evaluate_custom_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every validation epoch with the Brier and hinge losses."""
    return metrics.evaluate_custom_loss(
        _read_outputs(spark, data_dir), {"brier": brier, "hinge": hinge}
    )


def history_from_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of each run's four loss and accuracy curves (to a scratch path by default) and read it back."""
    outputs = _read_outputs(spark, data_dir)
    runs = _read_runs(spark, data_dir)
    curves = metrics.history_from_outputs(
        outputs, runs, make_scratch_path(spark, "quarantine")
    )
    return write_table(curves, output_dir or make_scratch_path(spark, "history"))


def _read_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_outputs")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def _read_scored_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_outputs(_read_outputs(spark, data_dir))
