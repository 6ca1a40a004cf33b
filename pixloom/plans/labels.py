"""Queries on the labels produced by each training run's data loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixloom import defaults
from pixloom.operators import class_weights, sampling
from pixloom.sources.tables import read_table
from pixloom.storage import materialize


def check_label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's labels are contiguous from 0 and match its declared number of classes."""
    return class_weights.check_label_domain(
        _read_batches(spark, data_dir), read_table(spark, data_dir, "training_runs")
    )


def class_weights_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's inverse-frequency class weights from all of its labels."""
    return class_weights.class_weights_balanced(
        class_weights.label_entries(_read_batches(spark, data_dir)), ["run_id"]
    )


def run_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's labels, then compute its class weights using its configured mode."""
    return class_weights.run_class_weights(
        _read_batches(spark, data_dir), read_table(spark, data_dir, "training_runs")
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of exactly 10,000 labels across all runs."""
    # Sampling scans the labels several times, so deduplicate and materialize the batches once up front.
    batches = materialize(
        class_weights.deduplicate_batches(_read_batches(spark, data_dir))
    )
    entries = class_weights.explode_labels(batches)
    return sampling.sample_exact(
        entries, class_weights.ENTRY_KEY, defaults.WEIGHT_SAMPLE_SIZE
    )


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_batches")
