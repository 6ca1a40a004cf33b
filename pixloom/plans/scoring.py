"""Queries that apply the stored models to images and to feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, transform

from pixloom import defaults
from pixloom.functions.logits import array_sum
from pixloom.kernels.backbones import Backbone, ResidualBackbone
from pixloom.kernels.head import Head
from pixloom.operators import scoring, tuned_layers
from pixloom.operators.checkpoints import load_scoring_weights
from pixloom.operators.feature_table import FeatureTable
from pixloom.plans.checkpoints import read_checkpoints_and_runs
from pixloom.plans.images import read_valid_images
from pixloom.plans.loads import CUTOVER, is_before_cutover
from pixloom.runtime import ensure_min_partitions
from pixloom.sources.models import load_backbone, load_head
from pixloom.sources.tables import read_table
from pixloom.storage import make_scratch_path

INITIAL_HEAD = "initial"
DEPLOYED_HEAD = "best"


def stored_backbone(spark: SparkSession, data_dir: str) -> Backbone:
    """Load the frozen backbone from the ``model_params`` table."""
    return load_backbone(read_table(spark, data_dir, "model_params"))


def stored_head(spark: SparkSession, data_dir: str, name: str = DEPLOYED_HEAD) -> Head:
    """Load the named head from the ``model_params`` table."""
    return load_head(read_table(spark, data_dir, "model_params"), name)


def load_pretrained_network(spark: SparkSession, data_dir: str) -> ResidualBackbone:
    """Load the pretrained ResNet-18 from ``network_params``, which has the same layout as ``model_params``."""
    return load_backbone(
        spark.read.parquet(f"{data_dir}/network_params.parquet"), "pretrained"
    )


def load_tuned_head(spark: SparkSession, data_dir: str) -> Head:
    """Load the head trained on the ``load_pretrained_network`` backbone from ``network_params``."""
    return load_head(spark.read.parquet(f"{data_dir}/network_params.parquet"), "tuned")


def load_samples(spark: SparkSession, data_dir: str, head: Head) -> DataFrame:
    """Load the feature vectors that are valid for training or evaluating ``head``."""
    return scoring.filter_valid_samples(_features(spark, data_dir), head)


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each image's features, along with their sum, maximum and sum weighted by 1-based position."""
    features = col("features")
    weighted = transform(
        features, lambda value, position: value.cast("double") * (position + 1)
    )
    return scoring.extract_features(
        read_valid_images(spark, data_dir), stored_backbone(spark, data_dir)
    ).select(
        "image_id",
        features,
        array_sum(features).alias("feature_sum"),
        array_max(features).cast("double").alias("feature_max"),
        array_sum(weighted).alias("moment"),
    )


def refresh_feature_table(
    spark: SparkSession, data_dir: str, cutover: str = CUTOVER
) -> DataFrame:
    """Populate a new feature table from the pre-cutover files, refresh it from all files, and return its rows."""
    files = ensure_min_partitions(read_table(spark, data_dir, "image_files"))
    quarantine_dir = make_scratch_path(spark, "quarantine")
    table = FeatureTable(
        spark,
        make_scratch_path(spark, "feature-table"),
        stored_backbone(spark, data_dir),
    )
    table.refresh(
        files.filter(is_before_cutover("modified_at", cutover)), 1, quarantine_dir
    )
    table.refresh(files, 2, quarantine_dir)
    return table.read().select(
        "path", "label", "load_no", array_sum(col("features")).alias("feature_sum")
    )


def head_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed head's logits for each valid feature vector."""
    head = stored_head(spark, data_dir)
    scored = scoring.head_logits(
        _features(spark, data_dir).filter(scoring.has_valid_features(head)), head
    )
    return scored.select(
        "sample_id",
        *(col("logits")[i].alias(f"logit_{i}") for i in range(head.sizes[-1])),
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feature vector with the deployed head. Invalid vectors get a null prediction."""
    samples = _features(spark, data_dir)
    predictions = scoring.predict(samples, stored_head(spark, data_dir)).select(
        "sample_id", "prediction"
    )
    return scoring.check_counts(predictions, samples.count(), ["sample_id"])


def predict_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each decoded image with the deployed model."""
    images = read_valid_images(spark, data_dir)
    classified = scoring.predict_with_ids(
        images, stored_backbone(spark, data_dir), stored_head(spark, data_dir)
    )
    predictions = classified.select("image_id", "prediction")
    return scoring.check_counts(predictions, images.count(), predictions.columns)


def validate_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss and accuracy of the initial and deployed heads over all labelled samples."""
    heads = {
        name: stored_head(spark, data_dir, name)
        for name in (INITIAL_HEAD, DEPLOYED_HEAD)
    }
    return scoring.validate_epoch(
        load_samples(spark, data_dir, heads[DEPLOYED_HEAD]), heads
    )


def estimate_accuracy_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deployed head's accuracy on each dataset from a 100-row sample."""
    head = stored_head(spark, data_dir)
    return scoring.estimate_accuracy(load_samples(spark, data_dir, head), head)


def validate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's current checkpoint on the labelled samples of its dataset."""
    head = stored_head(spark, data_dir)
    weights = load_scoring_weights(*read_checkpoints_and_runs(spark, data_dir))
    return tuned_layers.validate_checkpoints(
        load_samples(spark, data_dir, head), weights, head
    )


def predict_with_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled sample with the best checkpoint trained on its dataset."""
    head = stored_head(spark, data_dir)
    weights = load_scoring_weights(*read_checkpoints_and_runs(spark, data_dir))
    unlabelled = _features(spark, data_dir).filter(
        (col("label") == defaults.UNLABELLED) & scoring.has_valid_features(head)
    )
    predictions = tuned_layers.predict_with_best_checkpoint(unlabelled, weights, head)
    return predictions.select("sample_id", "dataset_id", "run_id", "prediction")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_features")
