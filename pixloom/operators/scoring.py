"""Compute features, logits, predictions and validation metrics with frozen models.

Models are broadcast and applied within each partition, so scoring itself needs no shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from pixloom import defaults
from pixloom.functions.logits import Loss, argmax, cross_entropy, is_vector
from pixloom.kernels.arrow import to_lists, to_matrix, scatter_with_nulls
from pixloom.kernels.backbones import Backbone
from pixloom.kernels.head import Head
from pixloom.operators import metrics
from pixloom.operators.class_weights import class_weights_balanced
from pixloom.operators.image_steps import INFERENCE_STEPS
from pixloom.operators.images import Output, Steps, transform_images
from pixloom.operators.joins import lookup_join
from pixloom.operators.sampling import assign_batches, sample_per_group
from pixloom.quality import DataQualityError
from pixloom.runtime import broadcast_model
from pixloom.storage import materialize


def extract_features(
    images: DataFrame,
    backbone: Backbone | Broadcast,
    steps: Steps = INFERENCE_STEPS,
    key: Sequence[Column | str] = (),
    seed: int = defaults.SEED,
    epochs: Sequence[int] | None = None,
) -> DataFrame:
    """Replace each image with the ``features`` the backbone extracts from its tensor; null for invalid images.

    If ``epochs`` is given, returns one row per image and ``epoch``.
    """
    backbone_bc = broadcast_model(images.sparkSession, backbone)

    def encode_features(tensors: list[np.ndarray]) -> list[pa.Array]:
        return [to_lists(_features(backbone_bc.value, tensors))]

    return transform_images(
        images,
        steps,
        Output("features ARRAY<FLOAT>", encode_features),
        key,
        seed,
        epochs,
    )


def predict_with_ids(
    images: DataFrame,
    backbone: Backbone,
    head: Head,
    steps: Steps = INFERENCE_STEPS,
    key: Sequence[str] = (),
) -> DataFrame:
    """Replace each image with its ``logits`` and ``prediction``, preserving the row's id."""
    model_bc = broadcast_model(
        images.sparkSession, (getattr(backbone, "for_scoring", backbone), head)
    )

    def encode_logits(tensors: list[np.ndarray]) -> list[pa.Array]:
        frozen_backbone, classifier = model_bc.value
        return [to_lists(classifier.logits(_features(frozen_backbone, tensors)))]

    scored = transform_images(
        images, steps, Output("logits ARRAY<DOUBLE>", encode_logits), key
    )
    return scored.withColumn("prediction", argmax(col("logits")))


def has_valid_features(head: Head) -> Column:
    """Return whether ``features`` is a finite vector matching the head's input dimension."""
    return is_vector(col("features"), head.sizes[0])


def filter_valid_samples(df: DataFrame, head: Head) -> DataFrame:
    """Keep rows with valid features and a label within the head's class range."""
    return df.filter(
        col("label").between(0, head.sizes[-1] - 1) & has_valid_features(head)
    )


def head_logits(df: DataFrame, head: Head) -> DataFrame:
    """Add the head's ``logits``; null for rows with invalid features."""
    return df.withColumn("logits", activations(df.sparkSession, head, col("features")))


def predict(df: DataFrame, head: Head) -> DataFrame:
    """Add the head's ``logits`` and ``prediction``; null for rows with invalid features."""
    return head_logits(df, head).withColumn("prediction", argmax(col("logits")))


def activations(
    spark: SparkSession, head: Head, features: Column, layer: int = -1
) -> Column:
    """Compute the activations of one head layer (the last by default); null for invalid features."""
    head_bc = broadcast_model(spark, head)
    input_dim = head.sizes[0]
    output_dim = head.sizes[layer]

    @arrow_udf("array<double>")
    def apply_head(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors.drop_null(), input_dim)
        outputs = np.empty((len(matrix), output_dim))
        for start in range(0, len(matrix), defaults.SCORING_BATCH_SIZE):
            batch = slice(start, start + defaults.SCORING_BATCH_SIZE)
            outputs[batch] = head_bc.value.activations(matrix[batch])[layer].T
        return scatter_with_nulls(to_lists(outputs), vectors.is_valid())

    return apply_head(when(is_vector(features, input_dim), features))


def check_counts(scored: DataFrame, expected: int, columns: Sequence[str]) -> DataFrame:
    """Materialize and return ``scored``, raising unless each of ``columns`` has ``expected`` non-null values."""
    materialized = materialize(scored, "scored")
    counts = (
        materialized.agg(*(count(column).alias(column) for column in columns))
        .first()
        .asDict()
    )
    if set(counts.values()) != {expected}:
        raise DataQualityError(
            f"{expected} rows went into scoring, but {counts} came out"
        )
    return materialized


def validate_epoch(
    samples: DataFrame,
    heads: Mapping[str, Head],
    order_by: Sequence[str] = ("sample_id",),
    batch_size: int = defaults.BATCH_SIZE,
    weights: DataFrame | None = None,
    loss: Loss = cross_entropy,
) -> DataFrame:
    """Compute ``accuracy`` and class-weighted ``loss`` for each named head over consecutive batches of samples.

    ``weights`` has columns ``label`` and ``weight``, and defaults to balanced class weights computed from the
    samples. Features are read once; only predictions and losses are sorted.
    """
    spark = samples.sparkSession
    per_head = [
        struct(
            lit(name).alias("model"),
            activations(spark, head, col("features")).alias("logits"),
        )
        for name, head in heads.items()
    ]
    scored = materialize(
        metrics.score_logits(
            samples.select(*order_by, "label", inline(array(*per_head))), loss
        )
    )
    weights = (class_weights_balanced(scored) if weights is None else weights).select(
        "label", "weight"
    )
    class_stats = metrics.aggregate_class_stats(
        assign_batches(scored, order_by, batch_size, ["model"]), ["model"]
    )
    model_metrics = metrics.epoch_metrics(
        lookup_join(class_stats, weights, ["label"], ["batch_no"]), ["model"]
    )
    models = spark.range(1).select(explode(lit(list(heads))).alias("model"))
    all_metrics = models.join(model_metrics, "model", "left").fillna(
        0, ["n_rows", "n_batches"]
    )
    return all_metrics.select("model", "n_rows", "n_batches", "loss", "accuracy")


def estimate_accuracy(
    samples: DataFrame,
    head: Head,
    sample_size: int = 100,
    by: str = "dataset_id",
    seed: int = defaults.SEED,
) -> DataFrame:
    """Estimate the head's accuracy on each dataset by scoring a uniform sample of ``sample_size`` rows."""
    predictions = predict(
        sample_per_group(samples, ["sample_id"], [by], sample_size, seed), head
    )
    n_correct = count_if(col("prediction") == col("label"))
    counts = predictions.groupBy(by).agg(
        count("*").alias("n_drawn"), n_correct.alias("n_correct")
    )
    dataset_sizes = samples.groupBy(by).agg(count("*").alias("n_rows"))
    return dataset_sizes.join(counts, by).withColumn(
        "accuracy", col("n_correct") / col("n_drawn")
    )


def _features(backbone: Backbone, tensors: list[np.ndarray]) -> np.ndarray:
    batches = [
        np.stack(list(shape_group))
        for _, shape_group in itertools.groupby(tensors, np.shape)
    ]
    return np.concatenate(
        [
            np.asarray(backbone(batch), np.float32).reshape(len(batch), -1)
            for batch in batches
        ]
    )
