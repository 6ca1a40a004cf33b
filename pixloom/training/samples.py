"""Helpers for computing class weights and converting labelled samples to training inputs."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixloom.kernels.arrow import to_matrix
from pixloom.kernels.head import LabelledFeatures
from pixloom.operators.class_weights import label_histogram
from pixloom.quality import DataQualityError


def compute_balanced_weights(counts: np.ndarray) -> np.ndarray:
    """Return ``n / (k * count)`` for each of the k classes present, and 1 for absent classes."""
    present = counts > 0
    return np.divide(
        counts.sum(), present.sum() * counts, out=np.ones(len(counts)), where=present
    )


def validate_class_weights(
    weights: Mapping[int, float], counts: np.ndarray
) -> np.ndarray:
    """Check that every class present has a positive, finite weight, and return the weights as an array."""
    weight_array = np.array(
        [weights.get(label, np.nan) for label in range(len(counts))], float
    )
    if invalid_labels := np.flatnonzero(
        (counts > 0) & ~(np.isfinite(weight_array) & (weight_array > 0))
    ).tolist():
        raise DataQualityError(f"labels without a weight: {invalid_labels}")
    return np.where(counts > 0, weight_array, 1.0)


def count_samples_per_class(samples: DataFrame, n_classes: int) -> np.ndarray:
    """Count the samples in each class. Labels must be in the range 0 to ``n_classes - 1``."""
    counts = np.zeros(n_classes, np.int64)
    for label, count in label_histogram(samples).take(n_classes + 1):
        if label not in range(n_classes):
            raise ValueError(
                f"label {label} is none of the {n_classes} classes of the head"
            )
        counts[label] = count
    return counts


def to_weighted_rows(
    samples: pa.Table | pa.RecordBatch, n_features: int, class_weights: np.ndarray
) -> LabelledFeatures:
    """Convert the ``features`` and ``label`` columns to NumPy arrays and attach each sample's class weight."""
    labels = samples["label"].to_numpy()
    return LabelledFeatures(
        to_matrix(samples["features"], n_features), labels, class_weights[labels]
    )
