"""Exact full-batch gradients, and training with one synchronous step per epoch.

Each task sums the gradients of its own partition. The samples are never shuffled, and the result does not
depend on how they are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pixloom.kernels.head import Head, HeadTrainer
from pixloom.runtime import broadcast_model, create_small_dataframe
from pixloom.training.run_folder import Checkpoint, RunFolder
from pixloom.training.samples import (
    compute_balanced_weights,
    count_samples_per_class,
    to_weighted_rows,
)
from pixloom.training.settings import Settings
from pixloom.training.vector_sum import PIECES, add_up, to_pieces

_ROWS_PER_MATMUL = 2048


class Gradient(NamedTuple):
    """Gradient of the weighted mean loss in the head's parameter layout, along with the loss and accuracy."""

    by_parameter: Head
    loss: float
    accuracy: float


def compute_loss_gradient(
    samples: DataFrame, head: Head, class_weights: np.ndarray | None = None
) -> Gradient | None:
    """Return the gradient of the class-weighted cross-entropy over all samples, or None if the input is empty."""
    if class_weights is None:
        class_weights = compute_balanced_weights(
            count_samples_per_class(samples, head.sizes[-1])
        )
    broadcast_head = broadcast_model(samples.sparkSession, head)
    n_features = head.sizes[0]
    n_parameters = head.parameters.size

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_parameters + 4)
        for batch in batches:
            for rows in to_weighted_rows(batch, n_features, class_weights).batches(
                _ROWS_PER_MATMUL
            ):
                gradient, loss_sum, n_correct = broadcast_head.value.gradient(rows)
                sums[:n_parameters] += gradient
                sums[n_parameters:] += (
                    loss_sum,
                    rows.weights.sum(),
                    n_correct,
                    len(rows.labels),
                )
        if sums[-1]:
            yield to_pieces(TaskContext.get().partitionId(), sums)

    inputs = samples.select("features", "label")
    total = add_up(
        inputs.mapInArrow(sum_partition, PIECES),
        inputs.rdd.getNumPartitions(),
        n_parameters + 4,
    )
    broadcast_head.destroy()
    loss_sum, weight_sum, n_correct, n_rows = total[n_parameters:].tolist()
    if not n_rows:
        return None
    return Gradient(
        head.with_parameters(total[:n_parameters] / weight_sum),
        loss_sum / weight_sum,
        n_correct / n_rows,
    )


def train_full_batch(
    samples: DataFrame, head: Head, settings: Settings, checkpoint_dir: str
) -> DataFrame:
    """Run one full-batch Adam step per epoch and write the final state as a checkpoint.

    Returns each epoch's ``lr``, its ``loss`` and ``accuracy`` before the step, and ``change_norm``, the L2
    distance from the initial parameters after the step.
    """
    spark = samples.sparkSession
    trainer = HeadTrainer.start(head)
    history = []
    cached = samples.select("features", "label").persist()
    try:
        class_weights = compute_balanced_weights(
            count_samples_per_class(cached, head.sizes[-1])
        )
        for epoch in range(settings.num_epochs):
            gradient = compute_loss_gradient(cached, trainer.head, class_weights)
            if gradient is None:
                break
            trainer.update(gradient.by_parameter.parameters, settings.rate(epoch))
            change_norm = float(
                np.linalg.norm(trainer.head.parameters - head.parameters)
            )
            history.append(
                (
                    epoch,
                    settings.rate(epoch),
                    gradient.loss,
                    gradient.accuracy,
                    change_norm,
                )
            )
    finally:
        cached.unpersist()
    if history:
        RunFolder(spark, checkpoint_dir).save(
            Checkpoint(trainer, len(history) - 1, settings=settings)
        )
    return create_small_dataframe(
        spark,
        history,
        "epoch INT, lr DOUBLE, loss DOUBLE, accuracy DOUBLE, change_norm DOUBLE",
    )
