"""Validation and scoring for runs that share a classifier head and each fine-tune its last layer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    min_by,
    nanvl,
    struct,
    transform,
    zip_with,
)

from pixloom import defaults
from pixloom.functions.logits import argmax, array_sum
from pixloom.kernels.arrow import to_matrix
from pixloom.kernels.head import Head, LabelledFeatures
from pixloom.operators.joins import lookup_join
from pixloom.operators.scoring import activations
from pixloom.operators.teams import MODELS_PER_GROUP, GroupPartitioner, apply_cogrouped
from pixloom.quality import report
from pixloom.storage import materialize

ROWS_PER_BLOCK = 1 << 15


def last_layer_inputs(df: DataFrame, head: Head) -> DataFrame:
    """Replace ``features`` with the inputs to the head's last layer, which are the same for all fine-tuned runs."""
    return df.withColumn(
        "features", activations(df.sparkSession, head, col("features"), layer=-2)
    )


def validate_checkpoints(
    samples: DataFrame,
    weights: DataFrame,
    head: Head,
    rows_per_block: int = ROWS_PER_BLOCK,
    runs_per_team: int = MODELS_PER_GROUP,
) -> DataFrame:
    """Compute the accuracy and mean loss of each run's fine-tuned last layer on its dataset.

    ``weights`` comes from ``load_scoring_weights``. The shared layers run once per sample. Within a dataset,
    each block of samples is then cogrouped with each group of runs, and tasks emit only partial sums.
    """
    inputs = materialize(
        last_layer_inputs(
            samples.select("sample_id", "dataset_id", "label", "features"), head
        )
    )
    key_cols = ["run_id", "dataset_id", "checkpoint_id"]
    runs = materialize(
        weights.filter(col("status") == "ok").select(*key_cols, "parameters")
    )
    schema = (
        runs.select(key_cols)
        .schema.add("n_rows", "long")
        .add("loss_sum", "double")
        .add("n_correct", "long")
    )
    layer = head.last_layer()

    def evaluate_block(block: pa.Table, run_group: pa.Table) -> pa.Table:
        data = LabelledFeatures(
            to_matrix(block["features"], layer.sizes[0]),
            block["label"].to_numpy(),
            np.ones(len(block)),
        )
        models = layer.with_parameters(
            to_matrix(run_group["parameters"], layer.parameters.size)
        )
        metrics = models.evaluate(data, defaults.SCORING_BATCH_SIZE)
        partial_sums = {
            name: np.broadcast_to(value, len(run_group))
            for name, value in metrics._asdict().items()
        }
        return pa.table(
            {**{name: run_group[name] for name in key_cols}, **partial_sums}
        )

    sample_partitioner = GroupPartitioner(inputs, "dataset_id", rows_per_block, "block")
    run_partitioner = GroupPartitioner(runs, "dataset_id", runs_per_team, "team")
    replicated_inputs = run_partitioner.repeat(
        sample_partitioner.deal(inputs, ["sample_id"]), ["sample_id"]
    )
    replicated_runs = sample_partitioner.repeat(
        run_partitioner.deal(runs, ["run_id"]), ["run_id"]
    )
    n_rows = F.sum("n_rows")
    n_correct = F.sum("n_correct")
    return (
        apply_cogrouped(
            replicated_inputs,
            replicated_runs,
            ["dataset_id", "block", "team"],
            evaluate_block,
            schema,
        )
        .groupBy(key_cols)
        .agg(
            n_rows.alias("n_rows"),
            n_correct.alias("n_correct"),
            (n_correct / n_rows).alias("accuracy"),
            (F.sum("loss_sum") / n_rows).alias("loss"),
        )
    )


def predict_with_best_checkpoint(
    samples: DataFrame, weights: DataFrame, head: Head
) -> DataFrame:
    """Score each sample with the most accurate run for its dataset, adding ``prediction`` and ``run_id``.

    ``weights`` comes from ``load_scoring_weights``. A null or NaN accuracy counts as 0, and ties go to the lowest
    ``run_id``. Datasets without a valid checkpoint are reported, and their samples get nulls.
    """
    accuracy = coalesce(nanvl("best_acc", lit(0.0)), lit(0.0))
    best_run = min_by(
        struct("run_id", "parameters"), struct(-accuracy, "run_id")
    ).alias("best")
    valid_weights = weights.filter(col("status") == "ok")
    best_checkpoints = materialize(
        valid_weights.groupBy("dataset_id").agg(best_run).select("dataset_id", "best.*")
    )
    inputs = materialize(last_layer_inputs(samples, head))
    unmatched_datasets = (
        inputs.select("dataset_id")
        .distinct()
        .join(best_checkpoints, "dataset_id", "left_anti")
    )
    report(unmatched_datasets, "datasets without a usable checkpoint")

    n_inputs, n_outputs = head.sizes[-2:]

    def compute_logit(class_index: Column) -> Column:
        weight_row = F.slice("parameters", class_index * n_inputs + 1, n_inputs)
        weighted_sum = array_sum(
            zip_with(weight_row, "features", lambda weight, value: weight * value)
        )
        return weighted_sum + get("parameters", class_index + n_outputs * n_inputs)

    logits = transform(lit(list(range(n_outputs))), compute_logit)
    scored = lookup_join(
        inputs, best_checkpoints, ["dataset_id"], ["sample_id"]
    ).withColumn("logits", logits)
    return scored.withColumn("prediction", argmax(col("logits"))).drop(
        "features", "parameters"
    )
