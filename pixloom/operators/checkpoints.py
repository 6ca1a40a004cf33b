"""Checkpoint management for training runs that each fine-tune the last layer of a shared head.

A run's current checkpoint is its most recent one, regardless of epoch or accuracy. There is no fallback to older ones.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    greatest,
    lit,
    localtimestamp,
    max_by,
    struct,
    try_add,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pixloom import defaults
from pixloom.functions.logits import all_finite, is_finite, is_vector, array_sum
from pixloom.operators.history import cosine_learning_rate, get_valid_schedules
from pixloom.quality import report
from pixloom.sources.keyed_table import KeyedTable
from pixloom.sources.tables import SCHEMAS

SAVE_ORDER = ("saved_at", "checkpoint_id")


class TunedLayer(NamedTuple):
    """The dense layer whose weight and bias a checkpoint must contain."""

    name: str = "layer3"
    outputs: int = 2
    inputs: int = 20


def get_latest_checkpoints(checkpoints: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each run's latest checkpoint, plus any ``extra_aggs`` over all its checkpoints. Supports streaming."""
    latest = max_by(
        struct(*checkpoints.drop("run_id").columns), struct(*SAVE_ORDER)
    ).alias("latest")
    return (
        checkpoints.groupBy("run_id")
        .agg(latest, *extra_aggs)
        .select("*", "latest.*")
        .drop("latest")
    )


def checkpoint_store(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> KeyedTable:
    """Return the keyed table that stores each run's current checkpoint."""
    return KeyedTable(spark, path, SCHEMAS["checkpoints"], ["run_id"], n_buckets)


def save_checkpoint(store: KeyedTable, checkpoints: DataFrame) -> None:
    """Upsert each run's latest checkpoint if newer than the stored one, replacing the full row without validation."""
    store.upsert_newest(checkpoints, SAVE_ORDER)


def states_to_checkpoints(
    states: DataFrame, layer: TunedLayer = TunedLayer()
) -> DataFrame:
    """Convert training states resumed from ``get_resume_points`` into checkpoints newer than their originals."""
    n_weights = layer.outputs * layer.inputs

    def build_tensor(param_name: str, offset: int, *shape: int) -> Column:
        values = F.slice("parameters", offset + 1, math.prod(shape))
        return struct(lit(f"{layer.name}.{param_name}"), lit(list(shape)), values)

    saved_at = greatest(localtimestamp(), expr("saved_at + INTERVAL 1 MICROSECOND"))
    tensors = build_tensor("weight", 0, layer.outputs, layer.inputs), build_tensor(
        "bias", n_weights, layer.outputs
    )
    fields = {
        "checkpoint_id": xxhash64("run_id", "epoch", saved_at),
        "saved_at": saved_at,
        "model_state": array(*tensors),
        "optimizer_state": struct("step", "exp_avg", "exp_avg_sq"),
        "scheduler_state": struct("epoch", "lr"),
    }
    schema = StructType.fromDDL(SCHEMAS["checkpoints"])
    return states.withColumns(fields).select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )


def describe_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Summarize each checkpoint, including the L1 norms of its finite weights and moments for comparing copies."""

    def l1_norm(values: Column) -> Column:
        return coalesce(array_sum(F.filter(values, is_finite), F.abs), lit(0.0))

    optimizer = col("optimizer_state")
    return checkpoints.select(
        "run_id",
        "checkpoint_id",
        "epoch",
        "best_acc",
        zeroifnull(array_size("model_state")).alias("n_tensors"),
        l1_norm(flatten(array_compact("model_state.weights"))).alias("weight_sum"),
        (l1_norm(optimizer["exp_avg"]) + l1_norm(optimizer["exp_avg_sq"])).alias(
            "moment_sum"
        ),
        col("optimizer_state.step").alias("optimizer_step"),
        col("scheduler_state").isNotNull().alias("has_scheduler"),
    )


def start_epoch() -> Column:
    """Return the checkpoint's epoch plus one, treating a null epoch as 0."""
    return try_add(zeroifnull("epoch"), lit(1))


def resumed_best_acc() -> Column:
    """Return the best accuracy so far for a resumed run, defaulting to 0."""
    return coalesce("best_acc", lit(0.0))


def load_checkpoint(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the resume status and training progress of each run.

    ``status`` is ``fresh`` if there is no checkpoint, ``broken`` if the current one lacks its model or optimizer
    state, and ``resume`` otherwise. Tensors are dropped before the shuffle.
    """
    metadata = checkpoints.select(
        "run_id",
        *SAVE_ORDER,
        start_epoch().alias("start_epoch"),
        "best_acc",
        col("optimizer_state.step").alias("optimizer_step"),
        col("scheduler_state.last_epoch").alias("scheduler_epoch"),
        (col("model_state").isNotNull() & col("optimizer_state").isNotNull()).alias(
            "whole"
        ),
    )
    status = (
        when(col("whole").isNull(), "fresh")
        .when(col("whole"), "resume")
        .otherwise("broken")
    )
    start = zeroifnull("start_epoch")
    num_epochs = coalesce("num_epochs", lit(defaults.NUM_EPOCHS))
    progress = {
        "start_epoch": start,
        "best_acc": resumed_best_acc(),
        "optimizer_step": col("optimizer_step"),
        "scheduler_epoch": col("scheduler_epoch"),
        "epochs_left": try_subtract(greatest(num_epochs, start), start),
    }
    progress_cols = [
        when(status != "broken", column).alias(name)
        for name, column in progress.items()
    ]
    latest = runs.select("run_id", "num_epochs").join(
        get_latest_checkpoints(metadata), "run_id", "left"
    )
    return latest.select(
        "run_id", status.alias("status"), "checkpoint_id", *progress_cols
    )


def load_scoring_weights(
    checkpoints: DataFrame,
    runs: DataFrame,
    layer: TunedLayer = TunedLayer(),
    strict: bool = False,
) -> DataFrame:
    """Load each run's current ``parameters`` (weights, then biases) if they are valid for ``layer``.

    ``status`` is the first of ``missing``, ``bad_names``, ``bad_shape`` and ``not_finite`` that applies, or
    ``ok`` otherwise. Optimizer and scheduler state are not read.
    """
    weights = _load_and_validate_weights(
        checkpoints.select("run_id", *SAVE_ORDER, "best_acc", "model_state"),
        runs,
        layer,
    )
    if strict:
        invalid_runs = weights.filter(col("status") != "ok").select("run_id", "status")
        report(invalid_runs, "runs with a missing or unfit checkpoint", strict)
    return weights


def get_resume_points(
    checkpoints: DataFrame, runs: DataFrame, layer: TunedLayer = TunedLayer()
) -> DataFrame:
    """Return each run's next ``epoch``, its ``lr``, and the parameters and optimizer state to resume from.

    ``status`` is as in ``load_scoring_weights``, plus ``bad_optimizer`` for invalid optimizer state and
    ``no_rate`` if the run's learning rate schedule does not cover that epoch.
    """
    n_parameters = layer.outputs * (layer.inputs + 1)
    epoch = start_epoch().alias("epoch")
    states = checkpoints.select(
        "run_id", *SAVE_ORDER, epoch, "best_acc", "model_state", "optimizer_state.*"
    )
    exp_avg = col("exp_avg")
    exp_avg_sq = col("exp_avg_sq")
    moments_valid = (
        is_vector(exp_avg, n_parameters)
        & is_vector(exp_avg_sq, n_parameters)
        & (array_min(exp_avg_sq) >= 0)
    )
    in_schedule = (col("epoch") >= 0) & (col("epoch") < col("num_epochs"))
    status = (
        when(col("status") != "ok", col("status"))
        .when(_is_not_true(moments_valid & (col("step") >= 0)), "bad_optimizer")
        .when(_is_not_true(in_schedule), "no_rate")
        .otherwise("ok")
    )
    moments = [moment.cast("array<double>") for moment in (exp_avg, exp_avg_sq)]
    return (
        _load_and_validate_weights(states, runs, layer)
        .join(get_valid_schedules(runs), "run_id", "left")
        .withColumns({"status": status, "lr": cosine_learning_rate(col("epoch"))})
        .select(
            "run_id",
            "dataset_id",
            "status",
            "saved_at",
            "best_acc",
            "epoch",
            "lr",
            "step",
            "parameters",
            *moments,
        )
    )


def _load_and_validate_weights(
    checkpoints: DataFrame, runs: DataFrame, layer: TunedLayer
) -> DataFrame:
    weight = _get_tensor(f"{layer.name}.weight")
    bias = _get_tensor(f"{layer.name}.bias")
    parameters = concat(weight["weights"], bias["weights"])
    names_valid = (
        (array_size("model_state") == 2) & weight.isNotNull() & bias.isNotNull()
    )
    shapes_valid = _has_shape(weight, layer.outputs, layer.inputs) & _has_shape(
        bias, layer.outputs
    )
    status = (
        when(col("checkpoint_id").isNull(), "missing")
        .when(_is_not_true(names_valid), "bad_names")
        .when(_is_not_true(shapes_valid), "bad_shape")
        .when(~all_finite(parameters), "not_finite")
        .otherwise("ok")
    )
    return (
        runs.select("run_id", "dataset_id")
        .join(get_latest_checkpoints(checkpoints), "run_id", "left")
        .withColumn("status", status)
        .withColumn(
            "parameters", when(col("status") == "ok", parameters.cast("array<double>"))
        )
        .drop("model_state")
    )


def _get_tensor(name: str) -> Column:
    return get(F.filter("model_state", lambda entry: entry["tensor"] == name), 0)


def _has_shape(tensor: Column, *shape: int) -> Column:
    return (tensor["shape"] == lit(list(shape))) & (
        array_size(tensor["weights"]) == math.prod(shape)
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
