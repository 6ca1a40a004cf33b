"""Training history analysis across runs: early stopping, checkpoints, learning rate schedules and restarts.

A history has one row per run, attempt and epoch; duplicate rows count once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    cos,
    count,
    desc,
    explode,
    floor,
    inline,
    isnan,
    lead,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from pixloom import defaults
from pixloom.functions.logits import is_finite
from pixloom.operators.joins import lookup_join
from pixloom.operators.ordering import with_preceding_totals
from pixloom.operators.turns import fold_blocks
from pixloom.sources.keyed_table import KeyedTable
from pixloom.storage import materialize

ATTEMPT_KEY = ["run_id", "attempt"]
EPOCH_KEY = [*ATTEMPT_KEY, "epoch"]
CURVES = ("train_loss", "train_acc", "valid_loss", "valid_acc")
# Maximum number of epochs per array. Longer attempts are processed block by block.
EPOCHS_PER_BLOCK = 1 << 16

_DEFAULT_RULE = {
    "stop_mode": defaults.STOP_MODE,
    "patience": defaults.PATIENCE,
    "min_delta": defaults.MIN_DELTA,
}
_DEFAULT_SCHEDULE = {
    "num_epochs": defaults.NUM_EPOCHS,
    "lr": defaults.LEARNING_RATE,
    "t_max": defaults.T_MAX,
    "eta_min": defaults.ETA_MIN,
}


def early_stopping(
    history: DataFrame,
    runs: DataFrame | None = None,
    epochs_per_block: int = EPOCHS_PER_BLOCK,
) -> DataFrame:
    """Replay early stopping per attempt, returning ``status``, best epoch and score, ``counter`` and ``stop_epoch``.

    Mode ``max`` monitors ``valid_acc`` and ``min`` monitors ``valid_loss``; any other mode gives ``bad_mode``.
    The first score always counts as an improvement; later ones must beat the best by more than ``min_delta``. An
    attempt is ``stopped`` after ``patience`` consecutive scores without improvement, and ``running`` until then.
    Settings come from ``runs``, with defaults for any that are missing.
    """
    mode = col("stop_mode")

    def attach_rules(attempts: DataFrame) -> DataFrame:
        if runs is None:
            return attempts.withColumns(
                {name: lit(value) for name, value in _DEFAULT_RULE.items()}
            )
        joined_df = lookup_join(
            attempts, runs.select("run_id", *_DEFAULT_RULE), ["run_id"], ["attempt"]
        )
        return _with_defaults(joined_df, _DEFAULT_RULE)

    def get_score(epoch: Column) -> Column:
        # Negating the loss is exact and lets min mode reuse the higher-is-better logic.
        return when(mode == "max", epoch["valid_acc"]).when(
            mode == "min", -epoch["valid_loss"]
        )

    final_states = _replay_early_stopping(
        history, ["valid_acc", "valid_loss"], attach_rules, get_score, epochs_per_block
    )
    is_valid_mode = mode.isin("max", "min")
    best_score = _nan_to_null(col("best"))
    status = (
        when(~is_valid_mode, "bad_mode")
        .when(col("stop_epoch").isNull(), "running")
        .otherwise("stopped")
    )
    return final_states.select(
        *ATTEMPT_KEY,
        status.alias("status"),
        "best_epoch",
        when(mode == "min", -best_score).otherwise(best_score).alias("best_score"),
        when(is_valid_mode, col("counter")).alias("counter"),
        "stop_epoch",
    )


def early_stopping_sweep(
    history: DataFrame,
    patiences: Sequence[int],
    min_deltas: Sequence[float],
    epochs_per_block: int = EPOCHS_PER_BLOCK,
) -> DataFrame:
    """Summarize epochs used and mean best accuracy over all attempts for each ``patience`` and ``min_delta`` pair.

    The history is shuffled once, regardless of the number of pairs. Non-finite accuracies are ignored.
    """

    def attach_rules(attempts: DataFrame) -> DataFrame:
        per_patience = attempts.withColumn("patience", explode(lit(list(patiences))))
        return per_patience.withColumn(
            "min_delta", explode(lit([float(delta) for delta in min_deltas]))
        )

    finite_history = history.filter(is_finite(col("valid_acc")))
    final_states = _replay_early_stopping(
        finite_history,
        ["valid_acc"],
        attach_rules,
        lambda epoch: epoch["valid_acc"],
        epochs_per_block,
    )
    return final_states.groupBy("patience", "min_delta").agg(
        count("*").alias("n_attempts"),
        count("stop_epoch").alias("n_stopped"),
        F.sum("epochs_used").alias("epochs_used"),
        avg("best").alias("mean_best"),
    )


def best_epoch(history: DataFrame, initial_best: float = 0.0) -> DataFrame:
    """Return the epochs that save a checkpoint, with the ``previous_best`` accuracy and an ``is_best`` flag.

    A checkpoint is saved when accuracy is strictly above the run's best so far, which carries over between
    attempts. Epochs at or after an attempt's stop epoch under the default early stopping rule are excluded.
    """
    candidates = materialize(
        _filter_checkpoint_candidates(history, initial_best).dropDuplicates(EPOCH_KEY)
    )
    max_accuracies = candidates.groupBy("run_id").agg(F.max("valid_acc").alias("peak"))
    checkpoints = (
        with_preceding_totals(
            candidates,
            {"previous_best": ("max", "valid_acc")},
            ["attempt", "epoch"],
            ["run_id"],
        )
        .withColumn(
            "previous_best", coalesce("previous_best", lit(float(initial_best)))
        )
        .filter(col("valid_acc") > col("previous_best"))
    )
    joined_df = lookup_join(
        checkpoints, max_accuracies, ["run_id"], ["attempt", "epoch"]
    )
    return joined_df.withColumn("is_best", col("valid_acc") == col("peak")).drop("peak")


def best_run_per_dataset(
    history: DataFrame, runs: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` runs per dataset by last checkpoint accuracy, with the number of runs ranked."""
    earliest_best = F.min(
        struct((-col("valid_acc")).alias("negated"), "attempt", "epoch")
    ).alias("peak")
    results = (
        _filter_checkpoint_candidates(history, 0.0)
        .groupBy("run_id")
        .agg(earliest_best)
        .join(runs.select("run_id", "dataset_id").dropna(), "run_id")
        .select(
            "dataset_id",
            "run_id",
            "peak.attempt",
            "peak.epoch",
            (-col("peak.negated")).alias("best_acc"),
        )
    )
    results = materialize(results)
    rank = row_number().over(
        Window.partitionBy("dataset_id").orderBy(desc("best_acc"), "run_id")
    )
    top_runs = results.withColumn("place", rank).filter(col("place") <= top_n)
    run_counts = results.groupBy("dataset_id").agg(count("*").alias("n_runs"))
    return top_runs.join(run_counts, "dataset_id").select(
        "dataset_id", "place", "run_id", "attempt", "epoch", "best_acc", "n_runs"
    )


def get_valid_schedules(runs: DataFrame) -> DataFrame:
    """Fill null schedule settings with defaults and return the runs whose settings are valid."""
    has_epochs = (col("num_epochs") >= 1) & (col("t_max") >= 1)
    has_finite_rates = is_finite(col("lr")) & is_finite(col("eta_min"))
    return _with_defaults(
        runs.select("run_id", *_DEFAULT_SCHEDULE), _DEFAULT_SCHEDULE
    ).filter(has_epochs & has_finite_rates)


def cosine_learning_rate(epoch: Column) -> Column:
    """Compute the cosine annealing rate at ``epoch`` for a ``get_valid_schedules`` row. It rises again after ``t_max``."""
    min_lr = col("eta_min")
    return min_lr + (col("lr") - min_lr) * (1 + cos(math.pi * epoch / col("t_max"))) / 2


def cosine_schedule(
    runs: DataFrame, epochs_per_block: int = EPOCHS_PER_BLOCK
) -> DataFrame:
    """Return the learning ``rate`` for every planned epoch of every run with a valid schedule."""
    last_epoch = col("num_epochs") - 1
    block_start = col("first")
    blocks = get_valid_schedules(runs).withColumn(
        "first", explode(sequence(lit(0), last_epoch, lit(epochs_per_block)))
    )
    epochs = sequence(
        block_start,
        block_start + least(last_epoch - block_start, lit(epochs_per_block - 1)),
    )
    planned_epochs = blocks.repartition("run_id", "first").withColumn(
        "epoch", explode(epochs)
    )
    return planned_epochs.select(
        "run_id", "epoch", cosine_learning_rate(col("epoch")).alias("rate")
    )


def curve_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> KeyedTable:
    """Return the persisted table of merged training curves, keyed by run and epoch."""
    schema = ", ".join(
        [
            "run_id BIGINT, epoch INT, attempt INT",
            *(f"{curve} DOUBLE" for curve in CURVES),
        ]
    )
    return KeyedTable(
        spark, path, schema, ["run_id", "epoch"], n_buckets, bucket_by=["run_id"]
    )


def merge_resumed_history(curves: KeyedTable, attempts: DataFrame) -> None:
    """Upsert whole attempts into the stored curves, deleting epochs superseded by a restart.

    An attempt supersedes its run's earlier attempts from its own first epoch onward, including epochs it never
    reaches. Attempts may arrive out of order or more than once. NaN is stored as null.
    """
    incoming_df = attempts.select(
        *EPOCH_KEY, *(_nan_to_null(col(curve)).alias(curve) for curve in CURVES)
    )
    existing_df = curves.read(matching=attempts.select("run_id"))
    combined_df = existing_df.withColumn("stored", lit(True)).unionByName(
        incoming_df.withColumn("stored", lit(False))
    )
    deduplicated_df = materialize(
        combined_df.groupBy(EPOCH_KEY).agg(
            *(F.max(name).alias(name) for name in ("stored", *CURVES))
        )
    )

    is_current = coalesce(col("epoch") < col("replaced_from"), lit(True))
    merged_df = (
        lookup_join(
            deduplicated_df,
            _find_superseded_epochs(deduplicated_df),
            ATTEMPT_KEY,
            ["epoch"],
        )
        .groupBy("run_id", "epoch")
        .agg(
            F.max(when(is_current, struct("attempt", "stored", *CURVES))).alias(
                "survivor"
            ),
            F.max("stored").alias("occupied"),
        )
        .select("run_id", "epoch", "occupied", "survivor.*")
    )
    changes = merged_df.filter(coalesce(~col("stored"), col("occupied")))
    curves.upsert(changes, delete_when=col("attempt").isNull())


def _replay_early_stopping(
    history: DataFrame,
    metric_cols: Sequence[str],
    attach_rules: Callable[[DataFrame], DataFrame],
    get_score: Callable[[Column], Column],
    epochs_per_block: int,
) -> DataFrame:
    """Fold each attempt's epochs into a final early stopping state for every rule added by ``attach_rules``.

    The best score updates only on a gain above ``min_delta``, so it cannot be computed as a windowed running maximum.
    """
    block = floor(col("epoch") / epochs_per_block).alias("block")
    n_iterations = (
        history.select(block).agg(F.max("block") - F.min("block") + 1).first()[0] or 1
    )
    sorted_epochs = sort_array(collect_set(struct("epoch", *metric_cols))).alias(
        "epochs"
    )
    blocks = history.groupBy(*ATTEMPT_KEY, block).agg(sorted_epochs)
    if n_iterations == 1:
        blocks = blocks.withColumns({"turn": lit(0), "done": lit(True)})
    else:
        attempt_window = Window.partitionBy(ATTEMPT_KEY).orderBy("block")
        iteration_cols = {
            "turn": row_number().over(attempt_window) - 1,
            "done": lead("block").over(attempt_window).isNull(),
        }
        blocks = materialize(blocks.withColumns(iteration_cols), partition_by="turn")

    def get_blocks(iteration: int) -> DataFrame:
        return blocks.filter(col("turn") == iteration).select(
            *ATTEMPT_KEY, "epochs", "done"
        )

    def fold_epochs(df: DataFrame, start_state: Column) -> DataFrame:
        state = aggregate(
            "epochs",
            start_state,
            lambda acc, epoch: _update_state(acc, epoch["epoch"], get_score(epoch)),
        )
        return df.withColumn("state", state).drop("epochs")

    def advance_states(states: DataFrame, iteration: int) -> DataFrame:
        return _mark_done_if_stopped(
            fold_epochs(
                states.drop("done").join(get_blocks(iteration), ATTEMPT_KEY),
                col("state"),
            )
        )

    null = lit(None)
    initial_state = _build_state(
        null.cast("double"),
        null.cast("int"),
        lit(0),
        null.cast("int"),
        lit(0).cast("long"),
    )
    first_block_states = _mark_done_if_stopped(
        fold_epochs(attach_rules(get_blocks(0)), initial_state)
    )
    return (
        fold_blocks(first_block_states, advance_states, n_iterations)
        .select("*", inline(array("state")))
        .drop("state")
    )


def _build_state(
    best_score: Column,
    best_epoch: Column,
    counter: Column,
    stop_epoch: Column,
    epochs_used: Column,
) -> Column:
    return struct(
        best_score.alias("best"),
        best_epoch.alias("best_epoch"),
        counter.alias("counter"),
        stop_epoch.alias("stop_epoch"),
        epochs_used.alias("epochs_used"),
    )


def _update_state(state: Column, epoch: Column, score: Column) -> Column:
    """Update the early stopping state with one score, where higher is better."""
    counter = state["counter"] + 1
    epochs_used = state["epochs_used"] + 1
    # Spark treats NaN as greater than any number, but here a comparison with NaN must be false.
    is_improvement = state["best_epoch"].isNull() | (
        ~isnan(score) & (score > state["best"] + col("min_delta"))
    )
    stop_epoch = when(counter >= col("patience"), epoch)
    return (
        when(score.isNull() | state["stop_epoch"].isNotNull(), state)
        .when(
            is_improvement,
            _build_state(score, epoch, lit(0), state["stop_epoch"], epochs_used),
        )
        .otherwise(
            _build_state(
                state["best"], state["best_epoch"], counter, stop_epoch, epochs_used
            )
        )
    )


def _mark_done_if_stopped(states: DataFrame) -> DataFrame:
    return states.withColumn("done", col("done") | col("state.stop_epoch").isNotNull())


def _filter_checkpoint_candidates(history: DataFrame, initial_best: float) -> DataFrame:
    """Keep epochs that precede their attempt's stop epoch and have a non-NaN accuracy above ``initial_best``."""
    accuracy = col("valid_acc")
    candidates = history.filter(~isnan(accuracy) & (accuracy > initial_best)).select(
        *EPOCH_KEY, accuracy
    )
    stop_epochs = early_stopping(history).select(*ATTEMPT_KEY, "stop_epoch")
    is_before_stop = col("stop_epoch").isNull() | (col("epoch") < col("stop_epoch"))
    return (
        lookup_join(candidates, stop_epochs, ATTEMPT_KEY, ["epoch"])
        .filter(is_before_stop)
        .drop("stop_epoch")
    )


def _find_superseded_epochs(history: DataFrame) -> DataFrame:
    """Return ``replaced_from`` for each attempt: the lowest start epoch of any later attempt in the same run."""
    start_epochs = history.groupBy(ATTEMPT_KEY).agg(F.min("epoch").alias("start"))
    newest_first = start_epochs.withColumn("age", bitwise_not("attempt"))
    # Attempts are distinct 32-bit integers, so a run has at most 65,536 range buckets of 65,536 attempts.
    aggregations = {"replaced_from": ("min", "start")}
    range_bucket = shiftright("age", 16)
    return with_preceding_totals(
        newest_first, aggregations, ["age"], ["run_id"], range_bucket
    ).select(*ATTEMPT_KEY, "replaced_from")


def _with_defaults(df: DataFrame, default_values: Mapping[str, object]) -> DataFrame:
    # Unlike fillna, this preserves NaN.
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in default_values.items()}
    )


def _nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)
