"""Resume many interrupted runs from a checkpoint store and write their best states back to it.

Each run fine-tunes the last layer of a shared head on the first part of its dataset and validates on the rest.
Runs that share a dataset are trained together in groups. A dataset that fits in one block stays in its task for
the whole session. Larger datasets are processed one block per round (the ``turn`` column) in every epoch, with
run states persisted between rounds.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor, isnull, lit, when

from pixloom import defaults
from pixloom.kernels.arrow import to_lists, to_matrix
from pixloom.kernels.head import Head, HeadTrainer
from pixloom.operators import checkpoints
from pixloom.operators.history import get_valid_schedules
from pixloom.operators.joins import lookup_join
from pixloom.operators.ordering import with_position
from pixloom.operators.teams import MODELS_PER_GROUP, GroupPartitioner, apply_cogrouped
from pixloom.operators.tuned_layers import last_layer_inputs
from pixloom.operators.turns import fold_blocks
from pixloom.quality import report
from pixloom.sources.keyed_table import KeyedTable
from pixloom.storage import materialize
from pixloom.training.samples import compute_balanced_weights, to_weighted_rows
from pixloom.training.sequential import (
    BATCHES_PER_ROUND,
    STATE_VECTOR_COLUMNS,
    describe_datasets,
)
from pixloom.training.settings import cosine_rate

_CHECKPOINT_COLUMNS = ("epoch", "step", *STATE_VECTOR_COLUMNS)


class SessionTrainer:
    """Trainer that prepares the samples of all datasets once and reuses them across sessions.

    The first ``train_ratio`` of each dataset, ordered by ``sample_id``, is the training split and determines
    the balanced class weights.
    """

    def __init__(
        self,
        samples: DataFrame,
        head: Head,
        train_ratio: float = defaults.TRAIN_RATIO,
        batch_size: int = defaults.BATCH_SIZE,
        batches_per_turn: int = BATCHES_PER_ROUND,
    ):
        inputs = materialize(
            last_layer_inputs(
                samples.select("dataset_id", "sample_id", "label", "features"), head
            )
        )
        position = col("position")
        n_rows = col("group_rows")
        rows_per_round = batch_size * batches_per_turn
        assignment_cols = {
            "trains": position < floor(n_rows * train_ratio),
            "turn": floor(position / rows_per_round),
            "n_turns": ceil(n_rows / rows_per_round),
        }
        indexed = with_position(inputs, ["sample_id"], ["dataset_id"]).withColumns(
            assignment_cols
        )
        self.rows = materialize(indexed, "inputs", partition_by=["n_turns", "turn"])
        self.datasets = describe_datasets(self.rows.filter("trains"), head)
        self.layer = head.last_layer()
        self.batch_size = batch_size

    def run(
        self, store: KeyedTable, runs: DataFrame, max_epochs: int | None = None
    ) -> DataFrame:
        """Resume each run from its stored state alone until its schedule ends, it stops early or it has run ``max_epochs``.

        Early stopping state is reset for each session. A run's checkpoint is replaced only by an epoch that
        improves on the stored accuracy without triggering early stopping. Returns ``run_id``, ``epochs_run`` and
        ``stopped`` for resumed runs, and reports those that cannot resume.
        """
        resume_points = lookup_join(
            checkpoints.get_resume_points(store.read(), runs),
            self.datasets,
            ["dataset_id"],
            ["run_id"],
        )
        status = when(
            (col("status") == "ok") & isnull("n_samples"), "no_samples"
        ).otherwise(col("status"))
        resume_points = materialize(
            resume_points.withColumn("status", status)
            .drop("lr")
            .join(get_valid_schedules(runs), "run_id", "left")
        )
        report(
            resume_points.filter("status <> 'ok'").select("run_id", "status"),
            "runs that cannot resume",
        )

        counters = dict.fromkeys(
            ("epochs_run", "idle", "n_correct"), lit(0).cast("long")
        )
        flags = dict.fromkeys(("stopped", "saved", "done"), lit(False))
        metrics = {
            "best_acc": checkpoints.resumed_best_acc(),
            "last_gain": lit(-1.0),
            "saved_lr": lit(0.0),
        }
        initial_states = (
            resume_points.filter("status = 'ok'")
            .drop("status")
            .withColumns(counters | flags | metrics)
        )
        partitioner = GroupPartitioner(
            initial_states, "dataset_id", MODELS_PER_GROUP, "team"
        )
        states = partitioner.deal(
            initial_states.withColumns(
                {f"saved_{name}": col(name) for name in _CHECKPOINT_COLUMNS}
            ),
            ["run_id"],
        )
        layer, batch_size, max_epochs = (
            self.layer,
            self.batch_size,
            max_epochs or sys.maxsize,
        )

        def train_group(block: pa.Table, group: pa.Table) -> pa.Table:
            return _train_session_block(
                block.sort_by("position"), group, layer, batch_size, max_epochs
            )

        def run_round(pending: DataFrame, round_idx: int) -> DataFrame:
            in_round = col("turn") == round_idx % col("n_turns")
            rows = self.rows.filter(
                in_round & (col("n_turns") > 1) if round_idx else in_round
            )
            return apply_cogrouped(
                partitioner.repeat(rows, ["position"]),
                pending,
                ["dataset_id", "team"],
                train_group,
                states.schema,
            )

        final_states = materialize(
            fold_blocks(run_round(states, 0), run_round, sys.maxsize), "sessions"
        )
        best_cols = [
            col(f"saved_{name}").alias(name) for name in ("lr", *_CHECKPOINT_COLUMNS)
        ]
        new_checkpoints = checkpoints.states_to_checkpoints(
            final_states.filter("saved").select(
                "run_id", "saved_at", "best_acc", *best_cols
            )
        )
        checkpoints.save_checkpoint(store, new_checkpoints)
        return final_states.select("run_id", col("epochs_run").cast("int"), "stopped")


def _train_session_block(
    block: pa.Table, group: pa.Table, layer: Head, batch_size: int, max_epochs: int
) -> pa.Table:
    """Train a group of runs on one block and return the updated states. A single-block dataset runs the whole session."""
    class_weights = compute_balanced_weights(np.array(group["class_counts"][0].as_py()))
    rows = to_weighted_rows(block, layer.sizes[0], class_weights)
    is_train = block["trains"].to_numpy()
    train_rows = rows.pick(is_train)
    valid_rows = rows.pick(~is_train)
    block_info = block[:1].to_pylist()[0]
    state = {
        name: (
            to_matrix(group[name], layer.parameters.size)
            if name.endswith(STATE_VECTOR_COLUMNS)
            else group[name].to_numpy()
        ).copy()
        for name in group.drop_columns(["class_counts", "saved_at"]).column_names
    }
    while len(active_indices := np.flatnonzero(~state["done"])):
        runs = {name: values[active_indices] for name, values in state.items()}
        learning_rates = cosine_rate(
            runs["epoch"], runs["lr"], runs["t_max"], runs["eta_min"]
        )
        heads = layer.with_parameters(runs["parameters"])
        trainer = HeadTrainer(
            heads, runs["exp_avg"], runs["exp_avg_sq"], runs["step"][:, None]
        )
        trainer.train(train_rows, learning_rates[:, None], batch_size)
        runs["step"] = trainer.step[:, 0]
        runs["n_correct"] += heads.evaluate(
            valid_rows, defaults.SCORING_BATCH_SIZE
        ).n_correct
        if block_info["turn"] == block_info["n_turns"] - 1:
            _finish_epoch(
                runs,
                learning_rates,
                runs["n_correct"] / (block_info["group_rows"] - runs["n_samples"]),
                max_epochs,
            )
        for name, values in runs.items():
            state[name][active_indices] = values
        if block_info["n_turns"] > 1:
            break
    updates = {
        name: to_lists(values) if values.ndim == 2 else values
        for name, values in state.items()
    }
    return pa.table(
        {name: updates.get(name, group[name]) for name in group.column_names}
    )


def _finish_epoch(
    runs: dict[str, np.ndarray],
    learning_rates: np.ndarray,
    accuracy: np.ndarray,
    max_epochs: int,
) -> None:
    improved = accuracy > runs["last_gain"] + defaults.MIN_DELTA
    runs["last_gain"] = np.where(improved, accuracy, runs["last_gain"])
    runs["idle"] = np.where(improved, 0, runs["idle"] + 1)
    runs["stopped"] = runs["idle"] >= defaults.PATIENCE

    should_save = ~runs["stopped"] & (accuracy > runs["best_acc"])
    updates = {
        "best_acc": accuracy,
        "saved_lr": learning_rates,
        "saved": should_save,
    } | {f"saved_{name}": runs[name] for name in _CHECKPOINT_COLUMNS}
    for name, values in updates.items():
        runs[name][should_save] = values[should_save]

    runs["epoch"] += 1
    runs["epochs_run"] += 1
    runs["n_correct"][:] = 0
    runs["done"] = (
        runs["stopped"]
        | (runs["epoch"] >= runs["num_epochs"])
        | (runs["epochs_run"] >= max_epochs)
    )
