"""Run one exact epoch of mini-batch Adam for many models in parallel, each on its own dataset.

Each step depends on the previous one, so training is sequential within a model and parallel across models.
Datasets of any size are processed in rounds of bounded size (the ``turn`` column), with the states of
unfinished models persisted between rounds. For data-parallel training of one model on a large dataset, see
``pixloom.training.fit``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
    zeroifnull,
)

from pixloom import defaults
from pixloom.kernels.arrow import to_lists, to_matrix
from pixloom.kernels.head import Head, HeadTrainer
from pixloom.operators.class_weights import label_histogram
from pixloom.operators.joins import lookup_join
from pixloom.operators.ordering import with_position
from pixloom.operators.teams import MODELS_PER_GROUP, GroupPartitioner, apply_cogrouped
from pixloom.operators.tuned_layers import last_layer_inputs
from pixloom.quality import report
from pixloom.runtime import broadcast_model
from pixloom.storage import materialize, make_scratch_path, write_table
from pixloom.training.samples import (
    compute_balanced_weights,
    count_samples_per_class,
    validate_class_weights,
    to_weighted_rows,
)

BATCHES_PER_ROUND = 1024
STATE_VECTOR_COLUMNS = ("parameters", "exp_avg", "exp_avg_sq")

_LAST_ROUND = -1


def train_epoch(
    samples: DataFrame,
    head: Head,
    order_by: Sequence[str] = ("sample_id",),
    lr: float = defaults.LEARNING_RATE,
    batch_size: int = defaults.BATCH_SIZE,
    batches_per_turn: int = BATCHES_PER_ROUND,
    previous: DataFrame | None = None,
    class_weights: Mapping[int, float] | None = None,
    with_state: bool = True,
) -> DataFrame:
    """Train a copy of ``head`` for one epoch on each ``dataset_id``, with samples sorted by ``order_by``.

    Returns the updated ``parameters``, ``exp_avg``, ``exp_avg_sq`` and ``step`` per dataset, plus ``n_rows``,
    ``train_loss``, ``train_acc`` and ``change_norm``. Pass an earlier result as ``previous`` to resume the
    datasets it contains. If ``with_state`` is false, the tasks omit the three state vectors from the result.
    If ``class_weights`` is omitted, balanced weights are computed per dataset.
    """
    datasets = describe_datasets(samples, head)
    if previous is None:
        null_vectors = {
            name: lit(None).cast("array<double>") for name in STATE_VECTOR_COLUMNS
        }
        states = datasets.withColumns({"step": lit(0).cast("long"), **null_vectors})
    else:
        states = datasets.join(
            previous.select("dataset_id", "step", *STATE_VECTOR_COLUMNS),
            "dataset_id",
            "left",
        )
    initial_states = states.fillna({"step": 0}).withColumn("lr", lit(float(lr)))
    epoch = _EpochBlocks(
        samples, datasets, head, order_by, batch_size, batches_per_turn
    )
    weights = (
        None
        if class_weights is None
        else validate_class_weights(
            class_weights, count_samples_per_class(samples, head.sizes[-1])
        )
    )
    return epoch.run(
        initial_states,
        class_weights=weights,
        withheld=() if with_state else STATE_VECTOR_COLUMNS,
    )


def resume_training(
    samples: DataFrame,
    resume_points: DataFrame,
    head: Head,
    order_by: Sequence[str] = ("sample_id",),
    batch_size: int = defaults.BATCH_SIZE,
    batches_per_turn: int = BATCHES_PER_ROUND,
    runs_per_team: int = MODELS_PER_GROUP,
) -> DataFrame:
    """Fine-tune each run's last layer for one more epoch, starting from the output of ``get_resume_points``.

    Returns the same output as ``train_epoch``, per run; ``states_to_checkpoints`` converts it to resumable
    checkpoints. The frozen layers of ``head`` are evaluated once per sample, and runs that share a dataset are
    trained together in groups. Runs that cannot resume are reported.
    """
    projected = samples.select("dataset_id", *order_by, "label", "features")
    inputs = materialize(last_layer_inputs(projected, head))
    datasets = describe_datasets(inputs, head)
    status = when((col("status") == "ok") & col("n_samples").isNull(), "no_samples")
    runs = lookup_join(resume_points, datasets, ["dataset_id"], ["run_id"]).withColumn(
        "status", status.otherwise(col("status"))
    )
    runs = materialize(runs)
    report(
        runs.filter(col("status") != "ok").select("run_id", "status"),
        "runs that cannot resume",
    )

    initial_states = runs.filter(col("status") == "ok").drop("status")
    epoch = _EpochBlocks(
        inputs, datasets, head.last_layer(), order_by, batch_size, batches_per_turn
    )
    return epoch.run(
        initial_states,
        GroupPartitioner(initial_states, "dataset_id", runs_per_team, "team"),
    )


def describe_datasets(samples: DataFrame, head: Head) -> DataFrame:
    """Return ``n_samples`` and the ``class_counts`` array for each dataset."""
    counts_by_label = map_from_entries(collect_list(struct("label", "n_label"))).alias(
        "by_label"
    )
    grouped = label_histogram(samples, ["dataset_id"]).groupBy("dataset_id")
    counts = transform(
        lit(list(range(head.sizes[-1]))),
        lambda label: zeroifnull(col("by_label")[label]),
    )
    dataset_stats = grouped.agg(F.sum("n_label").alias("n_samples"), counts_by_label)
    return materialize(
        dataset_stats.select("dataset_id", "n_samples", counts.alias("class_counts"))
    )


class _EpochBlocks:
    """The samples of an epoch, partitioned into one block per dataset and round."""

    def __init__(
        self,
        samples: DataFrame,
        datasets: DataFrame,
        head: Head,
        order_by: Sequence[str],
        batch_size: int,
        batches_per_turn: int,
    ):
        self.head = broadcast_model(samples.sparkSession, head)
        self.batch_size = batch_size
        self.turn_rows = batch_size * batches_per_turn
        self.turns = math.ceil(
            (datasets.agg(F.max("n_samples")).first()[0] or 0) / self.turn_rows
        )
        rows = samples.select(
            "dataset_id", struct(*order_by).alias("order"), "label", "features"
        )
        if self.turns <= 1:
            self.rows = rows.withColumn("turn", lit(_LAST_ROUND))
        else:
            round_idx, last_round = (
                floor(F.expr(expr) / self.turn_rows)
                for expr in ("position", "group_rows - 1")
            )
            round_cols = {
                "order": col("position"),
                "turn": when(round_idx < last_round, round_idx).otherwise(_LAST_ROUND),
            }
            indexed = with_position(rows, ["order"], ["dataset_id"]).withColumns(
                round_cols
            )
            self.rows = materialize(
                indexed.select(*rows.columns, "turn"), partition_by="turn"
            )

    def run(
        self,
        initial_states: DataFrame,
        partitioner: GroupPartitioner | None = None,
        class_weights: np.ndarray | None = None,
        withheld: Sequence[str] = (),
    ) -> DataFrame:
        """Train each model in ``initial_states``. Null parameters default to the head's, and null moments to zero.

        Only intermediate states between rounds are persisted. Each model's final round is evaluated lazily.
        """
        broadcast_head = self.head
        batch_size = self.batch_size
        zero = lit(0).cast("long")
        initial_metrics = {
            "n_rows": zero,
            "loss_sum": lit(0.0),
            "n_correct": zero,
            "change_norm": lit(0.0),
        }
        states = initial_states.withColumns(
            {"origin": col("parameters"), **initial_metrics}
        )
        if partitioner:
            states = partitioner.deal(states, ["run_id"])

        def train_group(block: pa.Table, group: pa.Table) -> pa.Table:
            return _train_block(
                block, group, broadcast_head.value, batch_size, class_weights
            )

        def run_round(pending: DataFrame, round_idx: int, *drop_cols: str) -> DataFrame:
            rows = self.rows.filter(col("turn") == round_idx)
            group_cols = ["dataset_id"]
            if partitioner:
                rows = partitioner.repeat(rows, ["order"])
                group_cols = [*group_cols, partitioner.name]
            return apply_cogrouped(
                rows, pending, group_cols, train_group, states.drop(*drop_cols).schema
            )

        is_last_round = col("n_samples") - col("n_rows") <= self.turn_rows
        last_round_states = states.filter(is_last_round)
        if self.turns > 1:
            state_dir, pending = (
                make_scratch_path(initial_states.sparkSession, "turns"),
                states,
            )
            for round_idx in range(self.turns - 1):
                pending = write_table(
                    run_round(pending.filter(~is_last_round), round_idx),
                    f"{state_dir}/{round_idx}",
                )
            saved_states = (
                initial_states.sparkSession.read.schema(states.schema)
                .option("recursiveFileLookup", True)
                .parquet(state_dir)
            )
            last_round_states = last_round_states.unionByName(
                saved_states.filter(is_last_round)
            )

        metrics = {
            "train_loss": col("loss_sum") / col("n_rows"),
            "train_acc": col("n_correct") / col("n_rows"),
        }
        final_states = run_round(
            last_round_states,
            _LAST_ROUND,
            "origin",
            "team",
            "n_samples",
            "class_counts",
            *withheld,
        )
        return final_states.withColumns(metrics).drop("loss_sum", "n_correct")


def _train_block(
    block: pa.Table,
    group: pa.Table,
    head: Head,
    batch_size: int,
    class_weights: np.ndarray | None,
) -> pa.Table:
    """Train a group of models on one block of their dataset and return the updated states."""

    def stack_vectors(column: str, default: np.ndarray | float) -> np.ndarray:
        values = (
            default
            if group[column].null_count
            else to_matrix(group[column], head.parameters.size)
        )
        return np.broadcast_to(values, (len(group), head.parameters.size)).copy()

    step, lr = (group[column].to_numpy()[:, None] for column in ("step", "lr"))
    heads = head.with_parameters(stack_vectors("parameters", head.parameters))
    trainer = HeadTrainer(
        heads, stack_vectors("exp_avg", 0.0), stack_vectors("exp_avg_sq", 0.0), step
    )
    if class_weights is None:
        class_weights = compute_balanced_weights(
            np.array(group["class_counts"][0].as_py())
        )
    ordered = block.sort_by("order", null_placement="at_start")
    metrics = trainer.train(
        to_weighted_rows(ordered, head.sizes[0], class_weights), lr, batch_size
    )

    updates = {
        name: group[name].to_numpy() + value
        for name, value in metrics._asdict().items()
    }
    updates |= zip(
        STATE_VECTOR_COLUMNS,
        map(to_lists, (heads.parameters, trainer.exp_avg, trainer.exp_avg_sq)),
        strict=True,
    )
    updates |= {
        "step": trainer.step[:, 0],
        "change_norm": np.linalg.norm(
            heads.parameters - stack_vectors("origin", head.parameters), axis=1
        ),
    }
    return pa.table(
        {name: updates.get(name, group[name]) for name in group.column_names}
    )
