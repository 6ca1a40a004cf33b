"""Train a separate classifier for each dataset.

Rows are counted per dataset first. Each small dataset is fitted entirely within one task, and any number of
them can run in parallel. Large datasets are always sharded across the cluster. Both paths use the algorithm
in ``pixloom.training.rounds``, so the choice of path does not affect the result. In both cases the executors
output the parameters, which never pass through the driver.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor
from pyspark.sql.pandas.types import from_arrow_schema

from pixloom.functions.draws import random_bits
from pixloom.kernels.head import Head, RunningMetrics
from pixloom.operators.joins import lookup_join
from pixloom.operators.sampling import sample_sort_key, split_sort_key
from pixloom.runtime import run_on_executor, parallelism, broadcast_model
from pixloom.storage import materialize, make_scratch_path
from pixloom.training import rounds
from pixloom.training.fit import finished_run
from pixloom.training.progress import Run
from pixloom.training.run_folder import Checkpoint, write_parquet
from pixloom.training.samples import compute_balanced_weights, to_weighted_rows
from pixloom.training.settings import Settings

MAX_TASK_ROWS = 1 << 14

_SAMPLE_KEY = ["sample_id"]
_TASKS_PER_CORE = 4
_FIT_RESULT_SCHEMA = pa.schema(
    {
        "dataset_id": pa.int64(),
        "n_train": pa.int64(),
        "n_valid": pa.int64(),
        "trained": pa.bool_(),
        "epochs_run": pa.int32(),
        "best_epoch": pa.int32(),
        "best_acc": pa.float64(),
        "parameters": pa.list_(pa.float64()),
    }
)


def fit_per_dataset(
    samples: DataFrame,
    head: Head,
    settings: Settings = Settings(),
    max_task_rows: int = MAX_TASK_ROWS,
    concurrent_fits: int = 8,
) -> DataFrame:
    """Run ``fit_classifier`` independently per ``dataset_id``, with its own split, class weights and early stopping.

    Returns ``n_train``, ``n_valid`` and a ``trained`` flag; training requires at least two classes. Trained datasets
    also have ``epochs_run`` and the ``best_epoch``, ``best_acc`` and ``parameters`` of their last checkpoint.
    """
    n_samples = count("*")
    n_train = floor(count("*") * settings.train_ratio)
    datasets = samples.groupBy("dataset_id").agg(
        n_train.alias("n_train"),
        (n_samples - n_train).alias("n_valid"),
        ((F.min("label") < F.max("label")) & (n_train > 0)).alias("trained"),
        (n_samples > max_task_rows).alias("large"),
    )
    datasets = materialize(datasets)
    small_datasets = datasets.filter(col("trained") & ~col("large")).select(
        "dataset_id"
    )
    large_datasets = datasets.filter(col("trained") & col("large")).select("dataset_id")
    results = _fit_in_tasks(samples, small_datasets, head, settings)
    if not large_datasets.isEmpty():
        results = results.union(
            _fit_in_shards(samples, large_datasets, head, settings, concurrent_fits)
        )
    return results.unionByName(
        datasets.filter(~col("trained")).drop("large"), allowMissingColumns=True
    )


def _fit_in_tasks(
    samples: DataFrame, datasets: DataFrame, head: Head, settings: Settings
) -> DataFrame:
    spark, seed = samples.sparkSession, settings.seed
    broadcast_head = broadcast_model(spark, head)

    def fit_dataset(dataset: pa.Table) -> pa.Table:
        run = Run(broadcast_head.value, settings)
        layer_sizes = broadcast_head.value.sizes
        ordered = dataset.sort_by("ticket")
        n_train = int(settings.train_ratio * len(dataset))
        sampled = (
            ordered[:n_train]
            .select(["draw", "label"])
            .sort_by("draw")[: settings.weight_samples]
        )
        class_weights = compute_balanced_weights(
            np.bincount(sampled["label"], minlength=layer_sizes[-1])
        )
        train_rows = to_weighted_rows(ordered[:n_train], layer_sizes[0], class_weights)
        valid_rows = to_weighted_rows(
            ordered[n_train:].sort_by("sample_id"), layer_sizes[0], class_weights
        )
        n_shards = rounds.stint_count(n_train, settings)
        shard_ids = ordered["stint"].to_numpy()[:n_train] % n_shards
        while run.active:
            train_metrics = RunningMetrics()
            for round_shards in rounds.rounds_of(run.epoch, n_shards, settings):
                total = np.zeros(rounds.outcome_length(run.learner.head))
                for shard_id in np.intersect1d(round_shards, shard_ids).tolist():
                    rows = train_rows.pick(shard_ids == shard_id)
                    total += rounds.train_stint(
                        run.learner, rows, run.rate, run.epoch, shard_id, settings
                    )
                run.learner, train_metrics = rounds.finish_round(
                    run.learner, train_metrics, total
                )
            run.finish_epoch(
                train_metrics,
                run.learner.head.evaluate(valid_rows, settings.batch_size),
            )
        return _build_fit_result(
            dataset["dataset_id"][0].as_py(),
            n_train,
            len(valid_rows.labels),
            len(run.history),
            run.best,
        )

    return (
        lookup_join(samples, datasets, ["dataset_id"], _SAMPLE_KEY, "inner")
        .withColumns(
            {
                "ticket": split_sort_key(_SAMPLE_KEY, seed),
                "draw": sample_sort_key(_SAMPLE_KEY, seed),
            }
        )
        .withColumn("stint", random_bits("stint", seed, *_SAMPLE_KEY))
        .repartition(_TASKS_PER_CORE * parallelism(spark), "dataset_id")
        .groupBy("dataset_id")
        .applyInArrow(fit_dataset, from_arrow_schema(_FIT_RESULT_SCHEMA))
    )


def _fit_in_shards(
    samples: DataFrame,
    datasets: DataFrame,
    head: Head,
    settings: Settings,
    concurrent_fits: int,
) -> DataFrame:
    spark = samples.sparkSession
    inputs = materialize(
        lookup_join(samples, datasets, ["dataset_id"], _SAMPLE_KEY, "inner"),
        partition_by="dataset_id",
    )
    output_dir = make_scratch_path(spark, "heads")

    def fit_dataset(dataset_id: int) -> None:
        with finished_run(
            inputs.filter(col("dataset_id") == dataset_id), head, settings
        ) as (run, split, _):
            result_args = (
                dataset_id,
                split.n_train,
                split.n_valid,
                len(run.history),
                run.best,
            )
            run_on_executor(
                spark,
                lambda: write_parquet(
                    _build_fit_result(*result_args),
                    f"{output_dir}/head{dataset_id}.parquet",
                ),
            )

    dataset_ids = (row.dataset_id for row in datasets.toLocalIterator())
    with ThreadPoolExecutor(concurrent_fits) as pool:
        for id_batch in itertools.batched(dataset_ids, 64 * concurrent_fits):
            list(pool.map(inheritable_thread_target(spark)(fit_dataset), id_batch))
    return spark.read.schema(from_arrow_schema(_FIT_RESULT_SCHEMA)).parquet(output_dir)


def _build_fit_result(
    dataset_id: int,
    n_train: int,
    n_valid: int,
    epochs_run: int,
    best: Checkpoint | None,
) -> pa.Table:
    best_fields = (
        (best.epoch, best.best_acc, best.head.parameters.astype(np.float64))
        if best
        else (None, 0.0, None)
    )
    return pa.table(
        [
            [value]
            for value in (dataset_id, n_train, n_valid, True, epochs_run, *best_fields)
        ],
        schema=_FIT_RESULT_SCHEMA,
    )
