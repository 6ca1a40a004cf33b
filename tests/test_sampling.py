"""Tests that splits, samples, shuffles and batches are exact, uniform and reproducible."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pixloom.operators import sampling
from pixloom.plans import datasets, labels
from tests.comparing import (
    assert_plausible_count,
    get_executed_plan,
    collect_sorted_rows,
    read_stored_rows,
)


def get_training_ids(df, **options):
    return {
        row.id
        for row in sampling.split_exact(df, ["id"], **options)
        .filter("split = 'train'")
        .collect()
    }


@pytest.mark.parametrize(
    ("n", "ratio", "n_train"),
    [
        (10, 0.65, 6),
        (90, 0.7, 62),
        (1, 0.65, 0),
        (0, 0.65, 0),
        (7, 1.0, 7),
        (5000, 0.65, 3250),
    ],
)
def test_split_sizes_are_exact(spark, n, ratio, n_train):
    assert len(get_training_ids(spark.range(n), ratio=ratio)) == n_train


def test_split_depends_on_seed_but_not_partitioning(spark):
    train_ids = get_training_ids(spark.range(500))
    assert train_ids == get_training_ids(spark.range(499, -1, -1).repartition(3))
    assert train_ids != get_training_ids(spark.range(500), seed=43)


def test_split_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        sampling.split_exact(spark.range(100), ["id"])
    )


def test_split_cutoff_is_independent_of_pass_count(spark, monkeypatch):
    df = spark.range(20_000)
    sort_key = sampling.split_sort_key(["id"], 42)
    expected = df.select(sort_key.alias("t")).orderBy("t").offset(12_999).first().t
    assert sampling.find_split_cutoff(df, ["id"]) == tuple(expected)
    monkeypatch.setattr(sampling, "_MAX_LISTED_TICKETS", 0)
    assert sampling.find_split_cutoff(df, ["id"]) == tuple(expected)


def test_reusing_cutoff_preserves_split_assignments(spark):
    cutoff = sampling.find_split_cutoff(spark.range(200), ["id"])
    assert get_training_ids(spark.range(900), cut=cutoff) & set(
        range(200)
    ) == get_training_ids(spark.range(200))


def test_ratio_and_batch_size_are_validated(spark):
    with pytest.raises(ValueError, match="ratio"):
        sampling.split_exact(spark.range(3), ["id"], ratio=1.5)
    with pytest.raises(ValueError, match="batch_size"):
        sampling.assign_batches(spark.range(3), ["id"], 0)


def test_partial_last_batch_is_kept(spark):
    batches_df = (
        sampling.assign_batches(spark.range(130), ["id"], 64)
        .groupBy("batch_no", "batch_rows")
        .count()
    )
    assert collect_sorted_rows(batches_df) == [(0, 64, 64), (1, 64, 64), (2, 2, 2)]


def test_group_samples_match_for_int_and_column_sizes(spark):
    df = spark.range(300).withColumn("group", col("id") < 5)
    sampled_rows = collect_sorted_rows(
        sampling.sample_per_group(df, ["id"], ["group"], 20)
    )
    assert Counter(group for _, group in sampled_rows) == {True: 5, False: 20}
    assert sampled_rows == collect_sorted_rows(
        sampling.sample_per_group(df, ["id"], ["group"], lit(20))
    )
    assert sampled_rows[5:] == collect_sorted_rows(
        sampling.sample_exact(df.filter("NOT group"), ["id"], 20)
    )


def test_dataset_split_is_uniform_with_balanced_class_weights(spark, data_dir):
    rows = datasets.split_exact(spark, data_dir).collect()
    train_rows = [row for row in rows if row.split == "train"]
    assert len(train_rows) == len(rows) * 65 // 100
    for key_fn in (lambda row: row.label, lambda row: row.path.rpartition("/")[0]):
        sampled_counts = Counter(map(key_fn, train_rows))
        for value, count in Counter(map(key_fn, rows)).items():
            assert_plausible_count(sampled_counts[value], count, 0.65)

    totals = Counter(row.label for row in rows)
    train_counts = Counter(row.label for row in train_rows)
    expected = [
        (
            c,
            totals[c],
            train_counts[c],
            totals[c] - train_counts[c],
            len(train_rows) / (2 * train_counts[c]),
        )
        for c in (0, 1)
    ]
    assert (
        collect_sorted_rows(datasets.split_class_weights(spark, data_dir)) == expected
    )


def test_epochs_are_shuffled_independently(spark, data_dir):
    positions = np.array(
        [
            position
            for *_, position in collect_sorted_rows(
                datasets.shuffle_epoch(spark, data_dir)
            )
        ]
    ).reshape(3, -1)
    path_order = np.arange(positions.shape[1])
    assert (np.sort(positions) == path_order).all()
    assert (
        abs(np.corrcoef([*positions, path_order]) - np.eye(4)).max()
        < 5 / len(path_order) ** 0.5
    )


def test_epoch_order_does_not_depend_on_other_requested_epochs(spark):
    epoch_df = sampling.shuffle_epoch(spark.range(50), ["id"], [0, 4]).filter(
        "epoch = 4"
    )
    assert collect_sorted_rows(epoch_df) == collect_sorted_rows(
        sampling.shuffle_epoch(spark.range(50).repartition(3), ["id"], [4])
    )


def test_batch_plan_reshuffles_only_training_split(spark, small_dir):
    images = {row.path: row for row in datasets.split_exact(spark, small_dir).collect()}
    orders = {}
    for epoch, split, batch_no, n_rows, n_positive, paths in collect_sorted_rows(
        datasets.epoch_batch_plan(spark, small_dir)
    ):
        order = orders.setdefault((split, epoch), [])
        assert len(order) == 64 * batch_no
        assert (n_rows, n_positive) == (
            len(paths),
            sum(images[path].label for path in paths),
        )
        order += paths
    for (split, _), order in orders.items():
        assert sorted(order) == sorted(
            path for path, row in images.items() if row.split == split
        )
    assert orders["valid", 0] == orders["valid", 1] == orders["valid", 2]
    assert len({tuple(orders["train", epoch]) for epoch in range(3)}) == 3


@pytest.mark.parametrize("tables", ["data_dir", "unusual_dir"])
def test_label_sample_is_exact_and_uniform(spark, request, tables):
    folder = request.getfixturevalue(tables)
    population = {
        (row["run_id"], row["batch_no"], position, label)
        for row in read_stored_rows(folder, "label_batches")
        for position, label in enumerate(row["labels"] or [])
        if label is not None
    }
    sampled_rows = collect_sorted_rows(labels.sample_exact(spark, folder))
    assert (
        len(sampled_rows)
        == len(population.intersection(sampled_rows))
        == min(10_000, len(population))
    )
    for col_index in (0, 2, 3):
        sampled_counts = Counter(entry[col_index] for entry in sampled_rows)
        for value, count in Counter(entry[col_index] for entry in population).items():
            assert_plausible_count(
                sampled_counts[value], count, len(sampled_rows) / len(population)
            )
