"""Check gradients and distributed Adam steps against a single-machine reference implementation."""

import copy
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from pixloom.kernels.head import Head, LabelledFeatures
from pixloom.operators.checkpoints import (
    states_to_checkpoints,
    checkpoint_store,
    get_resume_points,
    save_checkpoint,
)
from pixloom.plans import checkpoints, history
from pixloom.plans.scoring import stored_head, load_samples
from pixloom.runtime import create_small_dataframe
from pixloom.sources.tables import SCHEMAS
from pixloom.storage import resolve_uri, make_scratch_path
from pixloom.training import sequential, sessions
from tests import brute_force
from tests.comparing import assert_same_rows, collect_sorted_rows, read_stored_rows


@pytest.fixture(params=["data_dir", "unusual_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_resumable_runs(spark, folder):
    """Yield each resumable run's checkpoint, optimizer, last-layer inputs and labels, plus all runs' learning rates."""
    dataset_ids, features, labels = brute_force.samples(folder)
    hidden = brute_force.forward(brute_force.layers(folder, "best"), features)[-2]
    checkpoints_by_id = {
        row["checkpoint_id"]: row for row in read_stored_rows(folder, "checkpoints")
    }
    dataset_id_by_run = {
        row["run_id"]: row["dataset_id"]
        for row in read_stored_rows(folder, "training_runs")
    }
    learning_rates = {
        (run_id, epoch): lr
        for run_id, epoch, lr in history.cosine_schedule(spark, folder).collect()
    }
    for run in (
        checkpoints.load_scoring_weights(spark, folder)
        .filter("status = 'ok'")
        .collect()
    ):
        checkpoint, mask = (
            checkpoints_by_id[run.checkpoint_id],
            dataset_ids == dataset_id_by_run[run.run_id],
        )
        step, *moments = (checkpoint["optimizer_state"] or {"step": None}).values()
        has_valid_state = (
            step is not None
            and step >= 0
            and all(brute_force.is_finite_list(values, 42) for values in moments)
        )
        epoch = (checkpoint["epoch"] or 0) + 1
        if (
            has_valid_state
            and min(moments[1]) >= 0
            and (run.run_id, epoch) in learning_rates
            and mask.any()
        ):
            tensors = {
                entry["tensor"]: np.reshape(entry["weights"], entry["shape"])
                for entry in checkpoint["model_state"]
            }
            moments = [
                [np.reshape(values[:40], (2, 20)), np.array(values[40:])]
                for values in moments
            ]
            adam = brute_force.Adam(
                [tensors["layer3.weight"], tensors["layer3.bias"]], *moments, step
            )
            yield checkpoint, adam, hidden[mask], labels[mask], learning_rates


def reference_resume_training(spark, folder):
    for checkpoint, adam, inputs, labels, learning_rates in load_resumable_runs(
        spark, folder
    ):
        epoch_key = checkpoint["run_id"], (checkpoint["epoch"] or 0) + 1
        metrics = adam.epoch(inputs, labels, learning_rates[epoch_key])
        yield *epoch_key, learning_rates[epoch_key], adam.step, *metrics


def reference_finish_training(spark, folder):
    for checkpoint, saved_adam, inputs, labels, learning_rates in load_resumable_runs(
        spark, folder
    ):
        run_id = checkpoint["run_id"]
        saved_epoch = checkpoint["epoch"]
        best_acc = checkpoint["best_acc"]
        n_train = int(0.65 * len(labels))
        for session, max_epochs in [(1, 2), (2, None)] if n_train else []:
            adam, start_epoch, n_epochs, session_best_acc, n_bad_epochs = (
                copy.deepcopy(saved_adam),
                (saved_epoch or 0) + 1,
                0,
                -1,
                0,
            )
            while (
                (run_id, start_epoch + n_epochs) in learning_rates
                and n_epochs != max_epochs
                and n_bad_epochs < 7
            ):
                adam.epoch(
                    inputs[:n_train],
                    labels[:n_train],
                    learning_rates[run_id, start_epoch + n_epochs],
                )
                valid_acc = np.mean(
                    brute_force.forward(adam.head, inputs[n_train:])[-1].argmax(axis=1)
                    == labels[n_train:]
                )
                session_best_acc, n_bad_epochs = (
                    (valid_acc, 0)
                    if valid_acc > session_best_acc + 1e-4
                    else (session_best_acc, n_bad_epochs + 1)
                )
                if n_bad_epochs < 7 and valid_acc > (best_acc or 0):
                    rounded = (
                        [np.float32(t).astype(float) for t in ts]
                        for ts in (adam.head, adam.first, adam.second)
                    )
                    saved_adam = brute_force.Adam(*rounded, adam.step)
                    saved_epoch = start_epoch + n_epochs
                    best_acc = float(valid_acc)
                n_epochs += 1
            norm = float(np.linalg.norm(np.concatenate(saved_adam.head, axis=None)))
            yield run_id, session, start_epoch, n_epochs, n_bad_epochs == 7, saved_epoch, best_acc, saved_adam.step, norm


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(0)
    head = Head.random((4, 6, 5, 3), seed=1)
    batch = LabelledFeatures(
        rng.normal(size=(9, 4)), rng.integers(0, 3, 9), rng.random(9)
    )
    perturbations = 1e-6 * np.eye(head.parameters.size)
    loss_plus, loss_minus = (
        head.with_parameters(head.parameters + sign * perturbations).gradient(batch)[1]
        for sign in (1, -1)
    )
    np.testing.assert_allclose(
        head.gradient(batch)[0], (loss_plus - loss_minus) / 2e-6, atol=1e-7
    )


def test_large_dataset_trains_over_multiple_rounds_in_custom_order(spark):
    rng = np.random.default_rng(0)
    head = Head.random((5, 4, 3), seed=1)
    dataset_ids = np.repeat([1, 2, 3], [45, 16, 3])
    labels = rng.integers(0, 3, 64)
    features = rng.random((64, 5), np.float32)
    samples = create_small_dataframe(
        spark,
        zip(range(64), dataset_ids, labels, features, strict=True),
        SCHEMAS["sample_features"],
    )
    with_sort_key = samples.withColumn("place", -col("sample_id"))
    trained = sequential.train_epoch(
        with_sort_key, head, ["place"], lr=0.1, batch_size=4, batches_per_turn=4
    ).collect()
    assert len(trained) == 3
    state_dir = max(
        Path(resolve_uri(make_scratch_path(spark, "any"))[1]).parent.glob("turns-*"),
        key=lambda path: path.stat().st_mtime,
    )
    intermediate_states = spark.read.parquet(f"{state_dir}/*").select(
        "dataset_id", "n_rows"
    )
    assert collect_sorted_rows(intermediate_states) == [(1, 16), (1, 32)]
    for row in trained:
        adam = brute_force.Adam(list(head.tensors().values()))
        mask = dataset_ids == row.dataset_id
        metrics = adam.epoch(
            features[mask][::-1], labels[mask][::-1], 0.1, batch_size=4
        )
        assert (
            row.step,
            row.train_loss,
            row.train_acc,
            row.change_norm,
        ) == pytest.approx((adam.step, *metrics))
        for name, tensors in {
            "parameters": adam.head,
            "exp_avg": adam.first,
            "exp_avg_sq": adam.second,
        }.items():
            np.testing.assert_allclose(
                row[name], np.concatenate(tensors, axis=None), atol=1e-9
            )


def test_second_epoch_continues_from_previous_state(spark):
    head = Head.random((2, 3, 2), seed=1)
    features = np.eye(2, dtype=np.float32)
    labels = np.arange(2)
    rows = [
        (2 * dataset_id + n, dataset_id, labels[n], features[n])
        for dataset_id in (1, 2)
        for n in (0, 1)
    ]
    samples = create_small_dataframe(spark, rows, SCHEMAS["sample_features"])
    first_epoch = sequential.train_epoch(samples.filter("dataset_id = 2"), head)
    second_epoch = (
        sequential.train_epoch(samples, head, previous=first_epoch)
        .orderBy("dataset_id")
        .collect()
    )
    assert [row.step for row in second_epoch] == [1, 2]
    adam = brute_force.Adam(list(head.tensors().values()))
    for row in second_epoch:
        adam.epoch(features, labels, 0.003)
        np.testing.assert_allclose(
            row.parameters, np.concatenate(adam.head, axis=None), atol=1e-12
        )


def test_resume_matches_reference_with_small_run_groups_and_rounds(spark, unusual_dir):
    head = stored_head(spark, unusual_dir)
    resume_points = get_resume_points(
        *checkpoints.read_checkpoints_and_runs(spark, unusual_dir)
    )
    samples = load_samples(spark, unusual_dir, head)
    trained = sequential.resume_training(
        samples, resume_points, head, batches_per_turn=2, runs_per_team=3
    )
    metrics = trained.select(
        "run_id", "epoch", "lr", "step", "train_loss", "train_acc", "change_norm"
    )
    assert_same_rows(metrics, reference_resume_training(spark, unusual_dir))


def test_train_epoch_uses_custom_class_weights(spark):
    head = Head.random((2, 3, 2), seed=1)
    features = np.eye(2, dtype=np.float32)
    labels = np.arange(2)
    samples = create_small_dataframe(
        spark,
        [(n, 1, labels[n], features[n]) for n in (0, 1)],
        SCHEMAS["sample_features"],
    )
    row = sequential.train_epoch(
        samples, head, class_weights={0: 9, 1: 1}, with_state=False
    ).first()
    loss, _, _ = brute_force.backward(
        list(head.tensors().values()), features, labels, np.array([9.0, 1.0])
    )
    assert row.train_loss == pytest.approx(loss) and "parameters" not in row


def test_resumed_epoch_round_trips_through_checkpoint_store(spark, small_dir, tmp_path):
    (checkpoints_df, runs_df), head = checkpoints.read_checkpoints_and_runs(
        spark, small_dir
    ), stored_head(spark, small_dir)
    trained = sequential.resume_training(
        load_samples(spark, small_dir, head),
        get_resume_points(checkpoints_df, runs_df),
        head,
    )
    store = checkpoint_store(spark, str(tmp_path))
    save_checkpoint(store, checkpoints_df.union(states_to_checkpoints(trained)))
    expected = {row.run_id: row for row in trained.collect()}
    resume_points = (
        get_resume_points(store.read(), runs_df)
        .filter(col("run_id").isin(*expected))
        .collect()
    )
    assert len(resume_points) == len(expected) > 0
    for row in resume_points:
        saved_state = expected[row.run_id]
        assert (row.epoch, row.step) == (saved_state.epoch + 1, saved_state.step)
        np.testing.assert_allclose(
            [row[name] for name in sequential.STATE_VECTOR_COLUMNS],
            [saved_state[n] for n in sequential.STATE_VECTOR_COLUMNS],
            1e-6,
        )


def test_session_matches_reference_over_multiple_rounds(spark, unusual_dir, tmp_path):
    (checkpoints_df, runs_df), head = checkpoints.read_checkpoints_and_runs(
        spark, unusual_dir
    ), stored_head(spark, unusual_dir)
    save_checkpoint(store := checkpoint_store(spark, str(tmp_path)), checkpoints_df)
    results = sessions.SessionTrainer(
        load_samples(spark, unusual_dir, head), head, batches_per_turn=1
    ).run(store, runs_df, 2)
    actual = results.join(store.read(), "run_id").select(
        *results.columns, "epoch", "best_acc", "optimizer_state.step"
    )
    assert_same_rows(
        actual,
        [
            (row[0], *row[3:8])
            for row in reference_finish_training(spark, unusual_dir)
            if row[1] == 1
        ],
    )
