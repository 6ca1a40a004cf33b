"""Check features, predictions and validation metrics against reference implementations."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from pixloom.functions.logits import hinge
from pixloom.kernels.head import Head
from pixloom.operators import scoring, tuned_layers
from pixloom.operators.checkpoints import load_scoring_weights
from pixloom.operators.feature_table import FeatureTable
from pixloom.plans import scoring as queries
from pixloom.plans import scoring_sql
from pixloom.plans.checkpoints import read_checkpoints_and_runs
from pixloom.quality import DataQualityError
from pixloom.runtime import create_small_dataframe
from pixloom.sources import models
from pixloom.sources.tables import SCHEMAS, read_table
from pixloom.storage import list_names, write_table
from tests import brute_force, pictures
from tests.comparing import (
    assert_matches_sql,
    assert_plausible_count,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("tables", ["small_dir", "unusual_dir"])
def test_image_features_and_predictions_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    backbone = brute_force.model(folder, "backbone")
    head = brute_force.layers(folder, "best")
    expected = {
        key: brute_force.features(image, backbone)
        for key, image in brute_force.load_images(folder).items()
    }

    features_df = queries.extract_features(spark, folder)
    for row in features_df.collect():
        np.testing.assert_allclose(row.features, expected[row.image_id], atol=1e-5)
    expected_stats = [
        (key, values.sum(), values.max(), values @ np.arange(1, 513))
        for key, values in expected.items()
    ]
    assert_same_rows(features_df.drop("features"), expected_stats, 1e-6)
    expected_classes = [
        (key, brute_force.forward(head, values)[-1].argmax())
        for key, values in expected.items()
    ]
    assert_same_rows(queries.predict_with_ids(spark, folder), expected_classes)


def test_head_is_applied_once_without_shuffle(spark, small_dir):
    plan = get_executed_plan(queries.head_logits(spark, small_dir))
    assert plan.count("apply_head") == 1 and "Exchange" not in plan


def test_checkpoint_validation_matches_sql_with_row_blocks_and_run_groups(
    spark, unusual_dir
):
    head = queries.stored_head(spark, unusual_dir)
    weights = load_scoring_weights(*read_checkpoints_and_runs(spark, unusual_dir))
    samples = queries.load_samples(spark, unusual_dir, head)
    metrics = tuned_layers.validate_checkpoints(
        samples, weights, head, rows_per_block=16, runs_per_team=2
    )
    assert_matches_sql(metrics, scoring_sql.CHECKPOINT_VALIDATION_SQL, unusual_dir)


@pytest.mark.parametrize("tables", ["data_dir", "unusual_dir"])
def test_sampled_accuracy_estimates_true_accuracy(spark, request, tables):
    folder = request.getfixturevalue(tables)
    dataset_ids, features, labels = brute_force.samples(folder)
    correct = (
        brute_force.forward(brute_force.layers(folder, "best"), features)[-1].argmax(
            axis=1
        )
        == labels
    )
    rows = collect_sorted_rows(queries.estimate_accuracy_from_sample(spark, folder))
    assert [row[0] for row in rows] == sorted(set(dataset_ids))
    for dataset_id, n_rows, n_sampled, n_correct, accuracy in rows:
        dataset_correct = correct[dataset_ids == dataset_id]
        assert (n_rows, n_sampled, accuracy) == (
            len(dataset_correct),
            min(100, len(dataset_correct)),
            n_correct / n_sampled,
        )
        assert_plausible_count(n_correct, n_sampled, dataset_correct.mean())
        assert n_sampled < n_rows or n_correct == dataset_correct.sum()


def test_validation_uses_custom_weights_and_loss(spark):
    identity = Head.from_layers([(np.eye(2), np.zeros(2))])
    rows = [(0, 0, [2, 0]), (1, 1, [1, 0]), (2, 0, [0, 0])]
    samples = create_small_dataframe(
        spark, rows, "sample_id INT, label INT, features ARRAY<FLOAT>"
    )
    weights = create_small_dataframe(
        spark, [(0, 1.0), (1, 3.0)], "label INT, weight DOUBLE"
    )
    metrics = scoring.validate_epoch(
        samples, {"identity": identity}, batch_size=2, weights=weights, loss=hinge
    )
    assert_same_rows(metrics, [("identity", 3, 2, (2 * (3 * 2 / 4) + 1) / 3, 2 / 3)])


def test_row_count_mismatch_and_missing_or_incomplete_models_raise(spark, small_dir):
    with pytest.raises(DataQualityError, match="4 rows went into scoring"):
        scoring.check_counts(spark.range(3), 4, ["id"])
    params = read_table(spark, small_dir, "model_params")
    with pytest.raises(models.MissingModelError):
        models.load_head(params, "unknown")
    with pytest.raises(ValueError, match="not the tensors of a head"):
        models.load_head(params.filter(col("tensor") != "layer2.bias"), "best")


def test_feature_table_processes_only_new_and_changed_files(spark, tmp_path):
    def make_files_df(**entries):
        rows = [
            (f"/p/train/{name}.png", "/p/train", *entry)
            for name, entry in entries.items()
        ]
        return create_small_dataframe(spark, rows, SCHEMAS["image_files"])

    def read_entries():
        return {
            row.path[9:-4]: (row.load_no, row.features[0] > 0)
            for row in table.read().collect()
        }

    dark, light = (
        pictures.encode_png(np.full((2, 2, 3), level, np.uint8)) for level in (0, 255)
    )
    monday = datetime(2025, 3, 3)
    friday = datetime(2025, 3, 7)
    table = FeatureTable(
        spark, str(tmp_path / "features"), lambda tensors: tensors.mean(axis=(2, 3))
    )
    table.refresh(
        make_files_df(
            same=(monday, dark),
            undated=(None, dark),
            changed=(monday, dark),
            spoilt=(monday, dark),
        ),
        1,
    )

    updated_files = make_files_df(
        same=(monday, light),
        undated=(None, light),
        changed=(friday, light),
        spoilt=(friday, b""),
        new=(None, light),
    )
    table.refresh(updated_files, 2, str(tmp_path / "quarantine"))
    assert read_entries() == {
        "same": (1, False),
        "undated": (1, False),
        "changed": (2, True),
        "new": (2, True),
    }

    names_before = list_names(table.table.path)
    table.refresh(updated_files, 3, str(tmp_path / "quarantine"))
    assert list_names(table.table.path) == names_before
    assert [
        row.path for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    ] == ["/p/train/spoilt.png"]

    table.forget_missing(make_files_df(new=(None, light)))
    assert read_entries() == {"new": (2, True)}


def test_feature_table_opens_only_changed_files_from_listing(spark, tmp_path):
    def make_listing_df(*names):
        rows = [(f"p/train/{name}.png", "p/train", None, None) for name in names]
        return create_small_dataframe(spark, rows, SCHEMAS["folder_entries"])

    table = FeatureTable(
        spark, str(tmp_path / "features"), lambda tensors: tensors.mean(axis=(2, 3))
    )
    (folder := tmp_path / "p/train").mkdir(parents=True)
    (folder / "cat.png").write_bytes(
        pictures.encode_png(pictures.make_noise_image(2, 2))
    )
    table.refresh(make_listing_df("cat"), 1, root=str(tmp_path))
    (folder / "cat.png").rename(folder / "dog.png")
    table.refresh(make_listing_df("cat", "dog"), 2, root=str(tmp_path))
    assert collect_sorted_rows(table.read().select("label", "load_no")) == [
        (0, 1),
        (1, 2),
    ]
