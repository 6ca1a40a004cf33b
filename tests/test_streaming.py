"""Test that streaming jobs handle late data, duplicates, restarts and failures."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from pixloom.kernels.head import Head
from pixloom.runtime import create_small_dataframe
from pixloom.sources.keyed_table import KeyedTable
from pixloom.sources.tables import stream_table
from pixloom.streaming import images, runs
from pixloom.streaming.sinks import SinkConfig
from tests import pictures
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.unusual_tables import write_tables

EARLY = datetime(2025, 3, 9, 2, 30)
LATE = datetime(2025, 3, 30, 23, 59, 59)


@pytest.fixture
def target(tmp_path):
    return SinkConfig(str(tmp_path / "table"), str(tmp_path / "state"))


@pytest.fixture
def feed(spark, tmp_path, target):
    """Return a function that appends source rows and runs a job until all available data is processed."""
    source_dir = tmp_path / "inbox"

    def append_and_run(table, rows, job, *args):
        batch_dir = source_dir / str(len(list(source_dir.glob("*"))))
        batch_dir.mkdir(parents=True)
        write_tables(batch_dir, {table: rows})
        job(
            stream_table(spark, str(source_dir), table), *args, target
        ).awaitTermination()

    return append_and_run


def test_manifest_appends_only_new_images(spark, feed, target):
    first_batch = [
        ("/a/train/Cat.1.jpg", "/a/train", LATE, 1),
        ("/a/x.jpg", "/a", LATE, 1),
    ]
    feed("folder_entries", first_batch, images.stream_manifest)
    feed(
        "folder_entries",
        [("/a/test/7.png", "/a/test", None, None)],
        images.stream_manifest,
    )
    assert collect_sorted_rows(
        images.read_manifest(spark, target.table).select("id", "label")
    ) == [("7", -1), ("Cat.1", 0)]


def test_scoring_continues_after_undecodable_file(spark, feed, target):
    model = lambda tensors: tensors.mean(axis=(2, 3)), Head.from_layers(
        [(np.eye(3)[::2], np.zeros(2))]
    )
    contents = (
        pictures.encode_png(pictures.make_tinted_image(0, 0)),
        None,
        pictures.encode_png(pictures.make_tinted_image(1, 1)),
    )
    files = [
        (f"/a/test/{i}.png", "/a/test", None, content)
        for i, content in enumerate(contents)
    ]
    feed("image_files", files[:2], images.stream_score_images, *model)
    feed("image_files", files[2:], images.stream_score_images, *model)
    scored_images = images.read_scored_images(spark, target.table).drop("path")
    assert collect_sorted_rows(scored_images) == [
        ("0", 0, None, True),
        ("1", None, "empty file", False),
        ("2", 1, None, True),
    ]


def test_class_weights_count_each_batch_exactly_once_after_crash(
    spark, feed, target, monkeypatch
):
    upsert = KeyedTable.upsert

    def upsert_and_crash(table, rows):
        upsert(table, rows)
        raise RuntimeError("lost before the portion was marked as done")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        feed(
            "label_batches",
            [(1, 0, [0, 0, None]), (2, 0, [5])],
            runs.stream_class_weights,
        )
    feed(
        "label_batches", [(1, 0, [0, 0, None]), (1, 1, [1])], runs.stream_class_weights
    )
    weights = runs.class_weight_table(spark, target.table).read()
    assert collect_sorted_rows(weights) == [
        (1, 0, 2, 0.75),
        (1, 1, 1, 1.5),
        (2, 5, 1, 1.0),
    ]


def test_epoch_metrics_include_batch_rows_arriving_days_late(spark, feed, target):
    settings = create_small_dataframe(
        spark, [(1, [0.75, 1.5])], "run_id BIGINT, loss_weights ARRAY<DOUBLE>"
    )
    samples = (
        (0, 0, 0, [2, 0], LATE),
        (1, 2, 0, [0, 0], LATE),
        (0, 1, 1, [1, 0], EARLY),
        (0, 3, 1, None, EARLY),
    )
    rows = [(1, 0, "valid", *sample) for sample in samples]
    table = runs.epoch_metric_table(spark, target.table)
    feed("batch_outputs", rows[:2], runs.stream_epoch_metrics, settings)
    assert_same_rows(
        table.read(), [(1, 0, "valid", 2, 1.0, (0.126928 + math.log(2)) / 2)], 1e-6
    )
    feed("batch_outputs", [rows[0], *rows[2:]], runs.stream_epoch_metrics, settings)
    assert_same_rows(table.read(), [(1, 0, "valid", 3, 2 / 3, 0.842927)], 1e-6)


def test_late_epoch_reverts_early_stopping_decision(spark, feed, target):
    settings_schema = "run_id BIGINT, stop_mode STRING, patience INT, min_delta DOUBLE"
    settings = create_small_dataframe(spark, [(1, None, 2, None)], settings_schema)
    rows = [
        (1, 0, epoch, None, None, None, score, EARLY)
        for epoch, score in enumerate([0.5, 0.4, 0.9, 0.4])
    ]
    table = runs.stop_decision_table(spark, target.table)
    feed(
        "epoch_history",
        [rows[3], rows[0], rows[1], rows[1]],
        runs.stream_early_stopping,
        settings,
    )
    assert collect_sorted_rows(table.read()) == [(1, 0, "stopped", 0, 0.5, 2, 3)]
    feed("epoch_history", rows[2:], runs.stream_early_stopping, settings)
    assert collect_sorted_rows(table.read()) == [(1, 0, "running", 2, 0.9, 1, None)]


def test_late_older_checkpoint_does_not_overwrite_current(spark, feed, target):
    newer = (1, 7, LATE, 2, 0.5, [("w", [1], [0.25])], None, (2, 0.1))
    older = (2, 7, EARLY, 9, 0.9, None, None, None)
    feed("checkpoints", [newer], runs.stream_current_checkpoint)
    feed("checkpoints", [older, newer, older], runs.stream_current_checkpoint)
    assert collect_sorted_rows(
        runs.current_checkpoint_table(spark, target.table).read()
    ) == [(*newer, 2)]


def test_late_prediction_updates_hourly_class_distribution(spark, feed, target):
    rows = [
        (1, "/a", seq, None, *row)
        for seq, row in enumerate([(0, EARLY), (0, LATE), (7, EARLY), (None, EARLY)])
    ]
    feed("predictions", rows[:2], images.stream_prediction_distribution)
    feed("predictions", rows, images.stream_prediction_distribution)
    expected = [
        ("2025-03-09 02:00", 0, 1, 0.5),
        ("2025-03-09 02:00", 7, 1, 0.5),
        ("2025-03-30 23:00", 0, 1, 1.0),
    ]
    assert (
        collect_sorted_rows(images.hourly_class_table(spark, target.table).read())
        == expected
    )
