"""Tests for balanced and subsampled class weights and the label validation that precedes them."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from pixloom.operators import class_weights, manifest
from pixloom.plans import datasets, labels
from pixloom.quality import DataQualityError
from pixloom.sources.tables import read_table
from tests.comparing import (
    assert_plausible_count,
    get_executed_plan,
    collect_sorted_rows,
    read_stored_rows,
)


def test_labels_are_derived_from_filename_prefixes(spark):
    names = [
        "cat.1.jpg",
        "Cat.2.jpeg",
        "cattle.png",
        "bird.3.png",
        "_cat.4.png",
        "dog.4.JPG",
    ]
    images_df = manifest.filter_extensions(
        spark.createDataFrame([(f"/cat/{name}",) for name in names], "path STRING")
    )
    assert [row.label for row in manifest.label_from_name(images_df).collect()] == [
        0,
        0,
        0,
        1,
        1,
    ]
    multiclass_df = manifest.label_from_name(
        images_df, prefixes={"Cattle": 5, "cat": 0, "bird": 2}, other=9
    )
    assert [row.label for row in multiclass_df.collect()] == [0, 0, 5, 2, 9]
    assert {
        row.label
        for row in manifest.label_from_name(images_df, labelled=False).collect()
    } == {-1}


def test_label_count_does_not_read_image_bytes(spark, small_dir):
    plan = get_executed_plan(
        manifest.count_folder_labels(read_table(spark, small_dir, "image_files"))
    )
    assert "ReadSchema: struct<path:string,folder:string>" in plan


def test_balanced_weights_use_inverse_class_frequency(spark):
    df = spark.createDataFrame([(0,), (0,), (1,)], "label INT")
    assert collect_sorted_rows(class_weights.class_weights_balanced(df)) == [
        (0, 2, 0.75),
        (1, 1, 1.5),
    ]


def test_subsample_weights_are_exact_when_all_rows_are_sampled(spark, data_dir):
    counts = dict(collect_sorted_rows(datasets.label_histogram(spark, data_dir)))
    total = sum(counts.values())
    expected = [
        (label, total, count, total / (2 * count)) for label, count in counts.items()
    ]
    assert (
        collect_sorted_rows(datasets.class_weights_subsample(spark, data_dir))
        == expected
    )


def test_subsample_estimates_class_weights(spark):
    df = spark.range(50_000).withColumn("label", (col("id") < 10_000).cast("int"))
    majority, minority = collect_sorted_rows(
        class_weights.class_weights_subsample(df, ["id"])
    )
    assert majority[2] + minority[2] == majority[1] == 10_000
    assert_plausible_count(minority[2], 10_000, 0.2)
    assert minority[3] == 10_000 / (2 * minority[2])


def test_all_weights_are_null_when_sample_misses_a_class(spark, caplog):
    df = spark.range(3).withColumn("label", col("id"))
    assert {
        row.weight
        for row in class_weights.class_weights_subsample(df, ["id"], 2).collect()
    } == {None}
    assert "classes missing from the sample: 1" in caplog.text
    with pytest.raises(DataQualityError):
        class_weights.class_weights_subsample(df, ["id"], 2, strict=True)


@pytest.mark.parametrize("tables", ["data_dir", "unusual_dir"])
def test_class_weights_follow_run_config(spark, request, tables, caplog):
    folder = request.getfixturevalue(tables)
    counts_by_run = defaultdict(Counter)
    results_by_run = defaultdict(list)
    for batch in {
        (row["run_id"], row["batch_no"]): row
        for row in read_stored_rows(folder, "label_batches")
    }.values():
        counts_by_run[batch["run_id"]].update(
            label for label in batch["labels"] or [] if label is not None
        )
    for row in labels.run_class_weights(spark, folder).collect():
        results_by_run[row.run_id].append(row)

    for run in read_stored_rows(folder, "training_runs"):
        label_counts, rows = counts_by_run[run["run_id"]], results_by_run.pop(
            run["run_id"], []
        )
        assert {row.label: row.n_label for row in rows} == label_counts
        max_samples = (
            10_000 if run["max_samples"] is None else max(run["max_samples"], 0)
        )
        n_used = (
            min(max_samples, label_counts.total())
            if run["weight_mode"] == "subsample"
            else label_counts.total()
        )
        for row in rows:
            assert row.contiguous == (
                sorted(label_counts) == list(range(len(label_counts)))
            )
            if run["num_classes"] not in (None, len(label_counts)):
                assert row.status == "class_count"
            elif run["weight_mode"] not in (None, "balanced", "subsample"):
                assert row.status == "bad_mode"
            elif row.status != "ok":
                assert row.status == "class_missing" and n_used < label_counts.total()
            else:
                assert sum(class_row.n_used for class_row in rows) == n_used
                assert_plausible_count(
                    row.n_used, n_used, row.n_label / label_counts.total()
                )
                assert row.weight == pytest.approx(
                    n_used / (len(label_counts) * row.n_used)
                )
            assert (row.n_used is None) == (row.weight is None) == (row.status != "ok")
    assert not results_by_run
    assert "runs whose labels have gaps" in caplog.text
    assert "runs refused class weights" in caplog.text


def test_strict_mode_raises_on_rejected_runs_and_missing_weights(spark, unusual_dir):
    batches_df, runs_df = (
        read_table(spark, unusual_dir, name)
        for name in ("label_batches", "training_runs")
    )
    with pytest.raises(DataQualityError, match="another number of classes"):
        class_weights.check_label_domain(batches_df, runs_df, strict=True)
    with pytest.raises(DataQualityError, match="refused"):
        class_weights.run_class_weights(batches_df, runs_df, strict=True)
    with pytest.raises(DataQualityError, match="without a weight"):
        class_weights.attach_class_weights(
            read_table(spark, unusual_dir, "batch_outputs"), runs_df, strict=True
        )


def test_attach_class_weights_avoids_column_name_collisions_on_large_tables(
    spark, as_if_large
):
    colliding_cols = ["_salt", "_salts", "loss_weights"]
    df = spark.range(4).selectExpr(
        "1L run_id", "0 epoch", "id batch_no", "int(id % 2) label"
    )
    df = df.withColumns(dict.fromkeys(colliding_cols, -col("batch_no")))
    weighted_df = class_weights.attach_class_weights(
        df, spark.sql("SELECT 1L run_id, array(0.5D, 2D) loss_weights")
    )
    assert weighted_df.columns == [*df.columns, "status", "weight"]
    expected = [(n, -n, -n, -n, (0.5, 2)[n % 2]) for n in range(4)]
    assert (
        collect_sorted_rows(weighted_df.select("batch_no", *colliding_cols, "weight"))
        == expected
    )
