"""Test the contents of exported files and the rejection of invalid submissions."""

import csv
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from pixloom import defaults
from pixloom.operators import submissions
from pixloom.quality import DataQualityError
from pixloom.runtime import create_small_dataframe
from pixloom.sources.tables import SCHEMAS, read_table
from tests.comparing import get_executed_plan, collect_sorted_rows

NOON = datetime(2025, 3, 9, 12, 0, 5)


def make_predictions_df(spark, job_id, *records, at=NOON):
    rows = [
        (job_id, "/photos/test", seq, file_id, prediction, at)
        for seq, (file_id, prediction) in enumerate(records)
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["predictions"])


def read_folder_contents(folder):
    return {
        path.name: path.read_text("utf-8")
        for path in sorted(folder.rglob("*"))
        if path.is_file()
    }


def test_export_sorts_quotes_reports_and_overwrites(spark, tmp_path, caplog):
    numeric_ids_df = make_predictions_df(spark, 1, ("10", 1), ("2", 0), ("007", 1))
    string_ids_df = make_predictions_df(spark, 2, ("10", 1), (' é, "x"', 0), (None, 1))
    unmapped_df = make_predictions_df(spark, 3, ("1", 0), ("2", 2))
    export = submissions.write_predictions(
        numeric_ids_df.union(string_ids_df).union(unmapped_df), str(tmp_path)
    )
    assert list(read_folder_contents(tmp_path).values()) == [
        "id,label\n2,0\n7,1\n10,1\n",
        'id,label\n10,1\n" é, ""x""",0\n,1\n',
    ]
    file_stats = export.files.select("job_id", "n_lines", "label_counts")
    assert collect_sorted_rows(file_stats) == [
        (1, 3, {0: 1, 1: 2}),
        (2, 3, {0: 1, 1: 2}),
    ]
    assert "submissions refused for an unmapped class: 1" in caplog.text

    second_export = submissions.write_predictions(
        make_predictions_df(spark, 1, ("5", 0)), str(tmp_path), defaults.CLASS_NAMES
    )
    assert len(read_folder_contents(tmp_path)) == 2
    assert collect_sorted_rows(
        second_export.read().select("job_id", "id", "label")
    ) == [(1, "5", "cat")]


def test_second_export_in_same_minute_overwrites_first(spark, tmp_path):
    earlier_df = make_predictions_df(spark, 2, ("2", 0), at=NOON.replace(hour=2))
    submissions.export_versioned(
        make_predictions_df(spark, 1, ("1", 0)).union(earlier_df), str(tmp_path)
    )
    submissions.export_versioned(
        make_predictions_df(spark, 3, ("3", 1), at=NOON.replace(second=59)),
        str(tmp_path),
    )
    assert read_folder_contents(tmp_path) == {
        "submission_202503090200.csv": "id,label\n2,0\n",
        "submission_202503091200.csv": "id,label\n3,1\n",
    }


def test_only_multiline_csv_is_read_in_single_partition(spark, tmp_path, settings_of):
    settings_of("spark.sql.files.maxPartitionBytes", "2k")
    single_line_df = make_predictions_df(spark, 1, *((str(i), 0) for i in range(1000)))
    export = submissions.write_predictions(
        single_line_df.union(make_predictions_df(spark, 2, ("a\nb", 1), ("c", 0))),
        str(tmp_path),
    )
    partition_counts = (
        export.read()
        .groupBy("job_id", spark_partition_id())
        .count()
        .groupBy("job_id")
        .count()
    )
    assert [
        n_partitions > 1 for _, n_partitions in collect_sorted_rows(partition_counts)
    ] == [True, False]
    assert collect_sorted_rows(
        export.read_numbered().filter("job_id = 2").select("line_no", "id")
    ) == [(1, "a\nb"), (2, "c")]


def test_submission_can_be_split_into_ordered_part_files(spark, tmp_path):
    predictions = make_predictions_df(
        spark, 1, *((str(i), i % 2) for i in reversed(range(300)))
    )
    export = submissions.write_predictions(
        predictions, str(tmp_path), lines_per_part=128
    )
    parts = [text.splitlines() for text in read_folder_contents(tmp_path).values()]
    assert [(len(lines), *lines[:2]) for lines in parts] == [
        (129, "id,label", "0,0"),
        (129, "id,label", "128,0"),
        (45, "id,label", "256,0"),
    ]
    assert export.read().count() == 300


def test_strict_mode_fails_before_anything_is_written(spark, tmp_path):
    predictions = make_predictions_df(spark, 1, ("1", 0), ("2", 2))
    with pytest.raises(DataQualityError, match="unmapped"):
        submissions.map_labels(predictions, strict=True)
    with pytest.raises(DataQualityError, match="refused"):
        submissions.write_predictions(predictions, str(tmp_path), strict=True)
    image_counts = create_small_dataframe(
        spark, [("/photos/test", 3)], "folder STRING, n_images BIGINT"
    )
    with pytest.raises(DataQualityError, match="disagree"):
        submissions.reconcile_counts(predictions, image_counts, strict=True)
    assert not read_folder_contents(tmp_path)


def test_preview_limit_is_applied_before_shuffle(spark, small_dir):
    preview = submissions.preview_predictions(
        read_table(spark, small_dir, "predictions")
    )
    assert "row_number(), 10, Partial" in get_executed_plan(preview)
