"""Queries on the raw output of scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, substring_index

from pixloom import defaults
from pixloom.operators import submissions
from pixloom.operators.manifest import images_per_folder
from pixloom.operators.submissions import ROW_KEY, SUBMISSION_KEY
from pixloom.plans.loads import CUTOVER, is_before_cutover
from pixloom.sources.tables import read_table
from pixloom.storage import make_scratch_path


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each prediction to its output label and class name, or to null if the class is unmapped."""
    predictions = (
        _read_predictions(spark, data_dir)
        .select(*ROW_KEY, "file_id", "prediction")
        .distinct()
    )
    labelled = submissions.map_labels(
        submissions.map_labels(predictions), defaults.CLASS_NAMES, "label_name"
    )
    return labelled.select(
        *ROW_KEY,
        "file_id",
        col("label").isNotNull().alias("mapped"),
        "label",
        "label_name",
    )


def coerce_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast a submission's ids to numbers if they are all integers; otherwise keep them as strings."""
    return submissions.coerce_ids(_read_predictions(spark, data_dir)).select(
        *ROW_KEY, "is_numeric", "id_number", "id_text"
    )


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of each submission in export order."""
    lines = submissions.sort_predictions(_read_predictions(spark, data_dir))
    return lines.select(*SUBMISSION_KEY, "line_no", "id", "prediction")


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten lines of each submission in export order."""
    return submissions.preview_predictions(_read_predictions(spark, data_dir))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of predicted classes per submission."""
    return submissions.prediction_distribution(_read_predictions(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each job's id and prediction counts against the image count of its folder."""
    image_counts = images_per_folder(read_table(spark, data_dir, "folder_entries"))
    return submissions.reconcile_counts(
        _read_predictions(spark, data_dir), image_counts
    )


def profile_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each submission's id type, null count, id range and distinct labels."""
    return submissions.profile_predictions(_read_predictions(spark, data_dir))


def write_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV file per valid submission, by default to scratch space, and read the lines back."""
    output_dir = output_dir or make_scratch_path(spark, "submissions")
    export = submissions.write_predictions(
        _read_predictions(spark, data_dir), output_dir
    )
    return export.read_numbered().select(*SUBMISSION_KEY, "line_no", "id", "label")


def export_versioned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write timestamped CSV files, by default to scratch space, and count the lines in each file."""
    output_dir = output_dir or make_scratch_path(spark, "exports")
    export = submissions.export_versioned(
        _read_predictions(spark, data_dir), output_dir
    )
    return (
        export.read()
        .groupBy(
            "folder", substring_index("file", "/", -1).alias("file_name"), "job_id"
        )
        .agg(count("*").alias("n_lines"), count_if(col("label") == 1).alias("n_ones"))
    )


def upsert_latest_predictions(
    spark: SparkSession, data_dir: str, cutover: str = CUTOVER
) -> DataFrame:
    """Upsert the predictions into a new latest-label table in two batches split at ``cutover``, and read it back."""
    predictions = _read_predictions(spark, data_dir)
    is_backfill = is_before_cutover("scored_at", cutover)
    table = submissions.latest_label_table(spark, make_scratch_path(spark, "labels"))
    quarantine_dir = make_scratch_path(spark, "quarantine")
    for batch_df in (predictions.filter(is_backfill), predictions.filter(~is_backfill)):
        submissions.upsert_latest_predictions(table, batch_df, quarantine_dir)
    return table.read().select("folder", "file_id", "label", "job_id")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")
