"""Queries on the image archive's file listing: manifests, sizes, splits and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    struct,
    when,
)

from pixloom import defaults
from pixloom.functions.names import is_labelled_folder
from pixloom.operators import class_weights, manifest, sampling
from pixloom.sources.tables import read_table
from pixloom.storage import make_scratch_path, write_table

_KEY = ["path"]
_EPOCHS = (0, 1, 2)


def filter_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries in any folder that have an image file extension."""
    return manifest.filter_extensions(_read_entries(spark, data_dir))


def id_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file name and id of every entry, including non-images."""
    return manifest.id_from_path(_read_entries(spark, data_dir)).drop("folder")


def label_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each image's label from its file name, using -1 outside the labelled folders."""
    is_labelled = is_labelled_folder(col("folder"))
    return manifest.label_from_name(
        filter_extensions(spark, data_dir), is_labelled
    ).drop("folder")


def build_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the image manifest with ids and labels (to a scratch path by default) and read it back."""
    images = manifest.build_manifest(_read_entries(spark, data_dir))
    return write_table(images, output_dir or make_scratch_path(spark, "manifest"))


def count_folder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images per class in each labelled folder."""
    return manifest.count_folder_labels(_read_entries(spark, data_dir))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images per class across all labelled folders."""
    return class_weights.label_histogram(
        _read_labelled_images(spark, data_dir), name="n_images"
    )


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image count, split sizes and batch count for each folder."""
    return manifest.dataset_size(_read_entries(spark, data_dir))


def take_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the image at each requested index of a folder, ordered by path."""
    requests = read_table(spark, data_dir, "index_requests")
    results = sampling.take_by_index(
        filter_extensions(spark, data_dir), requests, _KEY, ["folder"]
    )
    return results.select("request_id", "found", "position", "path")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each folder's images in path order, using the validation batch size if labelled, else the scoring size."""
    images = manifest.build_manifest(_read_entries(spark, data_dir)).select(
        "path", "folder"
    )
    batch_size = when(is_labelled_folder(col("folder")), defaults.BATCH_SIZE).otherwise(
        defaults.SCORING_BATCH_SIZE
    )
    return sampling.assign_batches(images, _KEY, batch_size, ["folder"])


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 65% of the labelled images to training and the rest to validation."""
    return sampling.split_exact(_read_labelled_images(spark, data_dir), _KEY)


def split_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's training and validation counts from ``split_exact``, and its training weight."""
    return class_weights.split_class_weights(split_exact(spark, data_dir))


def class_weights_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the class weights of all labelled images from a sample of 10,000."""
    return class_weights.class_weights_subsample(
        _read_labelled_images(spark, data_dir), _KEY
    )


def shuffle_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffled position of every labelled image in each of the first three epochs."""
    return sampling.shuffle_epoch(
        _read_labelled_images(spark, data_dir), _KEY, _EPOCHS
    ).select("epoch", "path", "position")


def epoch_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation batches of the first three epochs, with their ordered image paths."""
    batch_assignments = sampling.plan_epoch_batches(
        split_exact(spark, data_dir), _KEY, _EPOCHS
    )
    return batch_assignments.groupBy("epoch", "split", "batch_no").agg(
        count("*").cast("int").alias("n_rows"),
        count_if(col("label") == 1).cast("int").alias("n_ones"),
        sort_array(collect_list(struct("position", "path")))["path"].alias("paths"),
    )


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "folder_entries").select("path", "folder")


def _read_labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.labelled_images(_read_entries(spark, data_dir)).select(
        "path", "label"
    )
