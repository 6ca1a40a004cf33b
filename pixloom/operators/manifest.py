"""Build an image manifest with ids and labels from a file listing (``path``, ``folder``) without reading files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, count_if, floor, lit, when

from pixloom import defaults
from pixloom.functions import names


def filter_extensions(
    listing: DataFrame, extensions: Sequence[str] = defaults.IMAGE_EXTENSIONS
) -> DataFrame:
    """Keep rows whose path has one of the given extensions (case-sensitive)."""
    return listing.filter(names.is_image(col("path"), extensions))


def id_from_path(listing: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``id``, which is the file name without its last extension."""
    file_name = names.file_name(col("path"))
    return listing.withColumns({"file_name": file_name, "id": names.stem(file_name)})


def label_from_name(
    listing: DataFrame,
    labelled: bool | Column = True,
    prefixes: Mapping[str, int] = defaults.LABEL_PREFIXES,
    other: int = defaults.OTHER_LABEL,
) -> DataFrame:
    """Derive ``label`` from the file name prefix. Rows that are not ``labelled`` get -1."""
    label = names.name_label(names.file_name(col("path")), prefixes, other)
    return listing.withColumn(
        "label", when(lit(labelled), label).otherwise(defaults.UNLABELLED)
    )


def build_manifest(
    listing: DataFrame, labelled: bool | Column | None = None
) -> DataFrame:
    """Filter the listing to images and add ``file_name``, ``id`` and ``label``.

    If given, ``labelled`` selects the rows to label by file name, and all folders are included. Otherwise,
    folders ending in ``/train`` are labelled, those ending in ``/test`` are unlabelled, and the rest are dropped.
    """
    if labelled is None:
        folder = col("folder")
        listing = listing.filter(names.is_dataset_folder(folder))
        labelled = names.is_labelled_folder(folder)
    return label_from_name(id_from_path(filter_extensions(listing)), labelled)


def labelled_images(
    listing: DataFrame, labelled: bool | Column | None = None
) -> DataFrame:
    """Return the images matching ``labelled`` with their ``label``. Defaults to folders ending in ``/train``."""
    is_labelled = (
        names.is_labelled_folder(col("folder")) if labelled is None else lit(labelled)
    )
    return label_from_name(filter_extensions(listing.filter(is_labelled)))


def unlabelled_images(listing: DataFrame) -> DataFrame:
    """Return the images in unlabelled folders, with ``file_name`` and ``id``."""
    return id_from_path(
        filter_extensions(listing.filter(names.is_unlabelled_folder(col("folder"))))
    )


def count_folder_labels(
    listing: DataFrame, labelled: bool | Column | None = None
) -> DataFrame:
    """Count the ``labelled_images`` per folder and class as ``n_images``."""
    return (
        labelled_images(listing, labelled)
        .groupBy("folder", "label")
        .agg(count("*").alias("n_images"))
    )


def images_per_folder(listing: DataFrame) -> DataFrame:
    """Count the images directly in each folder as ``n_images``, omitting folders with none."""
    return (
        filter_extensions(listing).groupBy("folder").agg(count("*").alias("n_images"))
    )


def dataset_size(
    listing: DataFrame,
    ratio: float = defaults.TRAIN_RATIO,
    batch_size: int = defaults.BATCH_SIZE,
    scoring_batch_size: int = defaults.SCORING_BATCH_SIZE,
) -> DataFrame:
    """Count entries and images per dataset folder, and compute the expected split sizes and batch count.

    Unlabelled folders are not split, so their ``n_train`` and ``n_valid`` are null.
    """
    folder = col("folder")
    n_images = col("n_images")
    n_train = when(names.is_labelled_folder(folder), floor(n_images * ratio))
    n_valid = n_images - n_train
    n_batches = coalesce(
        ceil(n_train / batch_size) + ceil(n_valid / batch_size),
        ceil(n_images / scoring_batch_size),
    )
    return (
        listing.filter(names.is_dataset_folder(folder))
        .groupBy("folder")
        .agg(
            count("*").alias("n_entries"),
            count_if(names.is_image(col("path"))).alias("n_images"),
        )
        .withColumns({"n_train": n_train, "n_valid": n_valid, "n_batches": n_batches})
    )
