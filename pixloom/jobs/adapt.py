"""Adapt a pretrained residual network to folders of image files. No labels are required."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixloom import defaults
from pixloom.functions.draws import random_bits
from pixloom.operators.image_steps import CenterCrop, Normalize, Resize
from pixloom.operators.images import transform_images
from pixloom.sources.decoding import decode_images, set_aside_undecodable
from pixloom.sources.files import Folders, scan_images
from pixloom.storage import temporary_table
from pixloom.training.normalization import AdaptedNetwork, adapt_network_statistics


def adapt_to_folders(
    spark: SparkSession,
    folders: Folders,
    params: DataFrame,
    model_name: str,
    output_path: str,
    *,
    root: str = "",
    seed: int = defaults.SEED,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> AdaptedNetwork:
    """Update the batch normalization statistics of ``model_name`` in one pass and write the updated ``params``.

    Images use the same preprocessing as scoring. They are shuffled because later batches carry more weight and file
    names are ordered by class. Each file is decoded once. Undecodable files are quarantined, or fail the job if
    ``strict`` is set.
    """
    cropped_df = transform_images(
        decode_images(scan_images(spark, folders, root)), [Resize(), CenterCrop()]
    )
    with temporary_table(spark, cropped_df) as materialized_df:
        images_df = set_aside_undecodable(materialized_df, quarantine_dir, strict)
        keyed_df = images_df.withColumn("draw", random_bits("adaptation", seed, "path"))
        return adapt_network_statistics(
            keyed_df, params, model_name, output_path, ["draw", "path"], [Normalize()]
        )
