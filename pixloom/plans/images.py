"""Queries that decode and transform images.

By default the operators return a table of full pixel arrays and tensors. These queries override the output to
return digests and channel statistics instead, computed in the same task that produces the pixels and tensors.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from pixloom.functions.logits import array_sum
from pixloom.operators import images
from pixloom.operators.image_steps import INFERENCE_STEPS, PRESETS
from pixloom.operators.manifest import filter_extensions
from pixloom.operators.sampling import explode_epochs
from pixloom.runtime import ensure_min_partitions
from pixloom.sources import decoding
from pixloom.sources.tables import read_table
from pixloom.storage import materialize, make_scratch_path

_EPOCHS = (0, 1)
_RANDOM_KEY = ["image_id", "epoch"]
_RGB_MEAN_COLUMNS = ("mean_r", "mean_g", "mean_b")


def _sizes_and_digests(arrays: list[np.ndarray]) -> list[list]:
    heights, widths, pixels = images.PIXELS.encode(arrays)
    return [
        heights,
        widths,
        [hashlib.sha256(content).hexdigest() for content in pixels],
    ]


def _describe_channels(tensor: np.ndarray) -> list[dict]:
    _, height, width = tensor.shape
    magnitudes = np.abs(tensor, dtype=np.float64)
    row_sums = magnitudes.sum(axis=2)
    column_sums = magnitudes.sum(axis=1)
    stats = {
        "low": tensor.min(axis=(1, 2)),
        "high": tensor.max(axis=(1, 2)),
        "total": row_sums.sum(axis=1),
        "row_moment": row_sums @ np.arange(height),
        "column_moment": column_sums @ np.arange(width),
    }
    return [
        {"channel": c, **{name: float(values[c]) for name, values in stats.items()}}
        for c in range(3)
    ]


# Per-channel min, max and sum of absolute values (unweighted, weighted by row index, and weighted by column index).
_CHANNELS = images.Output(
    """shape ARRAY<BIGINT>, channels ARRAY<STRUCT<
        channel INT, low DOUBLE, high DOUBLE, total DOUBLE, row_moment DOUBLE, column_moment DOUBLE>>""",
    lambda tensors: [
        [tensor.shape for tensor in tensors],
        [_describe_channels(tensor) for tensor in tensors],
    ],
)
_TENSOR_MEANS = images.Output(
    "n_values INT, means ARRAY<DOUBLE>",
    lambda tensors: [
        [tensor.size for tensor in tensors],
        [tensor.mean((1, 2), np.float64) for tensor in tensors],
    ],
)
_DIGESTS = images.Output("height INT, width INT, digest STRING", _sizes_and_digests)
_DIGESTS_AND_MEANS = images.Output(
    f"{_DIGESTS.schema}, means ARRAY<DOUBLE>",
    lambda arrays: [
        *_sizes_and_digests(arrays),
        [array.mean(axis=0).mean(axis=0) for array in arrays],
    ],
)


def read_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded images whose pixel buffer length matches their dimensions."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "decoded_images").filter(images.is_valid_image())
    )


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image file's decode status and, on success, its format, size, mean colour and digest (PNG only)."""
    decoded = decoding.decode_images(
        ensure_min_partitions(
            filter_extensions(read_table(spark, data_dir, "image_files"))
        )
    )
    stats_df = materialize(images.transform_images(decoded, [], _DIGESTS_AND_MEANS))
    decoding.set_aside_undecodable(stats_df, make_scratch_path(spark, "quarantine"))
    is_decoded = col("problem").isNull().alias("ok")
    png_digest = when(col("format") == "png", col("digest")).alias("png_digest")
    return stats_df.select(
        "path", is_decoded, "format", "height", "width", *_mean_columns(), png_digest
    )


def image_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, label and tensor channel means of every decodable image in the labelled and unlabelled folders."""
    files = ensure_min_partitions(read_table(spark, data_dir, "image_files"))
    quarantine_dir = make_scratch_path(spark, "quarantine")
    samples = images.image_dataset(
        files, INFERENCE_STEPS, _TENSOR_MEANS, quarantine_dir=quarantine_dir
    )
    return samples.select("path", "id", "label", "n_values", *_mean_columns())


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize every image so that its shorter side is 256 pixels."""
    return images.resize_images(read_valid_images(spark, data_dir), output=_DIGESTS)


def center_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center-crop every image to 224x224."""
    return images.center_crop(read_valid_images(spark, data_dir), output=_DIGESTS).drop(
        "height", "width"
    )


def random_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a random 224x224 crop of every image that is large enough, for each of two epochs."""
    cropped = images.random_crop(
        explode_epochs(read_valid_images(spark, data_dir), _EPOCHS),
        _RANDOM_KEY,
        output=_DIGESTS,
    )
    return cropped.select(
        *_RANDOM_KEY,
        col("digest").isNotNull().alias("ok"),
        "crop_top",
        "crop_left",
        "digest",
    )


def random_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip every image horizontally with probability 0.5, for each of two epochs."""
    flipped = images.random_flip(
        explode_epochs(read_valid_images(spark, data_dir), _EPOCHS),
        _RANDOM_KEY,
        output=_DIGESTS,
    )
    return flipped.select(*_RANDOM_KEY, "height", "width", "flipped", "digest")


def map_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce original, inverted and half-size variants of every image, using plain array functions for the last two."""
    transforms = {
        "none": None,
        "invert": lambda image: 255 - image,
        "halve": lambda image: image[::2, ::2],
    }
    source = read_valid_images(spark, data_dir)
    variants = (
        images.map_images(source, transform, _DIGESTS).withColumn("variant", lit(name))
        for name, transform in transforms.items()
    )
    return functools.reduce(DataFrame.union, variants).select(
        "image_id", "variant", "height", "width", "digest"
    )


def to_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel statistics for every image tensor. ``moment`` weights each value by its 1-based flat index."""
    height = col("shape")[1]
    width = col("shape")[2]
    total = col("total")
    moment = (
        (col("channel") * height * width + 1) * total
        + width * col("row_moment")
        + col("column_moment")
    )
    return _explode_channels(
        images.to_tensor(read_valid_images(spark, data_dir), _CHANNELS)
    ).select(
        "image_id",
        "channel",
        "n_values",
        "low",
        "high",
        col("mean_abs").alias("mean"),
        moment.alias("moment"),
    )


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every image without resizing and return per-channel statistics."""
    return _channel_report(
        images.normalize_channels(read_valid_images(spark, data_dir), output=_CHANNELS)
    )


def preprocess_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess every image for validation or scoring and return per-channel statistics."""
    return _channel_report(
        images.preprocess_images(
            read_valid_images(spark, data_dir), "inference", _CHANNELS
        )
    )


def preprocess_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess every image for two training epochs and return the sampled augmentations and spatial moments."""
    source = explode_epochs(read_valid_images(spark, data_dir), _EPOCHS)
    preprocessed = images.preprocess_images(source, "train", _CHANNELS, _RANDOM_KEY)
    return preprocessed.select(
        *_RANDOM_KEY, *_geometry_columns(), "flipped", _tensor_moment()
    )


def preprocess_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every image's crop geometry and spatial moment under each preset, for comparing the presets."""
    source = read_valid_images(spark, data_dir)
    preset_dfs = (
        images.preprocess_images(source, preset, _CHANNELS, ["image_id"]).withColumn(
            "preset", lit(preset)
        )
        for preset in PRESETS
    )
    combined = functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), preset_dfs
    )
    return combined.fillna({"flipped": False}).select(
        "image_id", "preset", *_geometry_columns(), "flipped", _tensor_moment()
    )


def _mean_columns() -> list[Column]:
    return [
        col("means")[channel].alias(name)
        for channel, name in enumerate(_RGB_MEAN_COLUMNS)
    ]


def _geometry_columns() -> list[Column | str]:
    return [
        col("resized_height").alias("height"),
        col("resized_width").alias("width"),
        "crop_top",
        "crop_left",
    ]


def _moment(channel: Column) -> Column:
    """Return the sum of ``(1 + row + 2 * column) * abs(value)``, which is sensitive to shifts and flips."""
    return channel["total"] + channel["row_moment"] + 2 * channel["column_moment"]


def _tensor_moment() -> Column:
    return array_sum(F.transform("channels", _moment)).alias("moment")


def _explode_channels(stats_df: DataFrame) -> DataFrame:
    n_values = col("shape")[1] * col("shape")[2]
    channels = stats_df.select(
        "image_id", "shape", explode("channels").alias("figures")
    ).select("*", "figures.*")
    return channels.withColumns(
        {"n_values": n_values, "mean_abs": col("total") / n_values}
    )


def _channel_report(stats_df: DataFrame) -> DataFrame:
    moment = _moment(col("figures")).alias("moment")
    return _explode_channels(stats_df).select(
        "image_id", "channel", "low", "high", "mean_abs", moment
    )
