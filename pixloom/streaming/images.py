"""Streaming jobs that process incoming files and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, hour
from pyspark.sql.streaming import StreamingQuery

from pixloom.kernels.backbones import Backbone
from pixloom.kernels.head import Head
from pixloom.operators.manifest import build_manifest, unlabelled_images
from pixloom.operators.scoring import predict_with_ids
from pixloom.operators.submissions import ROW_KEY
from pixloom.sources.decoding import decode_images
from pixloom.sources.keyed_table import KeyedTable
from pixloom.streaming.sinks import (
    SinkConfig,
    append_to_table,
    apply_updates,
    merge_changed_groups,
)


def stream_manifest(entries: DataFrame, target: SinkConfig) -> StreamingQuery:
    """Append each newly listed image to the manifest, with its id and label."""
    return append_to_table(
        build_manifest(entries).select("path", "folder", "id", "label"), target
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``stream_manifest``."""
    return spark.read.schema(
        "path STRING, folder STRING, id STRING, label INT"
    ).parquet(path)


def stream_score_images(
    files: DataFrame, backbone: Backbone, head: Head, target: SinkConfig
) -> StreamingQuery:
    """Score each incoming unlabelled image and append the result.

    An undecodable file does not fail the job. It is quarantined in the table's ``ok=false`` partition
    with its ``problem``, in the same commit as the rest of its micro-batch.
    """
    images = decode_images(unlabelled_images(files).select("path", "id", "content"))
    results = predict_with_ids(images, backbone, head).select(
        "path",
        "id",
        col("prediction").alias("label"),
        "problem",
        col("problem").isNull().alias("ok"),
    )
    return append_to_table(results, target, partition_by=["ok"])


def read_scored_images(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``stream_score_images``."""
    return spark.read.schema(
        "path STRING, id STRING, label INT, problem STRING, ok BOOLEAN"
    ).parquet(path)


def stream_prediction_distribution(
    predictions: DataFrame, target: SinkConfig
) -> StreamingQuery:
    """Maintain the count and share of each predicted class per clock hour, deduplicating on ``ROW_KEY``."""
    table = hourly_class_table(predictions.sparkSession, target.table, target.n_buckets)
    scored_at = col("scored_at")
    hour_start = format_string(
        "%s %02d:00", scored_at.cast("date").cast("string"), hour(scored_at)
    ).alias("hour_start")
    counts = (
        predictions.filter(col("prediction").isNotNull())
        .select(*ROW_KEY, hour_start, "prediction")
        .dropDuplicates(ROW_KEY)
        .groupBy("hour_start", "prediction")
        .agg(count("*").alias("n_rows"))
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("hour_start"))
        table.upsert(
            merge_changed_groups(table, batch_df, ["hour_start"]).withColumn(
                "share", share
            )
        )

    return apply_updates(counts, upsert_batch, target)


def hourly_class_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> KeyedTable:
    """Return the keyed table maintained by ``stream_prediction_distribution``."""
    schema = "hour_start STRING, prediction INT, n_rows BIGINT, share DOUBLE"
    return KeyedTable(
        spark,
        path,
        schema,
        ["hour_start", "prediction"],
        n_buckets,
        bucket_by=["hour_start"],
    )
