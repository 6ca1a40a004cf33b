"""Schemas of the standard tables, and batch and streaming readers that apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "folder_entries": "path STRING, folder STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT",
    "image_files": "path STRING, folder STRING, modified_at TIMESTAMP_NTZ, content BINARY",
    "index_requests": "request_id BIGINT, folder STRING, idx BIGINT",
    "decoded_images": "image_id BIGINT, height INT, width INT, pixels BINARY",
    "sample_features": "sample_id BIGINT, dataset_id BIGINT, label INT, features ARRAY<FLOAT>",
    "model_params": "model STRING, tensor STRING, shape ARRAY<INT>, weights ARRAY<FLOAT>",
    "training_runs": """
        run_id BIGINT, dataset_id BIGINT, started_at TIMESTAMP_NTZ,
        num_classes INT, weight_mode STRING, max_samples INT, loss_weights ARRAY<DOUBLE>,
        num_epochs INT, lr DOUBLE, t_max INT, eta_min DOUBLE,
        stop_mode STRING, patience INT, min_delta DOUBLE""",
    "label_batches": "run_id BIGINT, batch_no BIGINT, labels ARRAY<INT>",
    "batch_outputs": """
        run_id BIGINT, epoch INT, phase STRING, batch_no BIGINT, example_id BIGINT,
        label INT, logits ARRAY<FLOAT>, logged_at TIMESTAMP_NTZ""",
    "epoch_history": """
        run_id BIGINT, attempt INT, epoch INT,
        train_loss DOUBLE, train_acc DOUBLE, valid_loss DOUBLE, valid_acc DOUBLE, logged_at TIMESTAMP_NTZ""",
    "checkpoints": """
        checkpoint_id BIGINT, run_id BIGINT, saved_at TIMESTAMP_NTZ, epoch INT, best_acc DOUBLE,
        model_state ARRAY<STRUCT<tensor STRING, shape ARRAY<INT>, weights ARRAY<FLOAT>>>,
        optimizer_state STRUCT<step BIGINT, exp_avg ARRAY<FLOAT>, exp_avg_sq ARRAY<FLOAT>>,
        scheduler_state STRUCT<last_epoch INT, last_lr DOUBLE>""",
    "predictions": """
        job_id BIGINT, folder STRING, seq BIGINT, file_id STRING, prediction INT, scored_at TIMESTAMP_NTZ""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``name`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, source_dir: str, name: str, bytes_per_trigger: int = 1 << 36
) -> DataFrame:
    """Stream the standard table ``name`` from Parquet files arriving in ``source_dir`` or its subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_trigger
    ).parquet(source_dir)
