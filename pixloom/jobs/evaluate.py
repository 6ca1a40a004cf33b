"""Evaluate a model on folders of labelled image files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnull, try_divide

from pixloom.kernels.backbones import Backbone
from pixloom.kernels.head import Head
from pixloom.operators.image_steps import INFERENCE_STEPS
from pixloom.operators.images import Steps
from pixloom.operators.manifest import label_from_name
from pixloom.operators.metrics import score_logits
from pixloom.operators.scoring import predict_with_ids
from pixloom.sources.decoding import decode_images, set_aside_undecodable
from pixloom.sources.files import Folders, scan_images
from pixloom.storage import materialize


def evaluate_folders(
    spark: SparkSession,
    folders: Folders,
    backbone: Backbone,
    head: Head,
    *,
    root: str = "",
    steps: Steps = INFERENCE_STEPS,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute the model's ``accuracy`` and unweighted mean ``loss`` for each folder that contains images.

    Every input folder is treated as labelled, regardless of its name. ``n_scored`` counts the evaluated images and
    ``n_correct`` those classified correctly. Undecodable files are quarantined and counted in ``n_rejected``, or
    fail the job if ``strict`` is set.
    """
    images_df = decode_images(label_from_name(scan_images(spark, folders, root)))
    scored_df = score_logits(
        predict_with_ids(images_df, backbone, head, steps, ["path"])
    )
    results_df = materialize(
        scored_df.select("path", "folder", "problem", "label", "prediction", "loss"),
        "scored",
    )
    set_aside_undecodable(results_df, quarantine_dir, strict)
    n_scored = count_if(isnull("problem"))
    n_correct = count_if(col("prediction") == col("label"))
    return results_df.groupBy("folder").agg(
        n_scored.alias("n_scored"),
        count("problem").alias("n_rejected"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_scored).alias("accuracy"),
        avg("loss").alias("loss"),
    )
