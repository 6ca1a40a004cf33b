"""Train an image classifier from folders, score or evaluate folders, adapt a network to them, or count labels."""

from __future__ import annotations

import argparse
import dataclasses
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixloom import defaults
from pixloom.jobs.adapt import adapt_to_folders
from pixloom.jobs.evaluate import evaluate_folders
from pixloom.jobs.score import score_folders
from pixloom.jobs.train import train_from_folders
from pixloom.kernels.backbones import Backbone
from pixloom.kernels.head import Head
from pixloom.operators.manifest import count_folder_labels
from pixloom.quality import DataQualityError
from pixloom.runtime import build_session
from pixloom.sources import models
from pixloom.sources.files import Folders, list_folders
from pixloom.storage import materialize, qualify_path, write_table
from pixloom.training.run_folder import RunFolder, history_table
from pixloom.training.settings import Settings

log = logging.getLogger("pixloom")

_SETTING_OPTIONS = {
    "train_ratio": (float, "share of the images to train on"),
    "batch_size": (int, "images per step and worker"),
    "num_epochs": (int, "most epochs to run"),
    "lr": (float, "learning rate of the first epoch"),
    "t_max": (int, "epochs over which the rate falls"),
    "eta_min": (float, "rate to which it falls"),
    "weight_samples": (int, "labels from which class weights are estimated"),
    "stop_mode": (str, "max to stop on validation accuracy, min on validation loss"),
    "patience": (int, "epochs without improvement that end the run"),
    "min_delta": (float, "least gain that counts as an improvement"),
    "seed": (int, "seed of the split, the shuffles and the transforms"),
    "workers": (
        int,
        "most workers that train side by side; 1 is plain mini-batch Adam",
    ),
    "sync_batches": (
        int,
        "steps that each worker takes before their states are averaged",
    ),
    "precision": (str, "float32 or float64"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (DataQualityError, models.MissingModelError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = Settings(
        **{
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(Settings)
        }
    )
    backbone = _load_backbone(spark, options)
    if hasattr(backbone, "classifier") and not options.head:
        head = models.build_head_from_classifier(backbone, seed=settings.seed)
    else:
        head = _load_head(spark, options, options.head or "initial")
    folders = _folders(spark, options)
    file_options = _get_file_options(options) | {"pack_dir": options.pack_dir}
    result = train_from_folders(
        spark, folders, options.checkpoint_dir, backbone, head, settings, **file_options
    )
    history_table(spark, result.history).show(len(result.history))
    print(
        f"best validation accuracy {result.best_acc:.4f}, in epoch {result.best_epoch}"
    )


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    result = score_folders(
        spark,
        _folders(spark, options),
        options.checkpoint_dir or _load_head(spark, options, options.head),
        options.output_dir,
        _load_backbone(spark, options),
        mapping=defaults.CLASS_NAMES if options.class_names else defaults.OUTPUT_LABELS,
        lines_per_part=options.lines_per_part,
        **_get_file_options(options),
    )
    result.report.orderBy("folder").show(options.show, truncate=False, vertical=True)


def _run_evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    backbone = _load_backbone(spark, options)
    if options.checkpoint_dir:
        head = RunFolder(spark, options.checkpoint_dir).require(backbone).head
    else:
        head = _load_head(spark, options, options.head)
    metrics_df = evaluate_folders(
        spark, _folders(spark, options), backbone, head, **_get_file_options(options)
    )
    _output_results(metrics_df, options, "folder")


def _run_adapt(spark: SparkSession, options: argparse.Namespace) -> None:
    params = spark.read.parquet(options.models)
    folders = _folders(spark, options)
    adapted = adapt_to_folders(
        spark,
        folders,
        params,
        options.backbone,
        options.output,
        **_get_file_options(options),
    )
    adapted.statistics.orderBy("layer", "channel").show(options.show)


def _run_count_labels(spark: SparkSession, options: argparse.Namespace) -> None:
    labelled = None if options.listing and not options.labelled else True
    counts_df = count_folder_labels(
        list_folders(spark, _folders(spark, options), options.root), labelled
    )
    _output_results(counts_df, options, "folder", "label")


def _output_results(df: DataFrame, options: argparse.Namespace, *order_by: str) -> None:
    df = write_table(df, options.output) if options.output else materialize(df)
    if df.isEmpty():
        log.warning("no labelled folder holds an image")
    df.orderBy(*order_by).show(options.show, truncate=False)


def _folders(spark: SparkSession, options: argparse.Namespace) -> Folders:
    if options.listing:
        return spark.read.parquet(options.listing)
    return (
        options.folders
        if options.root
        else [qualify_path(spark, folder) for folder in options.folders]
    )


def _get_file_options(options: argparse.Namespace) -> dict:
    return {
        "root": options.root,
        "quarantine_dir": options.quarantine_dir,
        "strict": options.strict,
    }


def _load_backbone(spark: SparkSession, options: argparse.Namespace) -> Backbone:
    if options.network:
        return models.load_network(spark, options.network)
    return models.load_backbone(spark.read.parquet(options.models), options.backbone)


def _load_head(spark: SparkSession, options: argparse.Namespace, name: str) -> Head:
    if not options.models:
        raise models.MissingModelError(f"head {name!r} needs --models")
    return models.load_head(spark.read.parquet(options.models), name)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    files = common.add_mutually_exclusive_group(required=True)
    files.add_argument(
        "folders",
        nargs="*",
        default=[],
        help="folders of image files; subfolders are not entered",
    )
    files.add_argument(
        "--listing",
        help="Parquet table with the path and folder of each file, in place of folders",
    )
    common.add_argument(
        "--root",
        default="",
        help="where the folders are mounted; paths are kept relative to it",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of each report to print",
    )

    decoding_parser = argparse.ArgumentParser(add_help=False, parents=[common])
    decoding_parser.add_argument(
        "--quarantine-dir", help="table to which undecodable files are added"
    )
    decoding_parser.add_argument(
        "--strict", action="store_true", help="fail on an undecodable file"
    )

    backbone_parser = argparse.ArgumentParser(add_help=False, parents=[decoding_parser])
    backbone_source = backbone_parser.add_mutually_exclusive_group(required=True)
    backbone_source.add_argument(
        "--models", help="Parquet table of model parameters that holds the backbone"
    )
    backbone_source.add_argument(
        "--network", help="ONNX file of a pretrained network to use as the backbone"
    )
    backbone_parser.add_argument(
        "--backbone",
        default="backbone",
        help="its name in --models (default: %(default)s)",
    )

    head_parser = argparse.ArgumentParser(add_help=False, parents=[backbone_parser])
    head_source = head_parser.add_mutually_exclusive_group(required=True)
    head_source.add_argument(
        "--checkpoint-dir", help="folder of the run whose checkpoint to use"
    )
    head_source.add_argument("--head", help="head in --models to use")

    parser = argparse.ArgumentParser(prog="pixloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    train = commands.add_parser(
        "train", parents=[backbone_parser], help="train on labelled folders, or resume"
    )
    train.add_argument(
        "--checkpoint-dir",
        required=True,
        help="folder of the run's checkpoint and history",
    )
    train.add_argument(
        "--head",
        help="head in --models to start from (default: the network's own, or initial)",
    )
    train.add_argument(
        "--pack-dir", help="folder that keeps the checked images for a restart"
    )
    for name, (arg_type, help_text) in _SETTING_OPTIONS.items():
        flag = f"--{name.replace('_', '-')}"
        default = getattr(Settings, name)
        train.add_argument(
            flag,
            type=arg_type,
            default=default,
            help=f"{help_text} (default: %(default)s)",
        )
    train.set_defaults(run=_run_train)

    score = commands.add_parser(
        "score", parents=[head_parser], help="write an id,label file for each folder"
    )
    score.add_argument("--output-dir", required=True, help="folder for the CSV files")
    score.add_argument(
        "--class-names",
        action="store_true",
        help="write the names of the classes, not their numbers",
    )
    score.add_argument(
        "--lines-per-part",
        type=int,
        help="write numbered files of this many lines side by side",
    )
    score.set_defaults(run=_run_score)

    evaluate = commands.add_parser(
        "evaluate", parents=[head_parser], help="measure a model on labelled folders"
    )
    evaluate.add_argument("--output", help="new Parquet table for the figures")
    evaluate.set_defaults(run=_run_evaluate)

    adapt = commands.add_parser(
        "adapt",
        parents=[decoding_parser],
        help="adapt a residual network's statistics to folders",
    )
    adapt.add_argument(
        "--models",
        required=True,
        help="Parquet table of model parameters that holds the network",
    )
    adapt.add_argument(
        "--backbone",
        default="pretrained",
        help="its name in --models (default: %(default)s)",
    )
    adapt.add_argument(
        "--output",
        required=True,
        help="new Parquet table, to be used in place of --models",
    )
    adapt.set_defaults(run=_run_adapt)

    count = commands.add_parser(
        "count-labels",
        parents=[common],
        help="count the classes in each labelled folder",
    )
    count.add_argument(
        "--labelled",
        action="store_true",
        help="count all folders of --listing, not only */train",
    )
    count.add_argument("--output", help="new Parquet table for the counts")
    count.set_defaults(run=_run_count_labels)
    return parser
