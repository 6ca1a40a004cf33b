"""End-to-end job tests, from image folders through checkpoints to CSV predictions."""

import numpy as np
import pytest

from pixloom import cli
from pixloom.jobs.evaluate import evaluate_folders
from pixloom.kernels.backbones import OnnxBackbone
from pixloom.kernels.head import Head
from pixloom.operators.image_steps import Normalize, ToTensor
from pixloom.plans.datasets_sql import FOLDER_LABEL_COUNTS_SQL
from pixloom.sources.models import MissingModelError, build_head_from_classifier
from tests import pictures
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.tiny_network import make_mean_colour_network

CLASSIFIER_WEIGHTS = np.random.default_rng(0).normal(size=(16, 3))
RED_BLUE_HEAD = Head.from_layers([(np.array([[1, 0, 0], [0, 0, 1]]), np.zeros(2))])


@pytest.fixture
def network():
    return OnnxBackbone(make_mean_colour_network(CLASSIFIER_WEIGHTS, np.zeros(16)))


@pytest.fixture
def root(tmp_path):
    """Create folders of synthetic images (red for cats, blue for dogs), with an empty file in train/ and test/."""
    labels = {
        f"train/{name}.{index}.png": label
        for label, name in enumerate(["cat", "dog"])
        for index in range(15)
    }
    labels |= {
        "test/10.png": 1,
        "test/2.jpg": 0,
        "test/007.png": 1,
        "test/7.png": 0,
        "new/b.png": 0,
        "new/1,a.png": 1,
    }
    for seed, (path, label) in enumerate(labels.items()):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(
            pictures.encode_png(pictures.make_tinted_image(label, seed))
        )
    (tmp_path / "train/cat.99.jpg").touch()
    (tmp_path / "test/x.jpg").touch()
    return tmp_path


def test_evaluate_accepts_any_folder_and_custom_steps(spark, root, network):
    options = {"root": str(root), "steps": [np.fliplr, ToTensor(), Normalize()]}
    metrics_df = evaluate_folders(
        spark, ["train", "new"], network, RED_BLUE_HEAD, **options
    )
    assert collect_sorted_rows(metrics_df.drop("loss")) == [
        ("new", 2, 0, 1, 0.5),
        ("train", 30, 1, 30, 1.0),
    ]


def test_head_is_initialized_from_network_classifier(network):
    head = build_head_from_classifier(network)
    assert head.sizes == (3, 16, 20, 2)
    np.testing.assert_allclose(head.layers()[0][0], CLASSIFIER_WEIGHTS, atol=1e-6)


def test_cli_trains_and_scores_end_to_end(spark, root, network, capsys):
    (root / "network.onnx").write_bytes(network.model)
    common_args = [
        "--network",
        f"{root}/network.onnx",
        "--checkpoint-dir",
        f"{root}/run",
    ]
    score_args = [
        "score",
        f"{root}/test",
        *common_args,
        "--output-dir",
        f"{root}/out",
        "--class-names",
    ]
    assert cli.main(score_args) == 1

    assert (
        cli.main(
            ["count-labels", "train", "--root", str(root), "--output", f"{root}/counts"]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{root}/counts").drop("folder")) == [
        (0, 16),
        (1, 15),
    ]
    train_args = ["--num-epochs", "2", "--batch-size", "2", "--lr", "0.01"]
    assert (
        cli.main(["train", "train", "--root", str(root), *common_args, *train_args])
        == 0
    )
    assert "best validation accuracy 1.0000" in capsys.readouterr().out
    assert cli.main(score_args) == 0
    assert (
        next((root / "out").rglob("*.csv")).read_text()
        == "id,label\n2,cat\n7,dog\n7,cat\n10,dog\n"
    )


def test_cli_accepts_listing_instead_of_folders(spark, small_dir, tmp_path):
    counts_path = str(tmp_path / "counts")
    assert (
        cli.main(
            [
                "count-labels",
                "--listing",
                f"{small_dir}/folder_entries.parquet",
                "--output",
                counts_path,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(counts_path), FOLDER_LABEL_COUNTS_SQL, small_dir
    )


def test_cli_scores_and_evaluates_with_stored_head(spark, root, small_dir):
    common_args = [
        "--root",
        str(root),
        "--models",
        f"{small_dir}/model_params.parquet",
        "--head",
        "best",
    ]
    assert cli.main(["score", "new", *common_args, "--output-dir", f"{root}/out"]) == 0
    assert len(next((root / "out").rglob("*.csv")).read_text().splitlines()) == 3
    assert (
        cli.main(["evaluate", "train", *common_args, "--output", f"{root}/figures"])
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{root}/figures").select("n_scored", "n_rejected")
    ) == [(30, 1)]
