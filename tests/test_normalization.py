"""Tests for adapting the residual network's batch norm statistics, with a double-precision reference."""

import itertools

import numpy as np

from pixloom import cli
from pixloom.operators.image_steps import CenterCrop, Normalize, Resize, ToTensor
from tests import brute_force, pictures


def reference_statistics(tensors, network, batch_size):
    batches = [
        brute_force.batch_statistics(batch, network)
        for batch in itertools.batched(tensors, batch_size)
    ]
    rows = []
    for layer in batches[0]:
        mean, variance = (
            network[f"{layer}.running_mean"],
            network[f"{layer}.running_var"],
        )
        for batch in batches:
            mean = 0.9 * mean + 0.1 * batch[layer].mean(axis=1)
            variance = 0.9 * variance + 0.1 * batch[layer].var(axis=1, ddof=1)
        global_mean = np.hstack([batch[layer] for batch in batches]).mean(axis=1)
        rows += [
            (layer, channel, len(tensors), *stats)
            for channel, stats in enumerate(zip(mean, variance, global_mean))
        ]
    return rows


def test_score_job_accepts_adapted_network(spark, small_dir, tmp_path):
    (folder := tmp_path / "test").mkdir()
    for index in range(3):
        (folder / f"{index}.png").write_bytes(
            pictures.encode_png(pictures.make_tinted_image(index % 2, index))
        )
    (folder / "empty.png").touch()
    models_path = f"{small_dir}/network_params.parquet"
    adapted_path = str(tmp_path / "adapted")
    output_dir = tmp_path / "out"
    assert (
        cli.main(
            ["adapt", str(folder), "--models", models_path, "--output", adapted_path]
        )
        == 0
    )
    model_args = [
        "--models",
        adapted_path,
        "--backbone",
        "pretrained",
        "--head",
        "tuned",
    ]
    assert (
        cli.main(["score", str(folder), *model_args, "--output-dir", str(output_dir)])
        == 0
    )
    (csv_path,) = output_dir.rglob("*.csv")
    assert [line.split(",")[0] for line in csv_path.read_text().split()] == [
        "id",
        "0",
        "1",
        "2",
    ]
