"""Tests that the built-in backbones match reference results, with or without ``onnxruntime``."""

import pickle

import numpy as np
import pytest

from pixloom.kernels import backbones
from pixloom.kernels.head import Head
from pixloom.operators.scoring import extract_features, predict_with_ids
from pixloom.runtime import create_small_dataframe
from tests import brute_force


@pytest.fixture(scope="module")
def network(small_dir):
    params = brute_force.model(small_dir, "pretrained", "network_params")
    return {name: values.astype(np.float32) for name, values in params.items()}


def make_noise_batch(n_images, side):
    return (
        np.random.default_rng(side)
        .normal(size=(n_images, 3, side, side))
        .astype(np.float32)
    )


@pytest.mark.parametrize("side", [64, 45])
def test_residual_backbone_avoids_window_copies_and_is_picklable_after_use(
    network, monkeypatch, side
):
    monkeypatch.delattr(backbones, "_windows")
    backbone = backbones.ResidualBackbone(network)
    tensors = make_noise_batch(3, side)
    features = backbone(tensors)
    expected = [
        brute_force.residual_features(tensor.astype(float), network)
        for tensor in tensors
    ]
    np.testing.assert_allclose(features, expected, atol=1e-4)
    np.testing.assert_array_equal(
        pickle.loads(pickle.dumps(backbone))(tensors[1:2]), features[1:2]
    )


def test_scoring_forward_pass_is_used_for_prediction_but_not_feature_extraction(spark):
    def stub_backbone(tensors):
        return np.tile([1, 0], (len(tensors), 1))

    stub_backbone.for_scoring = lambda tensors: np.tile([0, 1], (len(tensors), 1))
    images_df = create_small_dataframe(
        spark, [(1, 1, b"abc")], "height INT, width INT, pixels BINARY"
    )
    assert predict_with_ids(
        images_df, stub_backbone, Head.from_layers([(np.eye(2), np.zeros(2))])
    ).first().logits == [0, 1]
    assert extract_features(images_df, stub_backbone).first().features == [1, 0]
