"""Load heads and backbones from a table of parameter tensors or from an ONNX file."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from pixloom import defaults
from pixloom.kernels.backbones import OnnxBackbone, ResidualBackbone, TileBackbone
from pixloom.kernels.head import Head
from pixloom.runtime import MAX_MODEL_BYTES, estimated_bytes
from pixloom.storage import qualify_path, read_bytes

_SMALL_MODEL_MAX_BYTES = 16 << 20


class MissingModelError(FileNotFoundError):
    """Raised when a required model or checkpoint does not exist."""


def load_tensors(params: DataFrame, model_name: str) -> dict[str, np.ndarray]:
    """Load a model's tensors, keyed by name, from a table of ``model``, ``tensor``, ``shape`` and ``weights``."""
    model_df = params.filter(col("model") == model_name)
    if estimated_bytes(model_df) > _SMALL_MODEL_MAX_BYTES:
        n_weights = model_df.agg(F.sum(array_size("weights"))).first()[0] or 0
        if 8 * n_weights > MAX_MODEL_BYTES:
            raise ValueError(
                f"model {model_name!r} has {n_weights} weights, too many to copy to every executor"
            )
    tensors = unpack_tensors(
        model_df.select("tensor", "shape", "weights").toArrow(), "weights"
    )
    if not tensors:
        raise MissingModelError(f"there is no model named {model_name!r}")
    return tensors


def unpack_tensors(table: pa.Table, column: str) -> dict[str, np.ndarray]:
    """Reshape each flat list in ``column`` to its ``shape`` and return the arrays keyed by ``tensor`` name."""
    rows = zip(
        table["tensor"].to_pylist(),
        table["shape"].to_pylist(),
        table[column],
        strict=True,
    )
    return {
        name: values.values.to_numpy().reshape(shape) for name, shape, values in rows
    }


def load_head(params: DataFrame, model_name: str) -> Head:
    """Load a head from tensors named ``layer1.weight``, ``layer1.bias``, etc., or a network's ``fc.0.weight``, etc."""
    tensors = load_tensors(params, model_name)
    if all(re.fullmatch(r"fc\.\d+\.(weight|bias)", name) for name in tensors):
        layer_indices = sorted({int(name.split(".")[1]) for name in tensors})
        return Head.from_layers(
            [
                (tensors[f"fc.{i}.weight"], tensors[f"fc.{i}.bias"])
                for i in layer_indices
            ]
        )
    return Head.from_tensors(tensors)


def load_backbone(
    params: DataFrame, model_name: str = "backbone"
) -> TileBackbone | ResidualBackbone:
    """Load a backbone from ``conv.weight`` and ``conv.bias``, or from the tensors of a residual network."""
    tensors = load_tensors(params, model_name)
    if "conv.weight" in tensors:
        return TileBackbone(tensors["conv.weight"], tensors["conv.bias"])
    return ResidualBackbone(tensors)


def load_network(spark: SparkSession, path: str) -> OnnxBackbone:
    """Load a pretrained network from an ONNX file."""
    return OnnxBackbone(read_bytes(qualify_path(spark, path)))


def build_head_from_classifier(
    network: OnnxBackbone | ResidualBackbone,
    layer_sizes: Sequence[int] = (20, 2),
    seed: int = defaults.SEED,
) -> Head:
    """Build a head from the network's classifier layer followed by randomly initialized layers of ``layer_sizes``."""
    weight, bias = network.classifier(defaults.CROP_SIZE)
    return Head.from_layers(
        [(weight, bias), *Head.random((bias.size, *layer_sizes), seed).layers()]
    )
