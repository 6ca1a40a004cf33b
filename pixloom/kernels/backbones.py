"""Frozen backbone networks for feature extraction.

A backbone is any picklable callable that maps a float32 array of shape (batch, 3, height, width) to an array
of shape (batch, features), processing each image independently. If it has a ``fingerprint``, jobs use it to
verify that a head is only used with the backbone it was trained on. If it has a ``for_scoring`` method, which
must return the same features up to rounding error, that method is used for inference.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pixloom.kernels import onnx_graph
from pixloom.kernels.convolutions import TiledConvolution

Backbone = Callable[[np.ndarray], np.ndarray]

_BATCH_NORM_EPS = 1e-5


class _LazyCompiledNetwork:
    """Base class for networks compiled lazily in each process, because ONNX Runtime sessions cannot be pickled."""

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_compiled")
        }


class TileBackbone(_LazyCompiledNetwork):
    """A single convolution over non-overlapping tiles, followed by ReLU and global average pooling."""

    def __init__(self, weight: np.ndarray, bias: np.ndarray):
        self.tile = weight.shape[-1]
        self.weight = weight.reshape(len(weight), -1).astype(np.float32)
        self.bias = bias.astype(np.float32)
        self.fingerprint = hashlib.sha256(
            self.weight.tobytes() + self.bias.tobytes()
        ).hexdigest()

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        # Use one matmul per image: with a batched matmul, rounding would depend on the other images in the batch.
        return np.array([self._features(tensor) for tensor in tensors])

    @functools.cached_property
    def _compiled(self) -> Callable[[np.ndarray], np.ndarray]:
        graph = onnx_graph.Graph()
        kernel = self.weight.reshape(len(self.weight), -1, self.tile, self.tile)
        activations = graph.apply(
            "Conv",
            graph.input(kernel.shape[1]),
            kernel,
            self.bias,
            strides=[self.tile] * 2,
        )
        return graph.compile(graph.apply("Relu", activations))

    def _features(self, tensor: np.ndarray) -> np.ndarray:
        channels, height, width = tensor.shape
        if height % self.tile or width % self.tile:
            raise ValueError(
                f"an image of {height} by {width} cannot be cut into tiles of {self.tile}"
            )
        if onnx_graph.has_runtime():
            # NumPy uses pairwise summation; ONNX Runtime's mean sums sequentially and loses a digit of precision.
            return self._compiled(tensor).reshape(len(self.bias), -1).mean(axis=1)
        grid = tensor.reshape(
            channels, height // self.tile, self.tile, width // self.tile, self.tile
        )
        tiles = grid.transpose(1, 3, 0, 2, 4).reshape(-1, self.weight.shape[1])
        activations = self.weight @ tiles.T
        activations += self.bias[:, None]
        return np.maximum(activations, 0, out=activations).mean(axis=1)


class ResidualBackbone(_LazyCompiledNetwork):
    """A ResNet with two-layer basic blocks (He et al., 2016), built from a state dict with the standard key names.

    Uses ``onnxruntime`` if installed, and otherwise falls back to NumPy at about half the speed.
    """

    def __init__(self, state_dict: Mapping[str, np.ndarray]):
        self._classifier = state_dict["fc.weight"], state_dict["fc.bias"]
        self._convolutions = {}
        # The network is frozen, so each batch norm layer is folded into the preceding convolution.
        for name, norm in _map_conv_to_norm(state_dict).items():
            scale = state_dict[f"{norm}.weight"] / np.sqrt(
                state_dict[f"{norm}.running_var"] + _BATCH_NORM_EPS
            )
            kernel = np.ascontiguousarray(
                state_dict[f"{name}.weight"].transpose(2, 3, 1, 0) * scale, np.float32
            )
            shift = (
                state_dict[f"{norm}.bias"] - state_dict[f"{norm}.running_mean"] * scale
            )
            self._convolutions[name] = kernel, shift.astype(np.float32)
        param_bytes = (
            values.tobytes() for pair in self._convolutions.values() for values in pair
        )
        self.fingerprint = hashlib.sha256(b"".join(param_bytes)).hexdigest()

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        if onnx_graph.has_runtime():
            return np.array([self._compiled(tensor).ravel() for tensor in tensors])
        return np.array(
            [self._features(tensor.transpose(1, 2, 0)) for tensor in tensors]
        )

    def for_scoring(self, tensors: np.ndarray) -> np.ndarray:
        """Extract features using the fastest implementation on this machine.

        For inference only: results match ``__call__`` up to rounding error, which training would amplify.
        """
        if onnx_graph.has_blocked_convolutions():
            return self(tensors)
        stem, layers = self._compiled_in_tiles
        maps = np.array([stem(tensor).transpose(1, 2, 0) for tensor in tensors])
        return _apply_residual_blocks(
            maps, lambda name, *args: layers[name](*args), layers
        ).mean(axis=(1, 2))

    def classifier(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and bias of the network's final layer. They do not depend on the input ``size``."""
        return self._classifier

    @functools.cached_property
    def _compiled(self) -> Callable[[np.ndarray], np.ndarray]:
        return self._compile()

    @functools.cached_property
    def _compiled_in_tiles(
        self,
    ) -> tuple[Callable[[np.ndarray], np.ndarray], dict[str, TiledConvolution]]:
        layers = {
            name: TiledConvolution(*pair) for name, pair in self._convolutions.items()
        }
        return (
            self._compile(only_stem=True) if onnx_graph.has_runtime() else self._stem
        ), layers

    def _compile(self, only_stem: bool = False) -> Callable[[np.ndarray], np.ndarray]:
        graph = onnx_graph.Graph()

        def convolve(name: str, maps: str, stride: int) -> str:
            kernel, shift = self._convolutions[name]
            pads = [len(kernel) // 2] * 4
            return graph.apply(
                "Conv",
                maps,
                kernel.transpose(3, 2, 0, 1),
                shift,
                strides=[stride] * 2,
                pads=pads,
            )

        pool = functools.partial(
            graph.apply, "MaxPool", kernel_shape=[3, 3], strides=[2, 2], pads=[1] * 4
        )
        relu, add = (
            functools.partial(graph.apply, operator) for operator in ("Relu", "Add")
        )
        image = graph.input(self._convolutions["conv1"][0].shape[2])
        maps = _resnet_forward(
            image, convolve, () if only_stem else self._convolutions, pool, relu, add
        )
        return graph.compile(
            maps if only_stem else graph.apply("GlobalAveragePool", maps)
        )

    def _stem(self, tensor: np.ndarray) -> np.ndarray:
        return _resnet_forward(tensor.transpose(1, 2, 0), self._convolve, ()).transpose(
            2, 0, 1
        )

    def _features(self, image: np.ndarray) -> np.ndarray:
        return _resnet_forward(image, self._convolve, self._convolutions).mean(
            axis=(0, 1)
        )

    def _convolve(self, name: str, maps: np.ndarray, stride: int) -> np.ndarray:
        kernel, shift = self._convolutions[name]
        return np.tensordot(_windows(maps, len(kernel), stride), kernel, 3) + shift


class BatchStatistics(NamedTuple):
    """Per-channel mean and unbiased variance of a batch norm layer's input, over ``n_values`` values per channel."""

    layer: str
    n_values: int
    mean: np.ndarray
    variance: np.ndarray


class BatchNormalizedNetwork:
    """A ResNet in training mode, where each batch is normalized by its own statistics."""

    def __init__(self, state_dict: Mapping[str, np.ndarray]):
        self._layers = {
            name: (
                norm,
                _Convolution(state_dict[f"{name}.weight"]),
                state_dict[f"{norm}.weight"],
                state_dict[f"{norm}.bias"],
            )
            for name, norm in _map_conv_to_norm(state_dict).items()
        }

    def statistics(self, tensors: np.ndarray) -> list[BatchStatistics]:
        """Run a forward pass on one batch and return the input statistics of each batch norm layer."""
        layer_stats = []

        def convolve(name: str, batch: np.ndarray, stride: int) -> np.ndarray:
            norm, convolution, gamma, bias = self._layers[name]
            maps = np.empty(
                (len(batch), len(bias), *batch[0, 0, ::stride, ::stride].shape),
                np.float32,
            )
            flat_maps = maps.reshape(*maps.shape[:2], -1)
            means = np.empty(maps.shape[:2])
            sum_sq = np.zeros(len(bias))
            # Sum squared deviations from each image's own means while it is in the CPU cache (Chan et al., 1983).
            for image, centred, mean_row in zip(batch, flat_maps, means, strict=True):
                activations = convolution(image, stride).reshape(centred.shape)
                mean_row[:] = image_mean = activations.mean(axis=1)
                np.subtract(activations, image_mean[:, None], out=centred)
                sum_sq += np.vecdot(centred, centred)
            n_values = maps.size // len(bias)
            mean = means.mean(axis=0)
            sum_sq += flat_maps.shape[-1] * np.square(means - mean).sum(axis=0)
            layer_stats.append(
                BatchStatistics(norm, n_values, mean, sum_sq / max(n_values - 1, 1))
            )
            scale = (gamma / np.sqrt(sum_sq / n_values + _BATCH_NORM_EPS)).astype(
                np.float32
            )
            for centred, shift in zip(
                flat_maps,
                ((means - mean) * scale + bias).astype(np.float32),
                strict=True,
            ):
                centred *= scale[:, None]
                centred += shift[:, None]
            return maps

        _resnet_forward(
            tensors,
            convolve,
            self._layers,
            lambda batch: np.stack(list(map(_max_pool_channels_first, batch))),
        )
        return layer_stats


class _Convolution(_LazyCompiledNetwork):
    """A zero-padded convolution over a single channels-first image."""

    def __init__(self, weight: np.ndarray):
        self._kernel = np.ascontiguousarray(weight.transpose(2, 3, 1, 0), np.float32)

    def __call__(self, image: np.ndarray, stride: int) -> np.ndarray:
        if not onnx_graph.has_runtime():
            windows = _windows(image.transpose(1, 2, 0), len(self._kernel), stride)
            return np.ascontiguousarray(
                np.tensordot(windows, self._kernel, 3).transpose(2, 0, 1)
            )
        if stride not in self._compiled:
            graph = onnx_graph.Graph()
            weight = self._kernel.transpose(3, 2, 0, 1)
            pads = [len(self._kernel) // 2] * 4
            maps = graph.apply(
                "Conv",
                graph.input(weight.shape[1]),
                weight,
                strides=[stride] * 2,
                pads=pads,
            )
            self._compiled[stride] = graph.compile(maps)
        return self._compiled[stride](image)

    @functools.cached_property
    def _compiled(self) -> dict[int, Callable[[np.ndarray], np.ndarray]]:
        return {}


class OnnxBackbone:
    """A pretrained network in ONNX format, such as ResNet-18. Requires ``onnxruntime``.

    The graph has one input with a dynamic batch axis, and three outputs: ``features`` (the input to the
    network's final dense layer) and that layer's ``classifier_weight`` and ``classifier_bias``.
    """

    def __init__(self, model: bytes):
        self.model = model

    def __reduce__(self):
        return OnnxBackbone, (self.model,)

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        return self._run(["features"], tensors)[0]

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256(self.model).hexdigest()

    def classifier(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and bias of the network's final layer. ``size`` is the input height and width."""
        dummy_input = np.zeros((1, 3, size, size), np.float32)
        return tuple(self._run(["classifier_weight", "classifier_bias"], dummy_input))

    def _run(self, output_names: list[str], tensors: np.ndarray) -> list[np.ndarray]:
        return self._session.run(
            output_names, {self._session.get_inputs()[0].name: tensors}
        )

    @functools.cached_property
    def _session(self):
        return onnx_graph.open_session(
            self.model, ("CUDAExecutionProvider", "CPUExecutionProvider")
        )


def _map_conv_to_norm(state_dict: Mapping[str, np.ndarray]) -> dict[str, str]:
    """Map each convolution's name to the name of the batch norm layer that follows it."""
    conv_names = sorted(
        name.removesuffix(".weight")
        for name, values in state_dict.items()
        if values.ndim == 4
    )
    return {
        name: name.replace("conv", "bn").replace("downsample.0", "downsample.1")
        for name in conv_names
    }


def _relu(maps: np.ndarray) -> np.ndarray:
    return np.maximum(maps, 0, out=maps)


def _max_pool(maps: np.ndarray) -> np.ndarray:
    return _windows(maps, 3, 2).max(axis=(-3, -2))


def _max_pool_channels_first(planes: np.ndarray) -> np.ndarray:
    """Apply the equivalent of ``_max_pool`` to post-ReLU, channels-first feature maps, pooling rows, then columns."""
    for _ in range(2):
        pooled = planes[:, ::2].copy("K")
        odd_rows = planes[:, 1::2]
        for neighbours in (pooled[:, : odd_rows.shape[1]], pooled[:, 1:]):
            np.maximum(neighbours, odd_rows[:, : neighbours.shape[1]], out=neighbours)
        planes = pooled.mT
    return planes


def _add_shortcut(maps: np.ndarray, shortcut: np.ndarray) -> np.ndarray:
    return np.add(maps, shortcut, out=maps)


def _resnet_forward[Maps](
    maps: Maps,
    convolve: Callable[[str, Maps, int], Maps],
    conv_names: Collection[str],
    pool: Callable[[Maps], Maps] = _max_pool,
    relu: Callable[[Maps], Maps] = _relu,
    add: Callable[[Maps, Maps], Maps] = _add_shortcut,
) -> Maps:
    """Run the ResNet forward pass on an image, a batch or a graph input and return the final feature maps.

    ``convolve`` applies the named convolution followed by its batch normalization.
    """
    return _apply_residual_blocks(
        pool(relu(convolve("conv1", maps, 2))), convolve, conv_names, relu, add
    )


def _apply_residual_blocks[Maps](
    maps: Maps,
    convolve: Callable[[str, Maps, int], Maps],
    conv_names: Collection[str],
    relu: Callable[[Maps], Maps] = _relu,
    add: Callable[[Maps, Maps], Maps] = _add_shortcut,
) -> Maps:
    for block in (
        name.removesuffix(".conv2") for name in conv_names if name.endswith(".conv2")
    ):
        has_downsample = f"{block}.downsample.0" in conv_names
        hidden = relu(convolve(f"{block}.conv1", maps, 2 if has_downsample else 1))
        shortcut = (
            convolve(f"{block}.downsample.0", maps, 2) if has_downsample else maps
        )
        maps = relu(add(convolve(f"{block}.conv2", hidden, 1), shortcut))
    return maps


def _windows(maps: np.ndarray, size: int, stride: int) -> np.ndarray:
    """Return zero-padded sliding windows over channels-last maps, shaped (..., rows, cols, size, size, channels)."""
    padded = np.pad(
        maps, [(0, 0)] * (maps.ndim - 3) + [(size // 2, size // 2)] * 2 + [(0, 0)]
    )
    return np.moveaxis(
        sliding_window_view(padded, (size, size), (-3, -2))[
            ..., ::stride, ::stride, :, :, :
        ],
        -3,
        -1,
    )
