"""Image transform steps, and presets for training and inference."""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from pixloom import defaults
from pixloom.kernels.pixels import Image, crop, resize_short_side, to_array

_CROP_COLUMNS = {"crop_top": "INT", "crop_left": "INT"}


class Step(ABC):
    """Base class for one step of an image transform.

    ``metadata`` is passed in with a uniform random value for each name in ``draws``. Values that the step writes
    under the names in ``reports`` become columns of the declared types. A step returns None to reject an image.
    """

    draws: ClassVar[tuple[str, ...]] = ()
    reports: ClassVar[dict[str, str]] = {}
    makes_tensor: ClassVar[bool] = False

    @abstractmethod
    def apply(self, image: Image, metadata: dict) -> Image | None:
        """Return the transformed image, or None if the image is rejected."""


@dataclass(frozen=True)
class Resize(Step):
    """Scale the short side to ``size``. If a crop follows, only pixels inside the crop window are computed."""

    size: int = defaults.SHORT_SIDE
    reports = {"resized_height": "INT", "resized_width": "INT"}

    def apply(self, image: Image, metadata: dict) -> Image:
        resized = resize_short_side(image, self.size)
        metadata.update(resized_height=resized.height, resized_width=resized.width)
        return resized


@dataclass(frozen=True)
class CenterCrop(Step):
    """Crop the central square, padding smaller images with black. Crop offsets are rounded half to even."""

    size: int = defaults.CROP_SIZE
    reports = _CROP_COLUMNS

    def apply(self, image: Image, metadata: dict) -> Image:
        margins = ((side - self.size) / 2 for side in image.shape[:2])
        top, left = (round(margin) if margin > 0 else int(margin) for margin in margins)
        metadata.update(crop_top=top, crop_left=left)
        return crop(image, top, left, self.size)


@dataclass(frozen=True)
class RandomCrop(Step):
    """Crop a square at a uniformly random offset. Images smaller than the crop are rejected."""

    size: int = defaults.CROP_SIZE
    draws = ("vertical", "horizontal")
    reports = _CROP_COLUMNS

    def apply(self, image: Image, metadata: dict) -> Image | None:
        n_top_offsets, n_left_offsets = (
            side - self.size + 1 for side in image.shape[:2]
        )
        if min(n_top_offsets, n_left_offsets) < 1:
            return None
        top = int(metadata["vertical"] * n_top_offsets)
        left = int(metadata["horizontal"] * n_left_offsets)
        metadata.update(crop_top=top, crop_left=left)
        return crop(image, top, left, self.size)


@dataclass(frozen=True)
class RandomFlip(Step):
    """Flip the image horizontally with the given probability."""

    probability: float = defaults.FLIP_PROBABILITY
    draws = ("flip",)
    reports = {"flipped": "BOOLEAN"}

    def apply(self, image: Image, metadata: dict) -> Image:
        metadata["flipped"] = metadata["flip"] < self.probability
        return to_array(image)[:, ::-1] if metadata["flipped"] else image


@dataclass(frozen=True)
class ToTensor(Step):
    """Convert uint8 pixels to a channel-first float32 tensor with values in [0, 1]."""

    makes_tensor = True

    def apply(self, image: Image, metadata: dict) -> np.ndarray:
        return np.divide(
            to_array(image).transpose(2, 0, 1), 255, dtype=np.float32, order="C"
        )


@dataclass(frozen=True)
class Normalize(Step):
    """Standardize each channel of a tensor. For uint8 input, also do the ``ToTensor`` conversion in the same pass."""

    mean: tuple[float, float, float] = defaults.CHANNEL_MEAN
    std: tuple[float, float, float] = defaults.CHANNEL_STD
    makes_tensor = True

    def apply(self, image: Image, metadata: dict) -> np.ndarray:
        values = to_array(image)
        if values.dtype != np.uint8:
            return self._standardize(values.reshape(3, -1)).reshape(values.shape)
        tensor = np.empty((3, *values.shape[:2]), np.float32)
        for channel, lookup_table in enumerate(self._byte_tables):
            lookup_table.take(values[:, :, channel], out=tensor[channel], mode="clip")
        return tensor

    @functools.cached_property
    def _byte_tables(self) -> np.ndarray:
        return self._standardize(np.arange(256) / 255)

    def _standardize(self, channels: np.ndarray) -> np.ndarray:
        return (
            (channels - np.array(self.mean)[:, None]) / np.array(self.std)[:, None]
        ).astype(np.float32)


@dataclass(frozen=True)
class Apply(Step):
    """Apply a custom function to a copy of the array. It may modify the copy in place or return a different size."""

    function: Callable[[np.ndarray], np.ndarray]

    def apply(self, image: Image, metadata: dict) -> np.ndarray:
        return np.asarray(self.function(to_array(image).copy()))


TRAIN_STEPS = (Resize(), RandomCrop(), RandomFlip(), Normalize())
INFERENCE_STEPS = (Resize(), CenterCrop(), Normalize())
PRESETS = {"train": TRAIN_STEPS, "val": INFERENCE_STEPS, "inference": INFERENCE_STEPS}
