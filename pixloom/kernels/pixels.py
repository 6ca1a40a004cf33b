"""Resampling and cropping of a single image, stored as a uint8 array with shape (height, width, 3)."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SOURCES_PER_BAND = 32
_NARROWEST_BAND, _WIDEST_BAND = 12, 256


class LazyResizedImage(NamedTuple):
    """A lazily resized image. Pixels are computed only for the requested window."""

    source: np.ndarray
    height: int
    width: int

    @property
    def shape(self) -> tuple[int, int, int]:
        return self.height, self.width, 3

    def window(self, rows: range, columns: range) -> np.ndarray:
        """Resample a window with an antialiased bilinear filter.

        The horizontal pass runs before the vertical pass, and each rounds its output to uint8.
        """
        source_height, source_width, _ = self.source.shape
        src_rows = _source_range(source_height, self.height, rows)
        channels = self.source[src_rows.start : src_rows.stop].transpose(2, 0, 1)

        horizontal = np.empty((3 * len(src_rows), len(columns)), np.uint8)
        for band, sources, weights, offset in _iter_bands(
            source_width, self.width, columns
        ):
            pixels = channels[:, :, sources.start : sources.stop].astype(
                np.float64, order="C"
            )
            np.add(
                pixels.reshape(len(horizontal), -1) @ weights.T,
                offset,
                out=horizontal[:, band],
                casting="unsafe",
            )

        channels = horizontal.reshape(3, len(src_rows), len(columns))
        result = np.empty((3, len(rows), len(columns)), np.uint8)
        for band, sources, weights, offset in _iter_bands(
            source_height, self.height, rows
        ):
            pixels = channels[
                :, sources.start - src_rows.start : sources.stop - src_rows.start
            ].astype(np.float64)
            np.add(weights @ pixels, offset, out=result[:, band], casting="unsafe")
        return result.transpose(1, 2, 0)


Image = np.ndarray | LazyResizedImage


def resize_short_side(image: Image, size: int) -> LazyResizedImage:
    """Lazily resize the short side to ``size``, preserving the aspect ratio. The long side is rounded down."""
    height, width, _ = image.shape
    short_side = min(height, width)
    return LazyResizedImage(
        to_array(image), size * height // short_side, size * width // short_side
    )


def crop(image: Image, top: int, left: int, size: int) -> np.ndarray:
    """Return the square crop starting at (``top``, ``left``), padding out-of-bounds pixels with black."""
    height, width, _ = image.shape
    rows = range(max(top, 0), min(top + size, height))
    columns = range(max(left, 0), min(left + size, width))
    if isinstance(image, LazyResizedImage):
        cropped = image.window(rows, columns)
    else:
        cropped = image[rows.start : rows.stop, columns.start : columns.stop]
    if len(rows) == len(columns) == size:
        return cropped
    padding = (
        (rows.start - top, top + size - rows.stop),
        (columns.start - left, left + size - columns.stop),
        (0, 0),
    )
    return np.pad(cropped, padding)


def to_array(image: Image) -> np.ndarray:
    """Return the full image as an array, materializing it if it is lazy."""
    return (
        image.window(range(image.height), range(image.width))
        if isinstance(image, LazyResizedImage)
        else image
    )


def materialize_if_cheaper(image: Image | None, n_crops: int) -> Image | None:
    """Materialize the image if that is cheaper than resampling ``n_crops`` squares. Elongated images stay lazy."""
    if isinstance(image, LazyResizedImage) and max(
        image.height, image.width
    ) < n_crops * min(image.height, image.width):
        return to_array(image)
    return image


def _iter_bands(
    n_sources: int, n_targets: int, targets: range
) -> Iterator[tuple[slice, range, np.ndarray, float]]:
    """Split the target indices into narrow bands, so each needs one small matrix product over a few source pixels."""
    band_size = min(
        max(_SOURCES_PER_BAND * n_targets // n_sources, _NARROWEST_BAND), _WIDEST_BAND
    )
    for start in range(0, len(targets), band_size):
        band = slice(start, start + band_size)
        yield band, *_band_weights(n_sources, n_targets, targets[band])


def _source_range(n_sources: int, n_targets: int, targets: range) -> range:
    """Return the range of source indices that can contribute to any of the target indices."""
    support = 2 * max(n_sources, n_targets)
    low = ((2 * targets[0] + 1) * n_sources - support) // (2 * n_targets)
    high = ((2 * targets[-1] + 1) * n_sources + support) // (2 * n_targets)
    return range(max(low, 0), min(high + 1, n_sources))


@functools.lru_cache(maxsize=256)
def _band_weights(
    n_sources: int, n_targets: int, targets: range
) -> tuple[range, np.ndarray, float]:
    """Return a band's source range, triangle filter weights, and the rounding offset to add before truncating."""
    sources = _source_range(n_sources, n_targets, targets)
    source_centres = (2 * np.arange(sources.start, sources.stop) + 1) * n_targets
    target_centres = (2 * np.arange(targets.start, targets.stop) + 1) * n_sources
    weights = np.maximum(
        0,
        2 * max(n_sources, n_targets)
        - np.abs(source_centres - target_centres[:, None]),
    )
    totals = weights.sum(axis=1, keepdims=True)
    # Each weighted mean is a multiple of 1 / total. Adding a quarter of that rounds exact halves up despite
    # floating-point error and changes no other result, so the output matches round-half-up integer arithmetic.
    return sources, weights / totals, 0.5 + 0.25 / totals.max()
