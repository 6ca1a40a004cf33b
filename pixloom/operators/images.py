"""Transforms for image DataFrames.

An image DataFrame has ``height``, ``width`` and ``pixels`` (row-major, interleaved uint8 RGB). All steps of a
transform, and the output encoder that consumes their result, run in one Arrow stage. Intermediate pixels and
tensors therefore never leave the task, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixloom import defaults
from pixloom.functions.draws import uniform
from pixloom.kernels.arrow import to_lists, scatter_with_nulls
from pixloom.kernels.pixels import Image, materialize_if_cheaper, to_array
from pixloom.operators import image_steps
from pixloom.operators.image_steps import Step
from pixloom.operators.manifest import build_manifest
from pixloom.quality import report
from pixloom.runtime import set_if_unset, ship_library
from pixloom.sources.decoding import decode_images, set_aside_undecodable
from pixloom.storage import materialize, write_table

ImageFunction = Callable[[np.ndarray], np.ndarray]
Steps = Sequence[Step | ImageFunction]

_IMAGE_COLUMNS = ("height", "width", "pixels")
_TENSOR_COLUMNS = ("shape", "tensor")
_BYTES_PER_CHUNK = 8 << 20


class Output(NamedTuple):
    """A transform's output format: a DDL schema and a function that encodes transformed arrays as its columns."""

    schema: str
    encode: Callable[[list[np.ndarray]], Sequence[pa.Array | Sequence]]


class _TransformResult(NamedTuple):
    array: np.ndarray | None
    notes: dict


def pixel_bytes(image: np.ndarray) -> bytes:
    """Serialize an image to the binary format of the ``pixels`` column."""
    if image.dtype != np.uint8 or image.shape[2:] != (3,):
        raise ValueError(
            "an image must be an array of unsigned bytes, shaped height x width x 3"
        )
    if image.flags.c_contiguous:
        return image.tobytes()
    # Copying channel by channel is several times faster than tobytes on a flipped or channel-first layout.
    return np.stack(tuple(image.transpose(2, 0, 1)), axis=-1).tobytes()


def _encode_pixels(images: list[np.ndarray]) -> list[list]:
    heights, widths = ([image.shape[axis] for image in images] for axis in (0, 1))
    return [heights, widths, [pixel_bytes(image) for image in images]]


def _encode_tensors(tensors: list[np.ndarray]) -> list:
    return [[tensor.shape for tensor in tensors], to_lists(tensors)]


PIXELS = Output("height INT, width INT, pixels BINARY", _encode_pixels)
TENSORS = Output("shape ARRAY<INT>, tensor ARRAY<FLOAT>", _encode_tensors)


def is_valid_image() -> Column:
    """Check that both dimensions are positive and ``pixels`` has exactly ``height * width * 3`` bytes."""
    height, width = col("height"), col("width")
    return (
        (height > 0)
        & (width > 0)
        & (length("pixels") == height.cast("double") * width * 3)
    )


def transform_images(
    images: DataFrame,
    steps: Steps,
    output: Output | None = None,
    key: Sequence[Column | str] = (),
    seed: int = defaults.SEED,
    epochs: Sequence[int] | None = None,
) -> DataFrame:
    """Apply ``steps`` and replace the image columns with the step metadata and the ``output`` columns.

    The default output is ``TENSORS`` if a step produces tensors, otherwise ``PIXELS``. Tensor steps also accept
    input in the ``TENSORS`` format. Random steps are seeded by ``seed`` and ``key``. With ``epochs``, each image
    yields one row per ``epoch`` with new random values, but it is sent to its task and run through the leading
    deterministic steps only once. No rows are dropped: the new columns are null for invalid or rejected images.
    """
    steps, is_tensor_input = _validate_steps(steps, key), "pixels" not in images.columns
    output = output or (
        TENSORS
        if is_tensor_input or any(step.makes_tensor for step in steps)
        else PIXELS
    )
    metadata_cols = {"epoch": "INT"} if epochs else {}
    metadata_cols |= {
        name: dtype for step in steps for name, dtype in step.reports.items()
    }
    added_schema = StructType.fromDDL(
        ", ".join(
            [
                *(f"{name} {dtype}" for name, dtype in metadata_cols.items()),
                output.schema,
            ]
        )
    )
    passthrough_schema = images.drop(
        *(_TENSOR_COLUMNS if is_tensor_input else _IMAGE_COLUMNS), *added_schema.names
    ).schema
    added_arrow_schema = to_arrow_schema(added_schema)
    output_epochs = list(epochs or [None])
    random_streams = [
        f"{name}/{index}" for index, step in enumerate(steps) for name in step.draws
    ]
    epoch_keys = [[*key, lit(epoch)] for epoch in epochs] if epochs else [key]
    random_cols = [
        uniform(stream, seed, *key_cols)
        for key_cols in epoch_keys
        for stream in random_streams
    ]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            arrays = _iter_tensors(batch) if is_tensor_input else _iter_images(batch)
            for chunk in _chunk_by_size(
                _run_steps(arrays, batch["_draws"].to_pylist(), steps, output_epochs)
            ):
                source_indices = np.arange(offset, offset + len(chunk)) // len(
                    output_epochs
                )
                passthrough_arrays = [
                    batch[name].take(source_indices)
                    for name in passthrough_schema.names
                ]
                yield pa.record_batch(
                    passthrough_arrays
                    + _build_output_columns(
                        chunk, metadata_cols, output, added_arrow_schema
                    ),
                    passthrough_schema.names + added_schema.names,
                )
                offset += len(chunk)

    ship_library(images.sparkSession)
    # Small batches let the JVM decode the next images while Python works, and limit worker memory use.
    set_if_unset(
        images.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BYTES_PER_CHUNK)},
    )
    input_cols = {"_draws": F.array(*random_cols).cast("array<double>")}
    if not is_tensor_input:
        input_cols["pixels"] = when(is_valid_image(), col("pixels"))
    return images.withColumns(input_cols).mapInArrow(
        transform_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


def resize_images(
    images: DataFrame, size: int = defaults.SHORT_SIDE, output: Output = PIXELS
) -> DataFrame:
    """Scale every image so that its short side is ``size``, with antialiased bilinear resampling."""
    return transform_images(images, [image_steps.Resize(size)], output).drop(
        *image_steps.Resize.reports
    )


def center_crop(
    images: DataFrame, size: int = defaults.CROP_SIZE, output: Output = PIXELS
) -> DataFrame:
    """Crop the central square of every image, padding with black if needed, and add ``crop_top`` and ``crop_left``."""
    return transform_images(images, [image_steps.CenterCrop(size)], output)


def random_crop(
    images: DataFrame,
    key: Sequence[str],
    size: int = defaults.CROP_SIZE,
    seed: int = defaults.SEED,
    strict: bool = False,
    output: Output = PIXELS,
) -> DataFrame:
    """Crop a random square from every image and add its offsets. Undersized images give nulls, or fail if strict."""
    if strict:
        undersized_images = images.filter(least("height", "width") < size).select(
            *key, "height", "width"
        )
        report(undersized_images, f"images too small for a crop of {size}", strict)
    return transform_images(images, [image_steps.RandomCrop(size)], output, key, seed)


def random_flip(
    images: DataFrame,
    key: Sequence[str],
    probability: float = defaults.FLIP_PROBABILITY,
    seed: int = defaults.SEED,
    output: Output = PIXELS,
) -> DataFrame:
    """Flip each image horizontally with the given probability, and add a ``flipped`` flag."""
    return transform_images(
        images, [image_steps.RandomFlip(probability)], output, key, seed
    )


def to_tensor(images: DataFrame, output: Output = TENSORS) -> DataFrame:
    """Convert every image to a flattened, channel-first ``tensor`` of values in [0, 1], with its ``shape``."""
    return transform_images(images, [image_steps.ToTensor()], output)


def normalize_channels(
    images: DataFrame,
    mean: tuple[float, float, float] = defaults.CHANNEL_MEAN,
    std: tuple[float, float, float] = defaults.CHANNEL_STD,
    output: Output = TENSORS,
) -> DataFrame:
    """Standardize each channel of the ``to_tensor`` output. Raw images are converted to tensors in the same pass."""
    return transform_images(images, [image_steps.Normalize(mean, std)], output)


def preprocess_images(
    images: DataFrame,
    preset: str,
    output: Output = TENSORS,
    key: Sequence[str] = (),
    seed: int = defaults.SEED,
) -> DataFrame:
    """Build backbone input tensors using the ``train``, ``val`` or ``inference`` preset."""
    return transform_images(images, image_steps.PRESETS[preset], output, key, seed)


def map_images(
    images: DataFrame, function: ImageFunction | None, output: Output = PIXELS
) -> DataFrame:
    """Apply a function that takes and returns a height x width x 3 uint8 array. None leaves images unchanged."""
    return transform_images(images, [] if function is None else [function], output)


def image_dataset(
    files: DataFrame,
    steps: Steps = (),
    output: Output | None = None,
    seed: int = defaults.SEED,
    quarantine_dir: str | None = None,
    strict: bool = False,
    labelled: bool | Column | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Build and persist samples (``id``, ``label`` and transformed image) from the files ``build_manifest`` selects.

    Without steps the decoded image is unchanged. Each file is decoded once; undecodable files are quarantined,
    or fail the job if strict. The samples are written once, to a new table at ``destination`` or to scratch space.
    The written table also has a row for each undecodable file, with the error in ``problem``.
    """
    images = decode_images(build_manifest(files, labelled))
    if steps or output:
        images = transform_images(images, steps, output, ["path"], seed)
    samples = (
        write_table(images, destination)
        if destination
        else materialize(images, "samples")
    )
    return set_aside_undecodable(samples, quarantine_dir, strict)


def _validate_steps(steps: Steps, key: Sequence[Column | str]) -> list[Step]:
    steps = [
        step if isinstance(step, Step) else image_steps.Apply(step) for step in steps
    ]
    if not key and any(step.draws for step in steps):
        raise ValueError("random steps need the key columns that tell the images apart")
    makes_tensor = [
        step.makes_tensor for step in steps if not isinstance(step, image_steps.Apply)
    ]
    if makes_tensor != sorted(makes_tensor):
        raise ValueError("steps on pixels must come before those that make a tensor")
    return steps


def _iter_images(batch: pa.RecordBatch) -> Iterator[np.ndarray | None]:
    sizes = (batch[name].to_pylist() for name in ("height", "width"))
    for pixels, height, width in zip(batch["pixels"], *sizes, strict=True):
        yield (
            np.frombuffer(pixels.as_buffer(), np.uint8).reshape(height, width, 3)
            if pixels.is_valid
            else None
        )


def _iter_tensors(batch: pa.RecordBatch) -> Iterator[np.ndarray | None]:
    for tensor, shape in zip(batch["tensor"], batch["shape"].to_pylist(), strict=True):
        yield tensor.values.to_numpy().reshape(shape) if tensor.is_valid else None


def _run_steps(
    images: Iterator[np.ndarray | None],
    random_values: list[list[float]],
    steps: Sequence[Step],
    epochs: Sequence[int | None],
) -> Iterator[_TransformResult]:
    first_random_index = next(
        (index for index, step in enumerate(steps) if step.draws), len(steps)
    )
    for source_image, random_iter in zip(images, map(iter, random_values), strict=True):
        base_metadata = {}
        base_image = materialize_if_cheaper(
            _apply_steps(
                steps[:first_random_index], source_image, base_metadata, random_iter
            ),
            len(epochs),
        )
        for epoch in epochs:
            metadata = {**base_metadata, "epoch": epoch}
            image = _apply_steps(
                steps[first_random_index:], base_image, metadata, random_iter
            )
            yield _TransformResult(None if image is None else to_array(image), metadata)


def _apply_steps(
    steps: Sequence[Step],
    image: Image | None,
    metadata: dict,
    random_values: Iterator[float],
) -> Image | None:
    for step in steps:
        metadata.update((name, next(random_values)) for name in step.draws)
        image = None if image is None else step.apply(image, metadata)
    return image


def _chunk_by_size(
    results: Iterator[_TransformResult],
) -> Iterator[list[_TransformResult]]:
    """Chunk results by output size in bytes, since a batch of thumbnails can grow into gigabytes of tensors."""
    chunk, chunk_bytes = [], 0
    for result in results:
        chunk.append(result)
        chunk_bytes += 0 if result.array is None else result.array.nbytes
        if chunk_bytes >= _BYTES_PER_CHUNK:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _build_output_columns(
    chunk: list[_TransformResult],
    metadata_cols: Iterable[str],
    output: Output,
    schema: pa.Schema,
) -> list[pa.Array]:
    metadata_arrays = [
        pa.array([metadata.get(name) for _, metadata in chunk], schema.field(name).type)
        for name in metadata_cols
    ]
    output_types = schema.types[len(metadata_arrays) :]
    arrays = [array for array, _ in chunk if array is not None]
    valid_mask = [array is not None for array, _ in chunk]
    encoded = output.encode(arrays) if arrays else [[]] * len(output_types)
    return metadata_arrays + [
        scatter_with_nulls(pa.array(values, dtype), valid_mask)
        for values, dtype in zip(encoded, output_types, strict=True)
    ]
