"""Tests that image transforms match their reference implementations pixel for pixel."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from pixloom.kernels import pixels
from pixloom.operators import image_steps as steps
from pixloom.operators import images
from pixloom.operators.sampling import explode_epochs
from pixloom.plans import images as queries
from pixloom.runtime import create_small_dataframe
from pixloom.sources.tables import SCHEMAS, read_table
from tests import brute_force, pictures
from tests.comparing import (
    assert_plausible_count,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module", params=["small_dir", "unusual_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def originals(folder):
    return brute_force.load_images(folder)


@pytest.fixture(scope="module")
def resized(originals):
    return {
        image_id: brute_force.resize(image) for image_id, image in originals.items()
    }


def make_images_df(spark, *arrays):
    rows = [
        (image_id, *array.shape[:2], array.tobytes())
        for image_id, array in enumerate(arrays)
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["decoded_images"])


def digest(image):
    return hashlib.sha256(image.tobytes()).hexdigest()


def compute_channel_stats(tensors):
    return [
        (
            image_id,
            channel,
            values.min(),
            values.max(),
            abs(values).mean(),
            brute_force.spatial_moment(values),
        )
        for image_id, tensor in tensors.items()
        for channel, values in enumerate(tensor)
    ]


def test_resampling_single_row():
    row = np.array([[[value] * 3 for value in (0, 100, 200, 240)]], np.uint8)
    assert pixels.to_array(pixels.LazyResizedImage(row, 1, 2))[0, :, 0].tolist() == [
        71,
        203,
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 90),
    st.integers(1, 90),
    st.integers(1, 40),
    st.integers(0, 39),
    st.sampled_from([2, 256]),
)
def test_resampling_is_exact_for_any_size_and_window(
    height, width, size, offset, levels
):
    image = (pictures.make_noise_image(height, width) % np.uint16(levels)).astype(
        np.uint8
    )
    expected = brute_force.resize(image, size)
    scaled = pixels.resize_short_side(image, size)
    np.testing.assert_array_equal(pixels.to_array(scaled), expected)
    window = offset % size, -2, 9
    np.testing.assert_array_equal(
        pixels.crop(scaled, *window), brute_force.window(expected, *window)
    )


def test_resize(spark, folder, resized):
    expected = [
        (image_id, *image.shape[:2], digest(image))
        for image_id, image in resized.items()
    ]
    assert_same_rows(queries.resize_images(spark, folder), expected)


def test_center_crop(spark, folder, originals):
    offsets = {
        image_id: tuple(map(brute_force.centre, image.shape[:2]))
        for image_id, image in originals.items()
    }
    expected = [
        (key, *offset, digest(brute_force.window(originals[key], *offset)))
        for key, offset in offsets.items()
    ]
    assert_same_rows(queries.center_crop(spark, folder), expected)


def test_random_crop_matches_reported_offsets(spark, folder, originals):
    rows = queries.random_crop(spark, folder).collect()
    assert len(rows) == 2 * len(originals)
    for image_id, _, ok, top, left, result in rows:
        image = originals[image_id]
        assert ok == (min(image.shape[:2]) >= 224)
        assert (
            result == digest(image[top : top + 224, left : left + 224])
            if ok
            else top is left is result is None
        )


def test_random_flip_matches_flipped_flag(spark, folder, originals):
    rows = queries.random_flip(spark, folder).collect()
    assert len(rows) == 2 * len(originals)
    for row in rows:
        assert row.digest == digest(
            originals[row.image_id][:, :: -1 if row.flipped else 1]
        )


def test_map_images_applies_custom_functions(spark, folder, originals):
    expected = [
        (image_id, name, *result.shape[:2], digest(result))
        for image_id, image in originals.items()
        for name, result in {
            "none": image,
            "invert": ~image,
            "halve": image[::2, ::2],
        }.items()
    ]
    assert_same_rows(queries.map_images(spark, folder), expected)


def test_to_tensor(spark, folder, originals):
    expected = []
    for image_id, image in originals.items():
        tensor = image.transpose(2, 0, 1).reshape(3, -1) / 255
        moments = (tensor * np.arange(1, tensor.size + 1).reshape(3, -1)).sum(axis=1)
        expected += [
            (image_id, c, v.size, v.min(), v.max(), v.mean(), moments[c])
            for c, v in enumerate(tensor)
        ]
    assert_same_rows(queries.to_tensor(spark, folder), expected, 1e-7)


def test_normalize(spark, folder, originals):
    tensors = {
        image_id: brute_force.normalize(image) for image_id, image in originals.items()
    }
    assert_same_rows(
        queries.normalize_channels(spark, folder), compute_channel_stats(tensors), 1e-7
    )


def test_inference_preset(spark, folder, originals):
    tensors = {
        image_id: brute_force.inference_tensor(image)
        for image_id, image in originals.items()
    }
    assert_same_rows(
        queries.preprocess_inference(spark, folder),
        compute_channel_stats(tensors),
        1e-7,
    )


@pytest.mark.parametrize(
    ("query", "variants"),
    [(queries.preprocess_train, 2), (queries.preprocess_images, 3)],
)
def test_presets_match_reported_transform_parameters(
    spark, folder, resized, query, variants
):
    rows = query(spark, folder).collect()
    assert len(rows) == variants * len(resized)
    for image_id, _, height, width, top, left, flipped, moment in rows:
        assert (height, width) == resized[image_id].shape[:2]
        crop = resized[image_id][top : top + 224, left : left + 224][
            :, :: -1 if flipped else 1
        ]
        assert crop.shape == (224, 224, 3)
        assert moment == pytest.approx(
            brute_force.spatial_moment(brute_force.normalize(crop))
        )


def test_preprocess_returns_full_tensors_in_one_stage_without_shuffle(spark):
    image = pictures.make_noise_image(375, 500)
    preprocessed_df = images.preprocess_images(make_images_df(spark, image), "val")
    row = preprocessed_df.first()
    plan = get_executed_plan(preprocessed_df)
    assert (row.resized_height, row.resized_width, row.crop_top, row.crop_left) == (
        256,
        341,
        16,
        58,
    )
    np.testing.assert_allclose(
        np.reshape(row.tensor, row.shape),
        brute_force.inference_tensor(image),
        atol=1e-6,
    )
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def test_transforms_return_full_images_and_tensors_by_default(spark):
    image = pictures.make_noise_image(20, 31)
    source_df = make_images_df(spark, image)
    cases = [
        (images.resize_images(source_df), brute_force.resize(image)),
        (images.center_crop(source_df, 24), brute_force.window(image, -2, 4, 24)),
        (images.random_flip(source_df, ["image_id"], probability=1), image[:, ::-1]),
        (images.map_images(source_df, None), image),
        (images.map_images(source_df, np.rot90), np.rot90(image)),
    ]
    for result_df, expected in cases:
        np.testing.assert_array_equal(
            pictures.row_to_pixels(result_df.first()), expected
        )
    cropped = images.random_crop(source_df, ["image_id"], 20).first()
    np.testing.assert_array_equal(
        pictures.row_to_pixels(cropped), image[:, cropped.crop_left :][:, :20]
    )
    row = images.to_tensor(source_df).first()
    np.testing.assert_allclose(
        np.reshape(row.tensor, row.shape), image.transpose(2, 0, 1) / 255
    )


def test_separate_steps_match_fused_steps(spark):
    source_df = make_images_df(spark, pictures.make_noise_image(20, 31))
    cropped_df = images.center_crop(
        images.center_crop(images.resize_images(source_df, 9), 6), 6
    )
    separate = images.transform_images(
        cropped_df, [steps.ToTensor(), steps.Normalize()]
    ).first()
    fused = images.transform_images(
        source_df, [steps.Resize(9), steps.CenterCrop(6), steps.Normalize()]
    ).first()
    assert separate.tensor == pytest.approx(fused.tensor, abs=1e-6)


def test_normalize_accepts_tensor_input(spark):
    image = pictures.make_noise_image(4, 5)
    row = images.normalize_channels(
        images.to_tensor(make_images_df(spark, image))
    ).first()
    np.testing.assert_allclose(
        np.reshape(row.tensor, row.shape), brute_force.normalize(image), atol=1e-6
    )


def test_all_epochs_are_augmented_in_one_pass_per_image(spark):
    pass_count = spark.sparkContext.accumulator(0)
    source_df = make_images_df(spark, pictures.make_noise_image(20, 31))
    transforms = [steps.Resize(12), steps.RandomCrop(8), steps.RandomFlip()]
    pipeline = [lambda image: pass_count.add(1) or image, *transforms]
    single_pass_df = images.transform_images(
        source_df, pipeline, key=["image_id"], epochs=range(5)
    )
    assert (
        len(rows := collect_sorted_rows(single_pass_df.select("epoch", "pixels")))
        == 5 * pass_count.value
        == 5
    )
    per_epoch_df = images.transform_images(
        explode_epochs(source_df, range(5)), pipeline, key=["image_id", "epoch"]
    )
    assert rows == collect_sorted_rows(per_epoch_df.select("epoch", "pixels"))


def test_image_dataset_respects_labelled_flag_and_decodes_once(spark):
    files_df = create_small_dataframe(
        spark,
        [
            (
                "pets/cat.png",
                "pets",
                None,
                pictures.encode_png(pictures.make_noise_image(2, 2)),
            )
        ],
        SCHEMAS["image_files"],
    )
    samples_df = images.image_dataset(files_df, labelled=True)
    assert collect_sorted_rows(samples_df.select("id", "label", "height")) == [
        ("cat", 0, 2)
    ]
    assert "pixloom_decode_image" not in get_executed_plan(samples_df)


def test_extreme_aspect_ratio_does_not_materialize_full_resized_image(spark):
    row = images.preprocess_images(
        make_images_df(spark, np.zeros((1, 1_000_000, 3), np.uint8)), "inference"
    ).first()
    assert row.resized_width == 256_000_000
    assert row.tensor[:: 224 * 224] == pytest.approx([-2.117904, -2.035714, -1.804444])


def test_random_augmentations_are_uniform_independent_and_reproducible(spark):
    source_df = spark.range(2400).withColumns(
        {"height": lit(2), "width": lit(3), "pixels": lit(bytes(18))}
    )

    def collect_augmentations(df, seed=42):
        augmented_df = images.transform_images(
            df, [steps.RandomCrop(1), steps.RandomFlip()], key=["id"], seed=seed
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                augmented_df.select("id", "crop_top", "crop_left", "flipped")
            )
        ]

    outcomes = collect_augmentations(source_df)
    assert len(set(outcomes)) == 12
    for count in Counter(outcomes).values():
        assert_plausible_count(count, 2400, 1 / 12)
    assert (
        outcomes
        == collect_augmentations(source_df.repartition(3))
        != collect_augmentations(source_df, seed=1)
    )


def test_invalid_image_rows_are_preserved(spark, unusual_dir):
    source_df = read_table(spark, unusual_dir, "decoded_images")
    rows = images.center_crop(source_df, 2).collect()
    assert len(rows) == source_df.count()
    assert {row.image_id for row in rows if row.pixels} == brute_force.load_images(
        unusual_dir
    ).keys()


def test_invalid_usage_raises_descriptive_errors(spark):
    source_df = make_images_df(spark, pictures.make_noise_image(3, 3))
    with pytest.raises(ValueError, match="too small"):
        images.random_crop(source_df, ["image_id"], strict=True)
    with pytest.raises(ValueError, match="key columns"):
        images.preprocess_images(source_df, "train")
    with pytest.raises(ValueError, match="must come before"):
        images.transform_images(source_df, [steps.ToTensor(), steps.CenterCrop()])
    with pytest.raises(PythonException, match="unsigned bytes"):
        images.map_images(source_df, lambda image: image / 2).collect()
