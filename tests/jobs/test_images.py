"""Test the image jobs against pixel-level NumPy references."""

import math

import numpy as np
import pandas as pd
import pytest
from fitloom.images.filters import KERNELS
from fitloom.plans.images import vehicles
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def runs(start_jobs, odd_dir):
    jobs = (
        vehicles.image_feature_maps,
        vehicles.image_augmentation,
        vehicles.image_kernel_gallery,
    )
    return start_jobs(odd_dir, *jobs)


def load_images(runs, dir_pattern: str) -> pd.DataFrame:
    """Return `picture` and `label`, indexed by id, for valid images under matching directories."""
    files = runs.table("image_files").dropna().set_index("image_id")
    valid_images = {}
    for image in files[
        files.file_path.str.fullmatch(f"{dir_pattern}/[^/]*")
    ].itertuples():
        shape = int(image.height), int(image.width), int(image.channels)
        pixels = image.pixels.astype(float)
        class_dir = image.file_path.split("/")[2]
        if (
            0 < len(pixels) == math.prod(shape)
            and ((pixels >= 0) & (pixels <= 255)).all()
        ):
            label = (
                int(class_dir)
                if class_dir.isdigit()
                else vehicles.CLASSES.index(class_dir)
            )
            valid_images[image.Index] = {
                "picture": pixels.reshape(shape),
                "label": label,
            }
    return pd.DataFrame.from_dict(valid_images, "index").rename_axis("image_id")


def to_grayscale(image: np.ndarray) -> np.ndarray:
    return image @ ([0.299, 0.587, 0.114] if image.shape[2] == 3 else [1.0])


def convolve_relu(image: np.ndarray, kernel) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(image, 1), (3, 3))
    return np.tensordot(windows, kernel).clip(0)


def test_feature_maps_match_reference_convolution(runs):
    def build_resize_matrix(size):
        positions = (np.arange(400) + 0.5) * size / 400 - 0.5
        return np.column_stack(
            [np.interp(positions, range(size), unit) for unit in np.eye(size)]
        )

    expected = []
    for image_id, image in load_images(
        runs, "vehicles/(train|valid)/(car|truck)"
    ).picture.items():
        resized = (
            build_resize_matrix(image.shape[0])
            @ to_grayscale(image)
            @ build_resize_matrix(image.shape[1]).T
        )
        embossed = convolve_relu(resized, [[-2, -1, 0], [-1, 1, 1], [0, 1, 2]])
        pooled = embossed.reshape(200, 2, 200, 2).max(axis=(1, 3))
        expected.append(
            (image_id, pooled.max(), pooled.mean(1), pooled.mean(0), pooled.ravel())
        )
    result = runs[vehicles.image_feature_maps]
    expected = pd.DataFrame(expected, columns=[*result.columns, "feature_map"])
    assert_same_rows(result, expected.drop(columns="feature_map"))
    published = runs.published(vehicles.image_feature_maps, "feature_maps")
    published["feature_map"] = [
        np.frombuffer(content, "<f4") for content in published.feature_map
    ]
    assert_same_rows(published, expected)


def test_gallery_applies_every_kernel_to_every_image(runs):
    originals = load_images(runs, "vehicles/(train|valid)/(car|truck)").picture
    result = runs[vehicles.image_kernel_gallery]
    assert len(result) == len(KERNELS) * len(originals)
    for row in result.itertuples():
        rectified = convolve_relu(
            to_grayscale(originals[row.image_id]), KERNELS[row.kernel]
        )
        padded = np.pad(rectified, [(0, size % 2) for size in rectified.shape])
        pooled = padded.reshape(row.height, 2, row.width, 2).max(axis=(1, 3))
        np.testing.assert_allclose(np.stack(row.pixel_rows), pooled, atol=1e-3)


def test_augmented_pixels_match_reported_parameters(runs):
    originals = load_images(runs, "vehicles/train/(car|truck)").picture
    result = runs[vehicles.image_augmentation]
    assert sorted(result.image_id) == sorted(originals.index)
    assert (
        result.contrast.between(0.9, 1.1).all() and result.angle.between(-36, 36).all()
    )
    assert set(result.flipped) == {False, True} and result.angle.is_unique
    for row in result.itertuples():
        source = originals[row.image_id] / 255
        means = source.mean(axis=(0, 1))
        source = (means + row.contrast * (source - means)).clip(0, 1)
        margin = max(source.shape)
        pad_width = [(margin, margin), (margin, margin), (0, 0)]
        padded = np.pad(
            np.fliplr(source) if row.flipped else source, pad_width, "symmetric"
        )
        centre = complex(row.width - 1, row.height - 1) / 2
        grid = np.add.outer(1j * np.arange(row.height), np.arange(row.width))
        src_coords = (
            (grid - centre) * np.exp(1j * np.radians(row.angle))
            + centre
            + margin * (1 + 1j)
        )
        expected = 0
        for dy, dx in np.ndindex(2, 2):
            y = np.floor(src_coords.imag).astype(int) + dy
            x = np.floor(src_coords.real).astype(int) + dx
            weight = (1 - np.abs(src_coords.imag - y)) * (
                1 - np.abs(src_coords.real - x)
            )
            expected += weight[:, :, None] * padded[y, x]
        np.testing.assert_allclose(row.pixels, expected.ravel(), atol=1e-6)
