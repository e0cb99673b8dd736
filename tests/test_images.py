"""Tests for image transforms, using images small enough to verify by hand."""

import numpy as np

from fitloom.images import filters
from fitloom.images.bases import StoredBase
from fitloom.runtime import create_local_dataframe

IMAGE_3X3 = np.arange(1.0, 10.0).reshape(3, 3, 1)
SCHEMA = "height int, width int, channels int, pixels array<smallint>"


def test_max_pool_does_not_zero_pad():
    assert filters.max_pool(-IMAGE_3X3)[:, :, 0].tolist() == [[-1, -3], [-7, -9]]


def test_resize_interpolates_between_pixel_centers():
    image = np.array([[[0.0], [8.0]]])
    assert filters.resize(image, 1, 4).ravel().tolist() == [0, 2, 6, 8]
    assert filters.resize(image, 1, 4, nearest=True).ravel().tolist() == [0, 0, 8, 8]


def test_positive_angles_rotate_counterclockwise():
    np.testing.assert_allclose(filters.rotate(IMAGE_3X3, 90), np.rot90(IMAGE_3X3))


def test_stored_base_applies_convolution_relu_and_pooling(spark):
    right_neighbor_red_kernel = [0.0] * 15 + [1.0]
    rows = [
        (2, 1, -4.0, right_neighbor_red_kernel),
        (1, 1, 0.5, [np.nan, None]),
        (3, 2, 9.0, None),
    ]
    weights_df = create_local_dataframe(
        spark, rows, "filter_id long, layer int, bias float, kernel array<float>"
    )
    feature_maps = StoredBase.from_table(weights_df, n_layers=1)(
        filters.to_color(IMAGE_3X3)
    )
    assert feature_maps[:, :, 0].tolist() == [[0.5, 0.5], [0.5, 0.5]]
    assert feature_maps[:, :, 1].tolist() == [[2, 0], [5, 0]]


def test_augment_is_per_channel_with_channels_first_memory_layout():
    image = np.random.default_rng(0).random((9, 7, 3))
    augmented = filters.augment(image, 1.1, True, 25.0)
    channels = [
        filters.augment(image[:, :, [channel]], 1.1, True, 25.0) for channel in range(3)
    ]
    np.testing.assert_allclose(augmented, np.concatenate(channels, axis=2), atol=1e-12)
    assert augmented.transpose(2, 0, 1).flags.c_contiguous
