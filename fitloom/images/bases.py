"""Frozen convolutional bases that turn an image into a feature vector for a trainable head."""

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.images.filters import augment, max_pool, relu, resize, to_color
from fitloom.images.tables import (
    AUGMENTATION,
    MAX_PIXEL,
    SHAPE,
    ImageStep,
    decoded,
    map_images,
)
from fitloom.operators.sums import sum_matrices
from fitloom.runtime import collect_at_most

INPUT_SIZE = 128
MAX_FILTERS = 10_000

_KERNEL_SIZE = (3, 3)


@dataclass(frozen=True)
class FilterBank:
    """Blocks of 3x3 convolution, ReLU and max pooling, with one `filters` matrix per block."""

    filters: tuple[np.ndarray, ...] = ()
    pools: tuple[int, ...] = ()

    def __call__(self, image: np.ndarray) -> np.ndarray:
        return np.moveaxis(self.planes(image), 0, 2)

    def planes(self, image: np.ndarray) -> np.ndarray:
        """Return the last block's output channels-first, the fastest layout for copying patches."""
        feature_maps = np.ascontiguousarray(np.moveaxis(image, 2, 0))
        for filters, pool_size in zip(self.filters, self.pools, strict=True):
            responses = np.tensordot(filters.T, _extract_patches(feature_maps), axes=1)
            feature_maps = np.moveaxis(
                relu(max_pool(np.moveaxis(responses, 0, 2), pool_size)), 2, 0
            )
        return feature_maps

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, *self.filters, pools=self.pools)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, payload: bytes) -> "FilterBank":
        archive = np.load(io.BytesIO(payload))
        pool_sizes = tuple(archive["pools"].tolist())
        return cls(
            tuple(archive[f"arr_{block}"] for block in range(len(pool_sizes))),
            pool_sizes,
        )


def pretrain_filter_bank(
    images: DataFrame, blocks: Sequence[tuple[int, int]] = ((12, 4), (16, 5))
) -> FilterBank:
    """Pretrain a filter bank without labels, one (filter count, pool size) block at a time.

    A block's filters are the principal components of its input patches, each included with both
    signs so that ReLU loses no information (after Chan et al. 2015). Each block takes one pass over
    the images and collects only the patch scatter matrix. Empty input yields an empty bank.
    """
    bank = FilterBank()
    for n_filters, pool_size in blocks:
        scatter_matrix = _compute_patch_scatter_matrix(images, bank)
        if scatter_matrix is None:
            break
        components = _compute_patch_components(scatter_matrix)[:, : n_filters // 2]
        filters = np.hstack([components, -components]).astype(np.float32)
        bank = FilterBank((*bank.filters, filters), (*bank.pools, pool_size))
    return bank


@dataclass(frozen=True)
class StoredBase:
    """Externally pretrained layers of padded 3x3 convolution, ReLU and 2x2 max pooling."""

    kernels: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]

    @classmethod
    def from_table(cls, filters_df: DataFrame, n_layers: int) -> "StoredBase":
        """Load weights from (filter_id, layer, bias, kernel) rows, with 1-based layer numbers.

        Kernels use the same layout as pixels. Missing, null and non-finite values are treated as 0.
        Extra weights and layers outside 1 to `n_layers` are ignored.
        """
        selected_df = filters_df.filter(F.col("layer").between(1, n_layers))
        rows = collect_at_most(selected_df.orderBy("filter_id"), MAX_FILTERS, "filters")
        kernels, biases, in_channels = [], [], 3
        for layer in range(1, n_layers + 1):
            n_params = 1 + math.prod(_KERNEL_SIZE) * in_channels
            layer_filters = [
                [row.bias, *(row.kernel or ())] for row in rows if row.layer == layer
            ]
            padded = [(params + [0] * n_params)[:n_params] for params in layer_filters]
            weights = np.array(padded, np.float32).reshape(-1, n_params)
            weights[~np.isfinite(weights)] = 0
            biases.append(weights[:, 0])
            kernels.append(weights[:, 1:])
            in_channels = len(layer_filters)
        return cls(tuple(kernels), tuple(biases))

    def __call__(self, image: np.ndarray) -> np.ndarray:
        for kernel, bias in zip(self.kernels, self.biases, strict=True):
            padded = np.pad(np.moveaxis(image, 2, 0), [(0, 0), (1, 1), (1, 1)])
            responses = np.moveaxis(
                np.tensordot(kernel, _extract_patches(padded), axes=1), 0, 2
            )
            image = relu(max_pool(responses) + bias)
        return image


def extract_features(images: DataFrame, base: ImageStep) -> DataFrame:
    """Replace each image with the flat `features` that `base` extracts at 128x128 in color.

    If the input has the `AUGMENTATION` columns, they are used to augment each image first.
    """
    augmentation_cols = AUGMENTATION if set(AUGMENTATION) <= set(images.columns) else ()

    def featurize(image: np.ndarray, *augment_args) -> dict[str, np.ndarray]:
        image = _preprocess_image(image)
        return {
            "features": base(augment(image, *augment_args) if augment_args else image)
        }

    return map_images(
        images, featurize, "features array<float>", augmentation_cols, np.float32
    )


def _preprocess_image(image: np.ndarray) -> np.ndarray:
    return resize(to_color(image) / MAX_PIXEL, INPUT_SIZE, INPUT_SIZE, nearest=True)


def _extract_patches(feature_maps: np.ndarray) -> np.ndarray:
    """Extract sliding-window patches (im2col), with one plane per kernel position and channel."""
    windows = np.lib.stride_tricks.sliding_window_view(
        feature_maps, _KERNEL_SIZE, axis=(1, 2)
    )
    return windows.transpose(3, 4, 0, 1, 2).reshape(-1, *windows.shape[1:3])


def _compute_patch_scatter_matrix(
    images: DataFrame, bank: FilterBank
) -> np.ndarray | None:
    """Sum the outer products of all patches in `bank`'s output."""

    def compute_scatter(image: np.ndarray) -> np.ndarray:
        patches = _extract_patches(bank.planes(_preprocess_image(image)))
        flat = patches.reshape(len(patches), -1)
        return (flat @ flat.T).astype(np.float64)

    pixels_df = images.select(*SHAPE, "pixels")
    return sum_matrices(
        pixels_df, lambda batch: sum(map(compute_scatter, decoded(batch, np.float32)))
    )


def _compute_patch_components(scatter_matrix: np.ndarray) -> np.ndarray:
    """Return sign-normalized principal components after removing each patch's mean color."""
    n_dims = len(scatter_matrix)
    n_positions = math.prod(_KERNEL_SIZE)
    centering = np.eye(n_dims) - np.kron(
        np.full((n_positions, n_positions), 1 / n_positions),
        np.eye(n_dims // n_positions),
    )
    components = np.linalg.eigh(centering @ scatter_matrix @ centering)[1][:, ::-1]
    return components * np.where(np.arange(1, n_dims + 1) ** 2 @ components < 0, -1, 1)
