"""Transforms for `transform_images`. Each maps one height x width x channels array to another."""

import math

import numpy as np

# Luma weights of red, green and blue (ITU-R BT.601).
GREY_WEIGHTS = (0.299, 0.587, 0.114)

# Classic 3x3 filters, top row first.
KERNELS = {
    "edge": ((-1, -1, -1), (-1, 8, -1), (-1, -1, -1)),
    "bottom_sobel": ((-1, -2, -1), (0, 0, 0), (1, 2, 1)),
    "emboss": ((-2, -1, 0), (-1, 1, 1), (0, 1, 2)),
    "sharpen": ((0, -1, 0), (-1, 5, -1), (0, -1, 0)),
}


def to_grey(image: np.ndarray) -> np.ndarray:
    return (
        image if image.shape[2] == 1 else (image @ np.array(GREY_WEIGHTS))[:, :, None]
    )


def to_color(image: np.ndarray) -> np.ndarray:
    return image if image.shape[2] == 3 else image.repeat(3, axis=2)


def relu(image: np.ndarray) -> np.ndarray:
    return np.maximum(image, 0)


def resize(
    image: np.ndarray, height: int, width: int, nearest: bool = False
) -> np.ndarray:
    """Resize by bilinear or `nearest` interpolation at pixel centres, without anti-aliasing."""
    for axis, size in ((1, width), (0, height)):
        length = image.shape[axis]
        centres = (np.arange(size) + 0.5) * length / size
        if nearest:
            image = image.take(centres.astype(int), axis)
            continue
        position = np.clip(centres - 0.5, 0, length - 1)
        low_idx = position.astype(int)
        weight = (position - low_idx).reshape(-1, *[1] * (2 - axis))
        low = image.take(low_idx, axis)
        image = low + weight * (
            image.take(np.minimum(low_idx + 1, length - 1), axis) - low
        )
    return image


def convolve(
    image: np.ndarray, kernel, stride: int = 1, padded: bool = True
) -> np.ndarray:
    """Cross-correlate each channel with `kernel` (not flipped), zero-padding if `padded`."""
    kernel = np.asarray(kernel, dtype=image.dtype)
    if padded:
        padding = [
            _total_padding(image.shape[axis], kernel.shape[axis], stride)
            for axis in (0, 1)
        ]
        image = np.pad(image, [(pad // 2, pad - pad // 2) for pad in (*padding, 0)])
    windows = np.lib.stride_tricks.sliding_window_view(image, kernel.shape, axis=(0, 1))
    windows = windows[::stride, ::stride]
    output = np.zeros(windows.shape[:3], image.dtype)
    for row, col in zip(*kernel.nonzero(), strict=True):
        output += kernel[row, col] * windows[..., row, col]
    return output


def max_pool(
    image: np.ndarray, window: int = 2, stride: int | None = None
) -> np.ndarray:
    """Return the maximum of each window, ignoring out-of-bounds positions."""
    stride = stride or window
    for axis in (0, 1):
        source = image.swapaxes(0, axis)
        first = -(_total_padding(len(source), window, stride) // 2)
        pooled = source[::stride].copy(order="K")
        n_left_padded = -(first // stride)
        pooled[:n_left_padded] = source[:1]
        pooled[n_left_padded:] = source[first % stride :: stride][
            : len(pooled[n_left_padded:])
        ]
        for start in range(first + 1, first + window):
            target = pooled[max(-(start // stride), 0) :]
            values = source[start if start >= 0 else start % stride :: stride][
                : len(target)
            ]
            np.maximum(target[: len(values)], values, out=target[: len(values)])
        image = pooled.swapaxes(0, axis)
    return image


def _total_padding(length: int, window: int, stride: int) -> int:
    """Return the padding needed for windows to cover an axis, summed over both sides."""
    return max((math.ceil(length / stride) - 1) * stride + window - length, 0)


def augment(image: np.ndarray, contrast: float, flip: bool, angle: float) -> np.ndarray:
    """Adjust per-channel contrast of a 0..1 image, optionally flip, and rotate `angle` degrees."""
    means = image.mean(axis=(0, 1))[:, None, None]
    image = np.clip(
        means + contrast * (_to_channels_first(image) - means), 0, 1
    ).transpose(1, 2, 0)
    return rotate(image[:, ::-1] if flip else image, angle)


def rotate(image: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate counter-clockwise about the centre with bilinear sampling and reflected borders."""
    height, width, channels = image.shape
    dy = np.arange(height)[:, None] - (height - 1) / 2
    dx = np.arange(width) - (width - 1) / 2
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))

    def find_neighbours(offset: np.ndarray, length: int):
        """Return the two pixel indices around an offset from the centre and the second's weight."""
        coord = offset + length / 2
        reflected = length - np.abs(
            coord - 2 * length * np.floor(coord / (2 * length)) - length
        )
        position = np.clip(reflected - 0.5, 0, length - 1)
        low_idx = position.astype(int)
        weight = (position - low_idx).astype(image.dtype)
        return low_idx, np.minimum(low_idx + 1, length - 1), weight

    top, bottom, bottom_weight = find_neighbours(dx * sin + dy * cos, height)
    left, right, right_weight = find_neighbours(dx * cos - dy * sin, width)
    flat = _to_channels_first(image).reshape(channels, -1)

    def interpolate_row(row: np.ndarray) -> np.ndarray:
        first, second = (flat.take(row * width + col, axis=1) for col in (left, right))
        return first + right_weight * (second - first)

    upper = interpolate_row(top)
    return (upper + bottom_weight * (interpolate_row(bottom) - upper)).transpose(
        1, 2, 0
    )


def _to_channels_first(image: np.ndarray) -> np.ndarray:
    """Convert to channels-first layout so NumPy vectorizes over rows rather than three channels."""
    return np.ascontiguousarray(image.transpose(2, 0, 1))
