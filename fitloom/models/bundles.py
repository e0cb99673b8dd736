"""Serialization of the rows that a block sends to a task, deduplicated across subtrees."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fitloom.arrow import serialize_arrays, deserialize_arrays


class SubtreeSample(NamedTuple):
    """Sorted indices (`rows`) of a block's rows that reach a subtree, and their sample `counts`."""

    tree: int
    leaf: int
    rows: np.ndarray
    counts: np.ndarray = np.zeros(0, np.uint8)


def pack_bundle(
    samples: Iterable[SubtreeSample], columns: Sequence[np.ndarray]
) -> bytes:
    """Serialize the sampled rows of a block's `columns`, with delta-encoded indices per sample."""
    trees, leaves, rows, counts = zip(*samples, strict=True)
    is_sampled = np.zeros(columns[0].shape[1], bool)
    for indices in rows:
        is_sampled[indices] = True
    positions = np.cumsum(is_sampled, dtype=np.int32) - 1
    deltas = np.concatenate(
        [np.diff(positions.take(indices), prepend=np.int32(0)) for indices in rows]
    )
    end_offsets = [
        np.cumsum([len(array) for array in field]) for field in (rows, counts)
    ]
    return serialize_arrays(
        np.array([trees, leaves, *end_offsets]),
        deltas.astype(np.min_scalar_type(deltas.max())),
        np.concatenate(counts),
        *(column.compress(is_sampled, axis=1) for column in columns),
    )


class SampleBundle:
    """Deserialized `pack_bundle` output that maps (tree, leaf) to a sample's columns and counts."""

    def __init__(self, data: bytes):
        (trees, leaves, row_ends, count_ends), deltas, counts, *self._columns = (
            deserialize_arrays(data)
        )
        samples = zip(
            np.split(deltas, row_ends[:-1]),
            np.split(counts, count_ends[:-1]),
            strict=True,
        )
        subtrees = zip(trees.tolist(), leaves.tolist(), strict=True)
        self._shares = dict(zip(subtrees, samples, strict=True))

    def __contains__(self, subtree: tuple[int, int]) -> bool:
        return subtree in self._shares

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return iter(self._shares)

    def __getitem__(self, subtree: tuple[int, int]) -> list[np.ndarray]:
        deltas, counts = self._shares[subtree]
        indices = deltas.cumsum(dtype=np.intp)
        return [*(column.take(indices, axis=1) for column in self._columns), counts]
