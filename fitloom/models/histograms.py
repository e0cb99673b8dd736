"""Histogram-based training of many trees on blocks of binned rows, one level per Spark job.

Each block builds partial histograms for every open node. These are shuffled by tree, and tasks
merge them and select the best splits. Only the selected splits are collected to the driver.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import (
    serialize_arrays,
    build_binary_record_batch,
    to_numpy_matrix,
    deserialize_arrays,
)
from fitloom.models.nodes import LEAF
from fitloom.runtime import materialize, get_task_count

# As in MLlib, split candidates are quantiles of a sample of this size, or n_bins**2 if larger.
SPLIT_SAMPLE_ROWS = 10_000
# Above this fraction of a block's rows, masking the whole column is faster than indexing into it.
_MASK_MIN_FRACTION = 1 / 32


@dataclass
class Node:
    """A node in a list-based tree. Rows with bin <= `cut` go to `left`, the rest to `left + 1`.

    A leaf is open while it has `candidates`, the features that it may be split on.
    """

    n_rows: float
    depth: int = 0
    value: np.ndarray | None = None
    candidates: Sequence[int] = ()
    feature: int = LEAF
    cut: int = 0
    left: int = 0
    gain: float = 0.0


class ClassCounts(NamedTuple):
    """Label statistics for unweighted rows that each belong to exactly one of `n_classes`."""

    counts: np.ndarray
    classes: np.ndarray
    n_classes: int


# Maps a tree ID, a block ID and the block's arrays to the row indices that the tree uses and their
# label statistics. The statistics have one column per row: count, weight and weighted labels.
LabelStatsFn = Callable[..., tuple[np.ndarray, Sequence[np.ndarray] | ClassCounts]]


def compute_bin_edges(df: DataFrame, n_rows: int, n_bins: int, seed: int) -> np.ndarray:
    """Return upper bin edges per feature of the materialized `point` column, ending in infinity."""
    sample_size = max(SPLIT_SAMPLE_ROWS, n_bins**2)
    sample_df = df.select("point").sample(
        fraction=min(sample_size / n_rows, 1.0), seed=seed
    )
    features = to_numpy_matrix(sample_df.toArrow()["point"]).T
    edges = np.full((len(features), n_bins), np.inf)
    for feature_edges, feature in zip(edges, features, strict=True):
        values, counts = np.unique(feature[~np.isnan(feature)], return_counts=True)
        split_indices = range(len(values) - 1)
        if len(values) > n_bins:
            mid_ranks, split_indices = np.cumsum(counts)[:-1] + counts[1:] / 2, []
            stride = target_rank = counts.sum() / n_bins
            for i, mid_rank in enumerate(mid_ranks.tolist()):
                if mid_rank > target_rank:
                    split_indices.append(i)
                    target_rank += stride
        feature_edges[: len(split_indices)] = [
            (values[i] + values[i + 1]) / 2 for i in split_indices
        ]
    return edges


def assign_bins(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin indices of `points`, one row per feature. NaN values go in the last bin."""
    bins = [
        feature_edges[:-1].searchsorted(values)
        for feature_edges, values in zip(edges, points.T, strict=True)
    ]
    return np.array(bins, np.min_scalar_type(edges.shape[1] - 1))


def build_binned_blocks(
    df: DataFrame,
    edges: np.ndarray,
    extra_arrays_fn: Callable[[int, int], list[np.ndarray]] | None = None,
) -> DataFrame:
    """Materialize each partition of (point, labels) as a single row of columnar bins and labels.

    If given, `extra_arrays_fn` takes the block ID and row count and returns arrays to append.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(filter(len, batches)):
            table = pa.Table.from_batches(batches)
            bins = assign_bins(to_numpy_matrix(table["point"]), edges)
            labels = np.ascontiguousarray(to_numpy_matrix(table["labels"]).T)
            if (
                not np.isfinite(labels).all()
                or np.isnan(to_numpy_matrix(table["point"])).any()
            ):
                raise ValueError("training rows need known features and finite labels")
            block_id = table["block"][0].as_py()
            extra_arrays = (
                extra_arrays_fn(block_id, len(table)) if extra_arrays_fn else []
            )
            yield build_binary_record_batch(
                serialize_arrays(bins, labels, *extra_arrays), block=block_id
            )

    tagged_df = df.select(F.spark_partition_id().alias("block"), "point", "labels")
    return materialize(tagged_df.mapInArrow(pack_partition, "block int, data binary"))


def iter_leaf_rows(
    tree: Sequence[Node], bins: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's ID and the subset of a block's sorted row indices, `rows`, that reach it.

    Nodes with many rows track them as a boolean mask over the block; the others use index arrays.
    """
    if tree[0].feature != LEAF:
        indices = rows
        rows = np.zeros(bins.shape[1], bool)
        rows[indices] = True
    stack = [(0, rows)]
    min_mask_rows = _MASK_MIN_FRACTION * bins.shape[1]
    while stack:
        node_id, rows = stack.pop()
        node = tree[node_id]
        if rows.dtype == bool and (
            node.feature == LEAF or np.count_nonzero(rows) < min_mask_rows
        ):
            rows = np.flatnonzero(rows)
        if node.feature == LEAF:
            yield node_id, rows
        elif rows.dtype == bool:
            goes_left = rows & (bins[node.feature] <= node.cut)
            stack += (node.left, goes_left), (node.left + 1, rows ^ goes_left)
        else:
            goes_left = bins[node.feature].take(rows) <= node.cut
            stack.append((node.left, rows.compress(goes_left)))
            stack.append((node.left + 1, rows.compress(~goes_left)))


def grow_level(
    blocks_df: DataFrame,
    trees: Mapping[int, list[Node]],
    label_stats_fn: LabelStatsFn,
    n_bins: int,
    min_rows: int,
) -> list[tuple[int, Node]]:
    """Finalize open leaves, splitting those with positive gain. Return (tree ID, new leaf) pairs."""
    trees = {tree_id: tree for tree_id, tree in trees.items() if _get_open_leaves(tree)}

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            bins, *other_arrays = deserialize_arrays(block["data"])
            for tree_id, tree in trees.items():
                sampled_rows, label_stats = label_stats_fn(
                    tree_id, block["block"], bins, *other_arrays
                )
                rows_by_leaf = dict(iter_leaf_rows(tree, bins, sampled_rows))
                histograms = [
                    _build_histograms(
                        bins,
                        tree[leaf_id].candidates,
                        rows_by_leaf[leaf_id],
                        label_stats,
                        n_bins,
                    )
                    for leaf_id in _get_open_leaves(tree)
                ]
                yield build_binary_record_batch(
                    serialize_arrays(np.array(histograms)),
                    tree=tree_id,
                    block=block["block"],
                )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for tree_id, data in zip(
                batch["tree"].to_pylist(), batch["data"], strict=True
            ):
                totals[tree_id] = totals.get(tree_id, 0) + deserialize_arrays(data)[0]
        for tree_id, tree_histograms in totals.items():
            splits = zip(
                *(
                    find_best_split(histograms, min_rows)
                    for histograms in tree_histograms
                ),
                strict=True,
            )
            yield build_binary_record_batch(
                serialize_arrays(*map(np.array, splits)), tree=tree_id
            )

    splits_df = (
        blocks_df.mapInArrow(
            build_partial_histograms, "tree int, block int, data binary"
        )
        .repartitionById(
            min(get_task_count(blocks_df.sparkSession), len(trees)), "tree"
        )
        .sortWithinPartitions("block")
        .mapInArrow(select_splits, "tree int, data binary")
    )
    new_leaves = []
    for tree_id, data in sorted(splits_df.collect()):
        tree = trees[tree_id]
        for leaf_id, *split in zip(
            _get_open_leaves(tree), *deserialize_arrays(data), strict=True
        ):
            new_leaves += [
                (tree_id, child) for child in finalize_leaf(tree, leaf_id, *split)
            ]
    return new_leaves


def finalize_leaf(
    tree: list[Node],
    leaf_id: int,
    gain: float,
    candidate_index: int,
    split_bin: int,
    child_stats: np.ndarray,
) -> list[Node]:
    """Apply a `find_best_split` result to an open leaf. Return its children, if `gain` > 0."""
    node = tree[leaf_id]
    total_stats = child_stats.sum(axis=0)
    children = []
    node.n_rows, node.value = total_stats[0], total_stats[2:] / total_stats[1]
    if gain > 0:
        node.feature, node.cut = int(node.candidates[candidate_index]), int(split_bin)
        node.left, node.gain = len(tree), gain
        children = [
            Node(stats[0], node.depth + 1, stats[2:] / stats[1])
            for stats in child_stats
        ]
    node.candidates = ()
    tree += children
    return children


def _get_open_leaves(tree: Sequence[Node]) -> list[int]:
    return [node_id for node_id, node in enumerate(tree) if len(node.candidates)]


def _build_histograms(
    bins: np.ndarray,
    features: Sequence[int],
    rows: np.ndarray,
    label_stats: Sequence[np.ndarray | None] | ClassCounts,
    n_bins: int,
) -> np.ndarray:
    """Sum by feature, bin and statistic. If None, counts default to 1 and weights to the counts."""
    if isinstance(label_stats, ClassCounts):
        return _build_class_histograms(bins, features, rows, label_stats, n_bins)
    histograms = np.empty((len(features), n_bins, len(label_stats)))
    label_stats = [None if stat is None else stat.take(rows) for stat in label_stats]
    for histogram, feature in zip(histograms, features, strict=True):
        feature_bins = bins[feature].take(rows).astype(np.intp)
        for stat_index, stat in enumerate(label_stats):
            reuse_counts = stat_index and stat is None
            histogram[:, stat_index] = (
                histogram[:, 0]
                if reuse_counts
                else np.bincount(feature_bins, stat, n_bins)
            )
    return histograms


def _build_class_histograms(
    bins: np.ndarray,
    features: Sequence[int],
    rows: np.ndarray,
    class_counts: ClassCounts,
    n_bins: int,
) -> np.ndarray:
    """Like `_build_histograms`, but in one pass per feature regardless of the number of classes."""
    histograms = np.empty((len(features), n_bins, 2 + class_counts.n_classes))
    counts = class_counts.counts.take(rows).astype(float)
    class_offsets = class_counts.classes.take(rows).astype(np.intp) * n_bins
    for histogram, feature in zip(histograms, features, strict=True):
        flat_indices = class_offsets + bins[feature].take(rows)
        histogram[:, 2:] = (
            np.bincount(flat_indices, counts, class_counts.n_classes * n_bins)
            .reshape(-1, n_bins)
            .T
        )
    histograms[:, :, :2] = histograms[:, :, 2:].sum(axis=2, keepdims=True)
    return histograms


def find_best_split(
    histograms: np.ndarray, min_rows: int
) -> tuple[float, int, int, np.ndarray]:
    """Return the best split's gain, candidate index, bin, and both children's label statistics."""
    left = histograms.cumsum(axis=1)
    right = left[:, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        means = [stats[..., 2:] / stats[..., 1:2] for stats in (left, right)]
        gains = np.square(means[0] - means[1]).sum(axis=2) / (
            1 / left[..., 1] + 1 / right[..., 1]
        )
    means_differ = ~np.isclose(*means, rtol=1e-12, atol=0).all(axis=2)
    gains = np.where(
        means_differ & (np.minimum(left[..., 0], right[..., 0]) >= min_rows), gains, 0
    )
    best_index = np.unravel_index(gains.argmax(), gains.shape)
    return (
        gains[best_index],
        *best_index,
        np.array([left[best_index], right[best_index]]),
    )
