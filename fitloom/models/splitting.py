"""Grow a subtree in memory from the rows held by a single task.

Large nodes are split level by level using histograms. Most nodes have fewer rows than a histogram
has bins; these are split afterwards, batched by size, using pairwise row comparisons.
"""

from dataclasses import dataclass

import numpy as np

from fitloom.arrow import factorize_rows
from fitloom.models.nodes import LEAF, TreeBlock

# Nodes with at most this many rows are split without a histogram.
FEW_ROWS = 12
# Approximate limit on the number of histogram cells per batch of nodes.
_MAX_HISTOGRAM_CELLS = 2**19
_TINY = np.finfo(float).tiny


@dataclass(frozen=True)
class TreeParams:
    """Tree training parameters. `edges` comes from `compute_bin_edges`.

    Each node evaluates `n_tried` random features, and each child must have at least `min_rows`
    rows. `n_classes` is 0 for regression.
    """

    edges: np.ndarray
    n_classes: int
    n_tried: int
    max_depth: int
    min_rows: int
    bootstrap: bool
    sampling_rate: float
    seed: int

    def sample(self, tree: int, block: int, n_rows: int) -> np.ndarray:
        """Return the number of times each row of a block appears in a tree's sample."""
        rng = np.random.default_rng([self.seed, 0, tree, block])
        if self.bootstrap:
            return rng.poisson(self.sampling_rate, n_rows).astype(np.uint8)
        return (rng.random(n_rows) < self.sampling_rate).astype(np.uint8)

    def targets(self, labels: np.ndarray) -> np.ndarray:
        """Return the label, or one-hot class indicators whose variances sum to the Gini impurity."""
        return (
            labels[:1] == np.arange(self.n_classes)[:, None]
            if self.n_classes
            else labels[:1]
        )

    def features(self, rng: np.random.Generator, n_nodes: int) -> np.ndarray:
        """Sample candidate features for each node using a partial Fisher-Yates shuffle."""
        n_features = len(self.edges)
        nodes = np.arange(n_nodes)
        pool = np.arange(n_features, dtype=np.min_scalar_type(n_features))[
            :, None
        ].repeat(n_nodes, axis=1)
        sampled = np.empty((self.n_tried, n_nodes), np.intp)
        for i in range(self.n_tried):
            swap_idx = rng.integers(i, n_features, n_nodes) * n_nodes + nodes
            sampled[i] = pool.take(swap_idx)
            pool.put(swap_idx, pool[i].copy())
        return sampled.T


class Subtree:
    """A subtree rooted at `depth`, fitted to binned rows that are each sampled `counts` times.

    Rows with a bin index up to a node's `cut` go to node `left`, and the rest go to `left + 1`.
    The statistics arrays hold the count, the optional weight and the weighted targets, in order.
    """

    def __init__(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        depth: int,
        params: TreeParams,
        rng: np.random.Generator,
    ):
        self._growth = params
        self._random = rng
        self._weight = len(labels) - 1
        weights = [counts, *(counts * labels[1:])]
        center = 0.0 if params.n_classes else np.median(labels[0])
        stats = [*weights, *((params.targets(labels) - center) * weights[-1])]
        # No split can separate rows with identical bins, so aggregate them into a single row.
        unique_idx, group_ids = factorize_rows(row_bins := np.ascontiguousarray(bins.T))
        self._cells = row_bins.take(unique_idx, axis=0)
        self._tallies = np.array([np.bincount(group_ids, stat) for stat in stats])
        self._means = self._tallies[self._weight + 1 :] / self._tallies[self._weight]

        capacity, self.n_nodes = 2 * len(self._cells), 1
        self.feature = np.full(capacity, LEAF, np.int32)
        self.gain = np.zeros(capacity)
        self.left = np.arange(capacity, dtype=np.int32)
        self.cut = np.zeros(capacity, bins.dtype)
        self._depth = np.full(capacity, depth, np.int16)
        self._totals = np.empty((len(self._tallies), capacity))
        self._totals[:, 0] = self._tallies.sum(axis=1)
        self._split_small(self._split_large())

        self.feature, self.cut, self.left, self.gain, totals = (
            field[..., : self.n_nodes]
            for field in (self.feature, self.cut, self.left, self.gain, self._totals)
        )
        self.n_rows = totals[0]
        self.value = center + totals[self._weight + 1 :] / totals[self._weight]

    def values_at(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each binned row."""
        children = np.column_stack([self.left, self.left + (self.feature != LEAF)])
        splits = self.feature, self.cut, children.astype(np.intp)
        return TreeBlock([0], *splits, self.value.T, self.n_rows).summed_values(bins.T)

    def _split_large(self) -> np.ndarray:
        """Split large nodes using histograms and return each row's resulting node ID."""
        (n_rows, n_features), n_bins = self._cells.shape, self._growth.edges.shape[1]
        batch_size = max(
            _MAX_HISTOGRAM_CELLS
            // (len(self._tallies) * self._growth.n_tried * n_bins),
            1,
        )
        row_nodes = np.zeros(n_rows, np.int64)
        row_offsets = np.arange(n_rows) * n_features
        pending = [
            (
                np.zeros(1, np.intp),
                np.zeros(n_rows, np.intp),
                row_offsets,
                self._tallies,
            )
        ]
        while pending:
            nodes, node_idx, *row_data = pending.pop()
            is_active = (
                np.bincount(node_idx, minlength=len(nodes)) > FEW_ROWS
            ) & self._is_open(nodes)
            if is_active.all() and len(nodes) <= batch_size:
                pending.append(self._by_histograms(nodes, node_idx, *row_data))
                continue
            batch_ids, idx_in_batch = np.divmod(np.cumsum(is_active) - 1, batch_size)
            batch_ids[~is_active] = -1
            inactive_rows = np.flatnonzero((~is_active).take(node_idx))
            row_nodes[row_data[0].take(inactive_rows) // n_features] = nodes.take(
                node_idx.take(inactive_rows)
            )
            for batch_id in range(batch_ids.max() + 1):
                batch_rows = np.flatnonzero((batch_ids == batch_id).take(node_idx))
                batch_args = idx_in_batch.take(node_idx.take(batch_rows)), *(
                    array.take(batch_rows, axis=-1) for array in row_data
                )
                pending.append(
                    self._by_histograms(nodes[batch_ids == batch_id], *batch_args)
                )
        return row_nodes

    def _by_histograms(
        self,
        nodes: np.ndarray,
        node_idx: np.ndarray,
        row_offsets: np.ndarray,
        stats: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Split `nodes` using histograms and return the arguments for the next level.

        `node_idx` holds the position of each row's node in `nodes`.
        """
        n_bins = self._growth.edges.shape[1]
        candidates = self._growth.features(self._random, len(nodes)).T
        node_offsets = node_idx * n_bins
        left = np.empty((len(stats), len(candidates), n_bins, len(nodes)))
        # Pack the first two statistics into a complex number to accumulate both in one pass.
        packed_stats = np.empty(len(node_idx), complex)
        n_slots = len(nodes) * n_bins
        packed_stats.real, packed_stats.imag, *other_stats = stats
        for i, features in enumerate(candidates):
            slots = features.take(node_idx)
            slots += row_offsets
            np.add(node_offsets, self._cells.take(slots), out=slots)
            packed_sums = np.zeros(n_slots, complex)
            np.add.at(packed_sums, slots, packed_stats)
            histograms = (
                packed_sums.real,
                packed_sums.imag,
                *(np.bincount(slots, stat, n_slots) for stat in other_stats),
            )
            for sums, histogram in zip(left, histograms, strict=True):
                sums[i] = histogram.reshape(-1, n_bins).T
        for cut in range(1, n_bins):
            left[:, :, cut] += left[:, :, cut - 1]
        cuts = np.broadcast_to(np.arange(n_bins)[:, None], left.shape[1:])
        is_split = self._split(nodes, candidates, cuts, left, left[:, :, -1:] - left)
        feature_bins = self._cells.take(
            row_offsets + self.feature[nodes].astype(np.intp).take(node_idx)
        )
        goes_right = feature_bins > np.where(
            is_split, self.cut[nodes], n_bins - 1
        ).take(node_idx)
        children = np.column_stack(
            [self.left[nodes], self.left[nodes] + is_split]
        ).ravel()
        return children, 2 * node_idx + goes_right, row_offsets, stats

    def _split_small(self, row_nodes: np.ndarray) -> None:
        """Split small nodes. Each node's rows are contiguous in `order`, starting at its offset."""
        order = np.sort(row_nodes << 32 | np.arange(len(row_nodes))) & (2**32 - 1)
        sizes = np.bincount(row_nodes, minlength=len(self.left))
        offsets = np.cumsum(sizes) - sizes
        cells_per_row = len(self._tallies) * self._growth.n_tried
        for size in range(FEW_ROWS, 1, -1):
            same_size_nodes, positions = (
                np.flatnonzero(sizes[: self.n_nodes] == size),
                np.arange(size)[:, None],
            )
            same_size_nodes, batch_size = (
                same_size_nodes[self._is_open(same_size_nodes)],
                _MAX_HISTOGRAM_CELLS // (cells_per_row * size**2) + 1,
            )
            for nodes in (
                same_size_nodes[i : i + batch_size]
                for i in range(0, len(same_size_nodes), batch_size)
            ):
                rows = order.take(offsets[nodes] + positions)
                is_split = self._by_comparison(nodes, rows)
                nodes = nodes[is_split]
                rows = rows.compress(is_split, axis=1)
                feature_bins = self._cells.take(
                    rows * self._cells.shape[1] + self.feature[nodes]
                )
                goes_left = feature_bins <= self.cut[nodes]
                left = self.left[nodes]
                start = offsets[nodes]
                n_left = goes_left.cumsum(axis=0)
                order[start + n_left - 1 + ~goes_left * (size - positions)] = rows
                sizes[left], sizes[left + 1] = n_left[-1], size - n_left[-1]
                offsets[left], offsets[left + 1] = start, start + n_left[-1]

    def _by_comparison(self, nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Evaluate a cut at each row of a node, skipping pure nodes. `rows` has one column per node."""
        candidates = self._growth.features(self._random, len(nodes)).T
        means = self._means.take(rows, axis=1)
        should_split = (means[:, 1:] != means[:, :1]).any(axis=(0, 1))
        if not should_split.any():
            return should_split
        if not should_split.all():
            nodes, rows, candidates = (
                array.compress(should_split, axis=-1)
                for array in (nodes, rows, candidates)
            )
        cuts = self._cells.take(rows * self._cells.shape[1] + candidates[:, None])
        goes_left = cuts[:, None] <= cuts[:, :, None]
        stats = self._tallies.take(rows, axis=1)
        left = np.einsum("fcrn,trn->tfcn", goes_left.astype(float), stats)
        right = (stats.sum(axis=1)[:, None, None] - left) * ~goes_left.all(axis=2)
        should_split[np.flatnonzero(should_split)] = self._split(
            nodes, candidates, cuts, left, right
        )
        return should_split

    def _split(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        cuts: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Apply each node's best split if it has positive gain, and return a mask of split nodes.

        `left` and `right` are indexed by (statistic, feature, cut, node).
        """
        (left_weight, *left_sums), (right_weight, *right_sums) = (
            left[self._weight :],
            right[self._weight :],
        )
        gains = sum(
            (a * right_weight - b * left_weight) ** 2
            for a, b in zip(left_sums, right_sums, strict=True)
        )
        gains /= left_weight * right_weight + _TINY
        if self._growth.min_rows > 1:
            gains *= np.minimum(left[0], right[0]) >= self._growth.min_rows
        best = gains.reshape(-1, len(nodes)).argmax(axis=0)
        weight, *sums = self._totals[self._weight :].take(nodes, axis=1)
        gain = gains.take(best * len(nodes) + np.arange(len(nodes))) / weight
        # Means that match to ten significant digits differ only by floating-point error.
        is_split = gain * weight > 1e-20 * sum(np.square(sums))
        self._depth[nodes[~is_split]] = self._growth.max_depth

        split_idx = np.flatnonzero(is_split)
        (feature_idx, cut_idx), flat_idx = (
            np.divmod(best[split_idx], cuts.shape[1]),
            best[split_idx] * len(nodes) + split_idx,
        )
        nodes, start = nodes[split_idx], self.n_nodes
        self.n_nodes += 2 * len(nodes)
        self.feature[nodes], self.cut[nodes] = (
            candidates[feature_idx, split_idx],
            cuts[feature_idx, cut_idx, split_idx],
        )
        self.left[nodes], self.gain[nodes] = (
            np.arange(start, self.n_nodes, 2),
            gain[split_idx],
        )
        for side, stats in enumerate((left, right)):
            children = slice(start + side, self.n_nodes, 2)
            self._totals[:, children] = stats.reshape(len(stats), -1).take(
                flat_idx, axis=1
            )
            self._depth[children] = self._depth[nodes] + 1
        return is_split

    def _is_open(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of splittable nodes. Nodes with no valid split are marked with `max_depth`."""
        has_enough_rows = self._totals[0, nodes] >= 2 * self._growth.min_rows
        return has_enough_rows & (self._depth[nodes] < self._growth.max_depth)
