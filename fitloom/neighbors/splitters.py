"""Spatial partitioners, each fitted on a sample and stored as a matrix."""

from dataclasses import dataclass

import numpy as np

Routes = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class KDTreeSplitter:
    """Partition by k-d tree median splits. Queries go to every leaf within their search radius."""

    fan_out: int = 4096

    def learn(self, sample: np.ndarray, n_parts: int, min_rows: int) -> np.ndarray:
        """Build the tree, with one (axis, threshold, first child, low, high) row per node.

        `low` and `high` are the node's bounds on its split axis.
        """
        unbounded = np.full(sample.shape[1], np.inf)
        queue = [(sample, n_parts, -unbounded, unbounded)]
        nodes = []
        for points, n_leaves, low, high in queue:
            split = (
                _find_median_split(points, (n_leaves // 2) / n_leaves, min_rows)
                if n_leaves > 1
                else None
            )
            if split is None:
                nodes.append((-1, 0, 0, 0, 0))
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(queue), low[axis], high[axis]))
            is_left = points[:, axis] <= threshold
            axis_mask = np.arange(len(low)) == axis
            n_left_leaves = int(
                np.clip(round(n_leaves * is_left.mean()), 1, n_leaves - 1)
            )
            queue.append(
                (
                    points[is_left],
                    n_left_leaves,
                    low,
                    np.where(axis_mask, threshold, high),
                )
            )
            queue.append(
                (
                    points[~is_left],
                    n_leaves - n_left_leaves,
                    np.where(axis_mask, threshold, low),
                    high,
                )
            )
        return np.array(nodes, dtype=np.float64)

    def route(
        self, model: np.ndarray, points: np.ndarray, sq_radii: np.ndarray | None
    ) -> Routes:
        """Route each point to its own leaf and any other leaf within its squared search radius.

        Returns (row index, partition, squared distance) arrays.
        """
        axes, thresholds, children, lows, highs = model.reshape(-1, 5).T
        axes = axes.astype(int)
        children = children.astype(int)
        rows = np.arange(len(points))
        nodes = np.zeros_like(rows)
        sq_dists = np.zeros(len(rows))
        routes = []
        while len(rows):
            is_leaf = axes[nodes] < 0
            routes.append((rows[is_leaf], nodes[is_leaf], sq_dists[is_leaf]))
            rows = rows[~is_leaf]
            nodes = nodes[~is_leaf]
            sq_dists = sq_dists[~is_leaf]
            coords = points[rows, axes[nodes]]
            is_right = coords > thresholds[nodes]
            axis_dists = np.maximum(
                np.maximum(lows[nodes] - coords, coords - highs[nodes]), 0.0
            )
            far_sq_dists = sq_dists - axis_dists**2 + (coords - thresholds[nodes]) ** 2
            visit_far = (
                np.zeros(len(rows), bool)
                if sq_radii is None
                else ~(far_sq_dists > sq_radii[rows])
            )
            near = children[nodes] + is_right
            far = children[nodes] + ~is_right
            rows = np.append(rows, rows[visit_far])
            nodes = np.append(near, far[visit_far])
            sq_dists = np.append(sq_dists, far_sq_dists[visit_far])
        return tuple(map(np.concatenate, zip(*routes, strict=True)))


def _find_median_split(
    points: np.ndarray, quantile: float, min_rows: int
) -> tuple[int, float] | None:
    """Find an (axis, threshold) split near `quantile` with at least `min_rows` points per side.

    Axes are tried in order of decreasing variance. Returns None if no such split exists.
    """
    for axis in np.argsort(-points.var(axis=0)):
        values = np.sort(points[:, axis])
        left_sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
        left_sizes = left_sizes[
            (left_sizes >= min_rows) & (left_sizes <= len(values) - min_rows)
        ]
        if len(left_sizes):
            return (
                axis,
                values[
                    left_sizes[np.abs(left_sizes - quantile * len(values)).argmin()] - 1
                ],
            )
    return None


@dataclass(frozen=True)
class KMeansSplitter:
    """Partition high-dimensional data by k-means. Queries go to the `probes` nearest centroids."""

    probes: int = 6
    fan_out: int = 256
    iterations: int = 8

    def learn(self, sample: np.ndarray, n_parts: int, min_rows: int) -> np.ndarray:
        """Fit k-means and return the centroids with at least `min_rows` assigned sample points."""
        rng = np.random.default_rng(0)
        centroids = sample[rng.permutation(len(sample))[:n_parts]]
        for _ in range(self.iterations):
            labels = pairwise_squared_distances(sample, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    sample[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        labels = pairwise_squared_distances(sample, centroids).argmin(axis=1)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        return (
            centroids[cluster_sizes >= min_rows]
            if cluster_sizes.max() >= min_rows
            else centroids[:1]
        )

    def route(
        self, model: np.ndarray, points: np.ndarray, sq_radii: np.ndarray | None
    ) -> Routes:
        """Route each point to its nearest cluster, or the `probes` nearest if `sq_radii` is given.

        Returns (row index, partition, squared distance) arrays.
        """
        sq_dists = pairwise_squared_distances(
            points, model.reshape(-1, points.shape[1])
        )
        n_parts = 1 if sq_radii is None else self.probes
        partitions = np.argsort(sq_dists, axis=1, kind="stable")[:, :n_parts]
        rows = np.repeat(np.arange(len(points)), partitions.shape[1])
        return rows, partitions.ravel(), sq_dists[rows, partitions.ravel()]


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix multiplication.

    This is fast in high dimensions and exact for small integers.
    """
    return (
        (left * left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + (right * right).sum(axis=1)
    )
