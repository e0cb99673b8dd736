"""Distributed training of forests of large trees (based on PLANET, Panda et al. 2009).

The top levels of all trees are grown together from histograms until every leaf is small enough for
one task. Each leaf's rows are then shuffled to a single task, which grows the subtree below it.
A task grows several subtrees and receives each row only once, even if the subtrees share it.
The driver holds only the top levels, and the number of jobs is independent of the number of trees.

Deep trees are much larger than their training data. Rows to be scored can therefore be shuffled
with the training rows, so each subtree makes predictions in its own task and is never stored.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import (
    serialize_arrays,
    build_binary_record_batch,
    to_list_array,
    to_numpy_matrix,
    to_numpy_vector,
    deserialize_arrays,
)
from fitloom.models.bundles import SampleBundle, SubtreeSample, pack_bundle
from fitloom.models.histograms import (
    Node,
    ClassCounts,
    build_binned_blocks,
    grow_level,
    iter_leaf_rows,
    assign_bins,
)
from fitloom.models.nodes import LEAF, PACKED_NODES_SCHEMA
from fitloom.models.splitting import TreeParams, Subtree
from fitloom.runtime import materialize, create_local_dataframe

# A subtree is grown by one task once its sample has at most this many rows.
SUBTREE_ROWS = 2**17
# Approximate limit on the bytes of training data per task, across all of its subtrees.
TASK_BYTES = 2**27

_BUNDLE_SCHEMA = "task int, is_scored int, block int, data binary"
_LABEL_BYTES = 16

# Maps (tree, leaf) to (task, first node ID). Each subtree reserves two node IDs per row.
_SubtreeAssignments = dict[tuple[int, int], tuple[int, int]]


class PartialForest(NamedTuple):
    """The top levels of all `trees`, and the materialized row `blocks` used to grow the rest."""

    trees: dict[int, list[Node]]
    blocks: DataFrame
    n_rows: int
    growth: TreeParams


def grow_trees(forest: PartialForest) -> tuple[DataFrame, int]:
    """Finish growing all trees and return their materialized packed nodes and total node count."""
    spark = forest.blocks.sparkSession
    top_levels = forest.trees
    params = forest.growth
    subtrees = _assign_subtrees_to_tasks(forest)

    def grow_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, train_bundles, _ = _read_task_bundles(batches)
        for tree, leaf in sorted(set().union(*train_bundles)):
            subtree = _grow_subtree(
                train_bundles, tree, leaf, top_levels[tree][leaf].depth, params
            )
            data = _pack_subtree(subtree, leaf, subtrees[tree, leaf][1], params.edges)
            yield build_binary_record_batch(data, tree=tree, n_nodes=subtree.n_nodes)

    packed_df = _in_tasks(
        _build_subtree_samples(forest, subtrees), subtrees
    ).mapInArrow(grow_subtrees, PACKED_NODES_SCHEMA)
    top_rows = [
        (tree, len(node_ids), _pack_top_levels(top_nodes, node_ids, params.edges))
        for tree, top_nodes in top_levels.items()
        if (
            node_ids := [
                node_id
                for node_id in range(len(top_nodes))
                if (tree, node_id) not in subtrees
            ]
        )
    ]
    packed_df = (
        packed_df.union(
            create_local_dataframe(spark, top_rows, PACKED_NODES_SCHEMA).coalesce(1)
        )
        if top_rows
        else packed_df
    )
    packed_df = materialize(packed_df)
    return packed_df, packed_df.agg(F.sum("n_nodes")).first()[0]


def grow_and_predict(
    forest: PartialForest, points_df: DataFrame, n_chunks: int
) -> DataFrame:
    """Score rows of (_row, chunk, point) without storing the trees.

    Returns `_row` and `_means`, the mean prediction of the trees that `grow_trees` would build.
    """
    top_levels = forest.trees
    params = forest.growth
    subtrees = _assign_subtrees_to_tasks(forest)

    def pack_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(filter(len, batches)):
            table = pa.Table.from_batches(batches)
            bins = assign_bins(to_numpy_matrix(table["point"]), params.edges)
            data = serialize_arrays(to_numpy_vector(table["_row"], np.int64), bins)
            yield build_binary_record_batch(
                data, block=table["chunk"][0].as_py(), task=-1, turn=0
            )

    def route_to_leaves(bins: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        for tree, top_nodes in top_levels.items():
            leaf_rows = dict(iter_leaf_rows(top_nodes, bins, np.arange(bins.shape[1])))
            yield from (
                (tree, leaf, leaf_rows[leaf])
                for leaf in sorted(leaf_rows)
                if len(leaf_rows[leaf])
            )

    def bundle_scoring_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            _, bins = deserialize_arrays(chunk["data"])
            subtree_samples = (
                SubtreeSample(*fields) for fields in route_to_leaves(bins)
            )
            yield from _bundle_by_task(
                subtree_samples, [bins], subtrees, is_scored=1, block=chunk["block"]
            )

    def grow_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, train_bundles, scoring_bundles = _read_task_bundles(batches)
        for seq_num, key in enumerate(sorted(set().union(*scoring_bundles.values()))):
            tree, leaf = key
            subtree = _grow_subtree(
                train_bundles, tree, leaf, top_levels[tree][leaf].depth, params
            )
            for block, bundle in scoring_bundles.items():
                if key in bundle:
                    # A tree with an empty sample has no nodes and contributes zero.
                    values = (
                        subtree.values_at(bundle[key][0]) if subtree else np.zeros(1)
                    )
                    yield build_binary_record_batch(
                        serialize_arrays(values), block=block, task=task, turn=seq_num
                    )

    def average_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Average over trees. Each chunk must be followed by its predictions in (tree, leaf) order."""
        payloads = (
            deserialize_arrays(data) for batch in batches for data in batch["data"]
        )
        for ids, bins in payloads:
            total = np.zeros((len(ids), max(params.n_classes, 1)))
            for tree, leaf, row_idx in route_to_leaves(bins):
                total[row_idx] += (
                    next(payloads)[0]
                    if (tree, leaf) in subtrees
                    else top_levels[tree][leaf].value
                )
            yield pa.record_batch(
                {"_row": ids, "_means": to_list_array(total / len(top_levels))}
            )

    schema = "block int, task int, turn int, data binary"
    chunks_df = materialize(
        points_df.repartitionById(n_chunks, "chunk").mapInArrow(pack_chunk, schema)
    )
    return (
        _in_tasks(
            _build_subtree_samples(forest, subtrees).union(
                chunks_df.mapInArrow(bundle_scoring_rows, _BUNDLE_SCHEMA)
            ),
            subtrees,
        )
        .mapInArrow(grow_and_score, schema)
        .union(chunks_df)
        .repartitionById(n_chunks, "block")
        .sortWithinPartitions("block", "task", "turn")
        .mapInArrow(average_predictions, "_row long, _means array<double>")
    )


def _assign_subtrees_to_tasks(forest: PartialForest) -> _SubtreeAssignments:
    """Assign consecutive subtrees to tasks, balancing rows per task and tasks per core."""
    offsets, n_rows = {}, 0
    for tree, top_nodes in forest.trees.items():
        first_id = len(top_nodes)
        for leaf, node in enumerate(top_nodes):
            if node.feature == LEAF and (
                node.n_rows <= SUBTREE_ROWS or node.value is None
            ):
                offsets[tree, leaf] = n_rows, first_id
                first_id += 2 * int(node.n_rows)
                n_rows += max(int(node.n_rows), 1)
    n_cores = forest.blocks.sparkSession.sparkContext.defaultParallelism
    n_bytes = n_rows * (len(forest.growth.edges) + _LABEL_BYTES)
    n_tasks = min(n_cores * math.ceil(n_bytes / (n_cores * TASK_BYTES)), len(offsets))
    return {
        key: (row_offset * n_tasks // n_rows, first_id)
        for key, (row_offset, first_id) in offsets.items()
    }


def _build_subtree_samples(
    forest: PartialForest, subtrees: _SubtreeAssignments
) -> DataFrame:
    """Split each block's sampled training rows by subtree and bundle them by task."""
    top_levels = forest.trees

    def iter_subtree_samples(
        bins: np.ndarray, samples: Sequence[np.ndarray]
    ) -> Iterator[SubtreeSample]:
        for tree, top_nodes in top_levels.items():
            counts = _decompress_sample_counts(samples[tree], bins.shape[1])
            leaf_rows = dict(
                iter_leaf_rows(top_nodes, bins, np.flatnonzero(counts > 0))
            )
            for leaf in sorted(leaf_rows):
                yield SubtreeSample(
                    tree, leaf, leaf_rows[leaf], counts.take(leaf_rows[leaf])
                )

    def bundle_training_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            bins, labels, *samples = deserialize_arrays(block["data"])
            subtree_samples = iter_subtree_samples(bins, samples)
            yield from _bundle_by_task(
                subtree_samples,
                [bins, labels],
                subtrees,
                is_scored=0,
                block=block["block"],
            )

    return forest.blocks.mapInArrow(bundle_training_rows, _BUNDLE_SCHEMA)


def _bundle_by_task(
    samples: Iterable[SubtreeSample],
    columns: Sequence[np.ndarray],
    subtrees: _SubtreeAssignments,
    **keys: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one bundle per task from a block's `samples`, which must be sorted by tree and leaf."""
    assigned_samples = (
        sample for sample in samples if len(sample.rows) and sample[:2] in subtrees
    )
    for task, task_samples in groupby(
        assigned_samples, lambda sample: subtrees[sample[:2]][0]
    ):
        yield build_binary_record_batch(
            pack_bundle(task_samples, columns), task=task, **keys
        )


def _in_tasks(parts: DataFrame, subtrees: _SubtreeAssignments) -> DataFrame:
    max_task_id = max((task for task, _ in subtrees.values()), default=0)
    return parts.repartitionById(max_task_id + 1, "task")


def _read_task_bundles(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, list[SampleBundle], dict[int, SampleBundle]]:
    """Return the task ID, its training bundles in block order, and its scoring bundles by chunk."""
    task, train_bundles, scoring_bundles = 0, {}, {}
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            task = row["task"]
            bundles = scoring_bundles if row["is_scored"] else train_bundles
            bundles[row["block"]] = SampleBundle(row["data"])
    return (
        task,
        [train_bundles[block] for block in sorted(train_bundles)],
        scoring_bundles,
    )


def _grow_subtree(
    bundles: Sequence[SampleBundle],
    tree: int,
    leaf: int,
    depth: int,
    params: TreeParams,
) -> Subtree | None:
    block_samples = [bundle[tree, leaf] for bundle in bundles if (tree, leaf) in bundle]
    sample = map(np.hstack, zip(*block_samples, strict=True))
    rng = np.random.default_rng([params.seed, 1, tree, leaf])
    return Subtree(*sample, depth, params, rng) if block_samples else None


def grow_top_levels(
    train_df: DataFrame, n_rows: int, n_trees: int, params: TreeParams
) -> PartialForest:
    """Grow the top levels of all trees from histograms.

    `train_df` must be materialized and have columns `point` and `labels`, where `labels` holds the
    label followed by an optional weight.
    """

    def draw_samples(block: int, size: int) -> list[np.ndarray]:
        """Draw each tree's sample once per block, as sampling is slower than a level's histograms."""
        samples = (params.sample(tree, block, size) for tree in range(n_trees))
        return [
            np.frombuffer(pa.compress(counts, "zstd"), np.uint8) for counts in samples
        ]

    def compute_row_stats(
        tree: int, _block: int, bins: np.ndarray, labels: np.ndarray, *samples
    ) -> tuple:
        counts = _decompress_sample_counts(samples[tree], bins.shape[1])
        sampled_rows = np.flatnonzero(counts > 0)
        if params.n_classes and len(labels) == 1:
            return sampled_rows, ClassCounts(counts, labels[0], params.n_classes)
        counts = counts.astype(float)
        weights = counts * labels[1] if len(labels) > 1 else None
        sums = params.targets(labels) * (counts if weights is None else weights)
        return sampled_rows, [counts, weights, *sums]

    blocks_df = build_binned_blocks(train_df, params.edges, draw_samples)
    top_levels = {tree: [Node(n_rows)] for tree in range(n_trees)}
    frontier, rng = [
        top_nodes[0] for top_nodes in top_levels.values()
    ], np.random.default_rng([params.seed, 2])
    while large_nodes := [
        n for n in frontier if n.n_rows > SUBTREE_ROWS and n.depth < params.max_depth
    ]:
        for node, features in zip(
            large_nodes, params.features(rng, len(large_nodes)), strict=True
        ):
            node.candidates = features
        new_nodes = grow_level(
            blocks_df,
            top_levels,
            compute_row_stats,
            params.edges.shape[1],
            params.min_rows,
        )
        frontier = [node for _, node in new_nodes]
    return PartialForest(top_levels, blocks_df, n_rows, params)


def _decompress_sample_counts(sample: np.ndarray, n_rows: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(sample, n_rows, "zstd"), np.uint8)


def _pack_top_levels(
    top_nodes: list[Node], node_ids: list[int], edges: np.ndarray
) -> bytes:
    records = []
    for node_id in node_ids:
        node = top_nodes[node_id]
        links = (node_id, LEAF, node_id, node_id)
        threshold = 0.0
        if node.feature != LEAF:
            links = node_id, node.feature, node.left, node.left + 1
            threshold = edges[node.feature, node.cut]
        records.append((np.int32(links), threshold, node.value, node.n_rows, node.gain))
    return serialize_arrays(
        *(np.array(field).T for field in zip(*records, strict=True))
    )


def _pack_subtree(subtree: Subtree, root: int, first: int, edges: np.ndarray) -> bytes:
    node_ids = np.append(root, first + np.arange(subtree.n_nodes - 1))
    is_internal = subtree.feature != LEAF
    left = node_ids.take(subtree.left)
    links = np.array([node_ids, subtree.feature, left, left + is_internal], np.int32)
    threshold = np.where(is_internal, edges[subtree.feature, subtree.cut], 0.0)
    return serialize_arrays(
        links, threshold, subtree.value, subtree.n_rows, subtree.gain
    )
