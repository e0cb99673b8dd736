"""Fitted trees represented as DataFrames of nodes, and as NumPy arrays within a task.

Nodes are numbered per tree, with the root at 0. A row goes to the `left` child if its `feature` is
at most the `threshold`. A leaf has feature -1 and points to itself as its child. `value` holds a
single prediction for a regression tree and the class proportions for a classifier. `n_rows` is the
node's training row count, and `gain` is the total impurity decrease from its split. Node IDs are
not necessarily contiguous.

Nodes are passed between tasks in packed form: each row holds a subset of one tree's nodes as
serialized arrays.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import ClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.arrow import (
    serialize_arrays,
    build_binary_record_batch,
    to_list_array,
    to_numpy_matrix,
    to_numpy_vector,
    deserialize_arrays,
)
from fitloom.functions.columns import literal
from fitloom.functions.numbers import array_sum
from fitloom.runtime import make_scratch_path

LEAF = -1
NODE_SCHEMA = """tree int, node int, feature int, threshold double, left int, right int,
    value array<double>, n_rows double, gain double"""
PACKED_NODES_SCHEMA = "tree int, n_nodes int, data binary"

_LINK_COLUMNS = ("node", "feature", "left", "right")
# The subset of node fields read from a saved MLlib model.
_MLLIB_NODE_SCHEMA = """id int, prediction double, impurityStats array<double>, gain double, leftChild int,
    rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>>"""


def extract_tree_nodes(spark: SparkSession, model: Model) -> DataFrame:
    """Extract an MLlib tree model's nodes, scaled so that averaging the trees gives its prediction."""
    model_path = make_scratch_path(spark, "trees")
    model.save(model_path)
    if hasattr(type(model), "trees"):
        reader = spark.read.schema(f"treeID int, nodeData struct<{_MLLIB_NODE_SCHEMA}>")
        nodes_df = reader.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    else:
        nodes_df = spark.read.schema(_MLLIB_NODE_SCHEMA).parquet(f"{model_path}/data")
        nodes_df = nodes_df.withColumn("treeID", F.lit(0))

    n_rows = F.col("impurityStats")[0]
    value = F.array("prediction")
    if isinstance(model, ClassificationModel):
        n_rows = array_sum("impurityStats")
        value = F.transform("impurityStats", lambda count: count / F.col("n_rows"))
    elif isinstance(model, GBTRegressionModel):
        weight = literal(model.treeWeights, "array<double>")[F.col("treeID")]
        value = F.array(F.col("prediction") * weight * model.getNumTrees)
    return (
        nodes_df.withColumn("n_rows", n_rows)
        .withColumn("value", value)
        .selectExpr(
            "treeID AS tree",
            "id AS node",
            "split.featureIndex AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "if(leftChild < 0, id, leftChild) AS left",
            "if(rightChild < 0, id, rightChild) AS right",
            "value",
            "n_rows",
            "greatest(gain, 0D) * n_rows AS gain",
        )
    )


def pack_nodes(nodes_df: DataFrame) -> DataFrame:
    """Serialize nodes into packed rows within each partition, without a shuffle."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, n_nodes, data in _pack_nodes_by_tree(batch):
                yield build_binary_record_batch(data, tree=tree, n_nodes=n_nodes)

    return nodes_df.mapInArrow(pack_batches, PACKED_NODES_SCHEMA)


def unpack_nodes(packed_df: DataFrame) -> DataFrame:
    """Deserialize packed rows into a DataFrame with one row per node."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed_row in (row for batch in batches for row in batch.to_pylist()):
            (node, feature, left, right), threshold, value, n_rows, gain = (
                deserialize_arrays(packed_row["data"])
            )
            split = {
                "feature": feature,
                "threshold": threshold,
                "left": left,
                "right": right,
            }
            stats = {"value": to_list_array(value.T), "n_rows": n_rows, "gain": gain}
            tree = np.full_like(node, packed_row["tree"])
            yield pa.record_batch({"tree": tree, "node": node, **split, **stats})

    return packed_df.mapInArrow(unpack_batches, NODE_SCHEMA)


def _pack_nodes_by_tree(
    nodes: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, int, bytes]]:
    tree_ids = to_numpy_vector(nodes["tree"], np.intp)
    for tree in np.unique(tree_ids).tolist():
        tree_nodes = nodes.filter(tree_ids == tree)
        links = np.array(
            [to_numpy_vector(tree_nodes[name], np.int32) for name in _LINK_COLUMNS]
        )
        stats = [
            to_numpy_vector(tree_nodes[name])
            for name in ("n_rows", "gain")
            if name in tree_nodes.column_names
        ]
        data = serialize_arrays(
            links,
            to_numpy_vector(tree_nodes["threshold"]),
            to_numpy_matrix(tree_nodes["value"]).T,
            *stats,
        )
        yield tree, len(tree_nodes), data


class TreeBlock(NamedTuple):
    """Complete trees concatenated into flat arrays. `children` has columns (left, right)."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    n_rows: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "TreeBlock":
        return cls.of_pieces(
            [(tree, data) for tree, _, data in _pack_nodes_by_tree(nodes)]
        )

    @classmethod
    def of_pieces(cls, packed_rows: Sequence[tuple[int, bytes]]) -> "TreeBlock":
        """Build a block from packed (`tree`, `data`) rows, in any order. Each tree must be complete."""
        arrays = [deserialize_arrays(data)[:4] for _, data in packed_rows]
        tree_ids = np.int64([tree for tree, _ in packed_rows]).repeat(
            [len(part[1]) for part in arrays]
        )
        fields = [np.hstack(field) for field in zip(*arrays, strict=True)]
        order = np.argsort((tree_ids << 32) + fields[0][0], kind="stable")
        links, threshold, value, n_rows = (
            field.take(order, axis=-1) for field in fields
        )
        (node_ids, feature, *child_ids), offsets = (
            links.astype(np.intp),
            tree_ids.take(order) << 32,
        )
        children = np.column_stack(
            [(offsets + node_ids).searchsorted(offsets + ids) for ids in child_ids]
        )
        values = np.ascontiguousarray(value.T)
        return cls(
            np.flatnonzero(node_ids == 0), feature, threshold, children, values, n_rows
        )

    def summed_values(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf values summed over all trees."""
        total = np.zeros((len(points), self.value.shape[1]))
        flat_points = points.ravel()
        for root in self.roots:
            leaves = np.full(len(points), root)
            active_rows = np.arange(len(points))
            nodes = leaves
            while len(internal_idx := np.flatnonzero(self.feature.take(nodes) != LEAF)):
                active_rows = active_rows.take(internal_idx)
                nodes = nodes.take(internal_idx)
                row_offsets = active_rows * points.shape[1]
                # Leaves point to themselves, so it is safe to descend several levels between checks.
                for _ in range(3):
                    feature_values = flat_points.take(
                        row_offsets + self.feature.take(nodes)
                    )
                    nodes = self.children.take(
                        2 * nodes + ~(feature_values <= self.threshold.take(nodes))
                    )
                leaves[active_rows] = nodes
            total += self.value.take(leaves, axis=0)
        return total
