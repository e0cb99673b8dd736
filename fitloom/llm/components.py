"""Distributed connected components by iterative graph contraction.

Each round splits the edges into partitions of bounded size. Each task computes its local
components, and every node is then assigned its lowest-ranked root across all partitions. Roots are
ranked by a different hash each round, so even long chains shrink by a constant factor.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.draws import random_block
from fitloom.llm.salting import salted_left_join
from fitloom.runtime import materialize_as_parquet

EDGES_PER_TASK = 1_000_000
# An odd number with well-mixed bits: multiplying by it permutes the 64-bit integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, root)` for the nodes of `edges (a, b)`; `root` represents the component."""
    contractions = []
    for round_number in count():
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize_as_parquet(canonical_edges.distinct())
        n_tasks = max(1, -(-edges.count() // edges_per_task))
        contractions.append(
            materialize_as_parquet(_contract_edges(edges, n_tasks, round_number))
        )
        if n_tasks == 1:
            break
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = _map_to_roots(
                edges, endpoint, contractions[-1], spread_by=other_endpoint
            )

    components = contractions.pop()
    for contraction in reversed(contractions):
        components = materialize_as_parquet(
            _map_to_roots(contraction, "root", components, spread_by="node")
        )
    return components.select("node", "root")


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add edges to a union-find forest in place. `roots[i]` is the smallest index in i's set."""
    while len(unmerged := np.flatnonzero(roots[a] != roots[b])):
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_edges(edges: DataFrame, n_tasks: int, round_number: int) -> DataFrame:
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if not pairs:
            return
        endpoints = np.hstack(pairs).ravel()
        ranks, first_idx, inverse = np.unique(
            _hash_ranks(endpoints, round_number), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = np.arange(len(first_idx))
        union_edges(roots, *inverse.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )

    partitioned = edges.repartitionById(n_tasks, random_block("a", "b", blocks=n_tasks))
    local_roots = partitioned.mapInArrow(
        find_local_roots, "node long, root long, rank long"
    )
    return local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))


def _hash_ranks(nodes: np.ndarray, round_number: int) -> np.ndarray:
    mixed = (nodes.view(np.uint64) + np.uint64(round_number)) * _HASH_MULTIPLIER
    return ((mixed ^ mixed >> np.uint64(32)) * _HASH_MULTIPLIER).view(np.int64)


def _map_to_roots(
    df: DataFrame, column: str, contraction: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in `column` with their roots, leaving unmatched nodes unchanged."""
    root_lookup = contraction.select(
        F.col("node").alias(column), F.col("root").alias("moved")
    )
    joined = salted_left_join(df, root_lookup, column, spread_by)
    return joined.withColumn(column, F.coalesce("moved", column)).drop("moved")
