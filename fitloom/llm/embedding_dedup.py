"""Group near-duplicate embeddings by exact cosine similarity, without materializing the edge list.

1. Exact duplicates are collapsed into one vector with a count.
2. Each label's distinct vectors are sorted along the first principal axis and split into blocks of
   bounded size. Blocks are compared only if they are close enough on that axis for the threshold.
3. Each task compares two blocks tile by tile and keeps only per-vector degrees and a spanning
   forest. The forests are then merged into connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.arrow import to_numpy_vector
from fitloom.functions.columns import column
from fitloom.llm.batches import limit_arrow_batch_size
from fitloom.llm.components import connected_components, union_edges
from fitloom.llm.pca_tiles import TiledComparison, reach, normalize_and_truncate
from fitloom.llm.salting import salted_left_join, with_group_aggregates
from fitloom.llm.vectors import get_count_and_modal_width, is_finite
from fitloom.operators.ranking import with_position
from fitloom.operators.sums import sum_matrices
from fitloom.runtime import get_task_count, materialize_as_parquet

MIN_COSINE = 0.98
# Approximate number of values (vectors x dimensions) per block. Each task holds two blocks.
BLOCK_CELLS = 2**21
# Maximum number of dimensions in the PCA rotation. Any further dimensions are compared unrotated.
MAX_AXES = 2048


def find_embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return the id, `n_links`, `component_id` and `kept` flag for each row.

    Two rows are linked if their labels are equal and their cosine similarity, in double precision,
    is at least `threshold`. `n_links` counts the other rows directly linked to a row.
    `component_id` is the smallest id in its connected component, and `kept` marks rows with that id.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Shorter vectors are zero-padded, and long ones are not truncated.
    Duplicate rows link to each other and get the same result. A row with a null id is never kept.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    limit_arrow_batch_size(vectors.sparkSession)
    label = column(label_col)
    vector = column(vector_col)
    can_link = (
        label.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    dedup_key = F.struct(
        can_link.alias("can_link"),
        F.xxhash64(label, vector).alias("high"),
        F.xxhash64(F.lit(1), vector, label).alias("low"),
    )
    keyed_vectors = vectors.select(
        column(id_col).alias("id"),
        dedup_key.alias("key"),
        label.alias("label"),
        vector.alias("vector"),
    )
    distinct_vectors = materialize_as_parquet(
        keyed_vectors.filter("key.can_link")
        .groupBy("key", "label", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    edge_summaries = materialize_as_parquet(
        _compute_edge_summaries(distinct_vectors, threshold, block_cells)
    )
    degrees = edge_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        edge_summaries.selectExpr("node AS a", "root AS b")
    )
    nodes = (
        distinct_vectors.join(degrees, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "key",
            "first_id",
            "coalesce(root, node) AS root",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    assignments = with_group_aggregates(
        nodes, "root", "key", component_id=F.min("first_id")
    )
    component_id = F.coalesce("component_id", "id")
    return salted_left_join(
        keyed_vectors.select("id", "key"), assignments, "key", spread_by="id"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the normalized vectors' principal axes as orthonormal columns, by descending variance."""

    def compute_moment_sums(batch: pa.RecordBatch) -> np.ndarray:
        points, _ = normalize_and_truncate(batch["vector"], width)
        return np.vstack(
            [points.T @ points, points.sum(axis=0), np.full(width, len(points))]
        )

    sums = sum_matrices(vectors.select("vector"), compute_moment_sums)
    if sums is None:
        return np.eye(width)
    moments = sums[:-1] / sums[-1, 0]
    return np.linalg.eigh(moments[:-1] - np.outer(moments[-1], moments[-1]))[1][:, ::-1]


def _compute_edge_summaries(
    distinct_vectors: DataFrame, threshold: float, block_cells: int
) -> DataFrame:
    """Return each linked `node` with its `n_links` and spanning-forest `root`, per block pair."""
    width = min(get_count_and_modal_width(distinct_vectors)[1], MAX_AXES)
    axes = compute_principal_axes(distinct_vectors, width)
    first_axis = axes[:, 0].copy()

    def project_onto_first_axis(batch: pa.Array) -> pa.Array:
        return pa.array(normalize_and_truncate(batch, width)[0] @ first_axis)

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        return _summarize_block_pair(block_pair.sort_by("position"), axes, threshold)

    projected = distinct_vectors.select(
        "label",
        "node",
        "copies",
        "vector",
        F.arrow_udf(project_onto_first_axis, "double")("vector").alias("lead"),
    )
    block_id = F.expr(f"position div {max(block_cells // width, 1)}")
    ranked = with_position(projected, ["lead", "node"], by=["label"]).withColumn(
        "block", block_id
    )
    return (
        ranked.join(
            _find_candidate_block_pairs(ranked, reach(threshold)), ["label", "block"]
        )
        .select(*ranked.columns, F.inline("meetings"))
        .drop("lead", "group_size")
        .repartition(
            get_task_count(distinct_vectors.sparkSession), "label", "left", "right"
        )
        .groupBy("label", "left", "right")
        .applyInArrow(compare_blocks, "node long, n_links long, root long")
    )


def _find_candidate_block_pairs(ranked: DataFrame, max_distance: float) -> DataFrame:
    """For each label and block, list the `(left, right)` pairs within `max_distance` it belongs to."""
    start_event = F.struct(F.min("lead").alias("at"), F.lit(False).alias("is_limit"))
    limit_event = F.struct(
        (F.max("lead") + max_distance).alias("at"), F.lit(True).alias("is_limit")
    )
    sweep_window = Window.partitionBy("label").orderBy("at", "is_limit")
    return (
        ranked.groupBy("label", F.col("block").alias("left"))
        .agg(F.array(start_event, limit_event).alias("events"))
        .select("label", "left", F.inline("events"))
        .withColumn("last", F.max("left").over(sweep_window))
        .filter("is_limit")
        .withColumn("right", F.explode(F.sequence("left", "last")))
        .withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
        .groupBy("label", "block")
        .agg(F.collect_list(F.struct("left", "right")).alias("meetings"))
    )


def _summarize_block_pair(
    block_pair: pa.Table, axes: np.ndarray, threshold: float
) -> pa.Table:
    nodes, copies, block_ids = (
        to_numpy_vector(block_pair[name], np.int64)
        for name in ("node", "copies", "block")
    )
    side_indices = (
        np.flatnonzero(block_ids == block_pair[side][0].as_py())
        for side in ("left", "right")
    )
    comparison = TiledComparison(block_pair["vector"].combine_chunks(), axes, threshold)
    n_links = np.zeros_like(nodes)
    roots = np.arange(len(nodes))
    for rows, columns, adjacency in comparison.tiles(*side_indices):
        n_links[rows] += adjacency @ copies[columns]
        n_links[columns] += copies[rows] @ adjacency
        src, dst = np.nonzero(adjacency & (roots[rows, None] != roots[columns]))
        union_edges(roots, rows[src], columns[dst])
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )
