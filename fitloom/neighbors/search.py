"""Exact and approximate nearest-neighbor search, with k-NN classification and regression.

Training DataFrames have columns (id, point, label) and query DataFrames have (id, point), where
`point` is an array of finite numbers. Results have one row per query and neighbor: the query's
`id`, a 1-based `rank`, `neighbor_id`, `squared_distance` and the neighbor's `label`. Ties are
broken by the smaller neighbor ID.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fitloom.arrow import to_numpy_matrix
from fitloom.neighbors.cells import CellIndex, top_k_per_key, cogroup_by_cell
from fitloom.neighbors.splitters import (
    KDTreeSplitter,
    KMeansSplitter,
    pairwise_squared_distances,
)

CELL_ROWS = 256


def find_nearest_neighbors(
    train_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    decimals: int = 12,
    boxes: KDTreeSplitter = KDTreeSplitter(),
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return the exact `k` nearest training rows by squared distance, rounded to `decimals`.

    The k-d tree cell containing a query holds at least `k` rows, which gives an upper bound on the
    search radius. Only cells within that radius are then searched.
    """
    index = CellIndex(_limit_duplicate_points(train_df, k), boxes, cell_rows, k)

    def compute_search_radius(query_block: pa.Table, train_block: pa.Table) -> pa.Table:
        distances = _find_nearest_in_block(query_block, train_block, k, decimals)[1]
        kth_distance = (
            distances[:, -1]
            if distances.shape[1] == k
            else np.full(len(query_block), np.inf)
        )
        radius = kth_distance * (1 + 1e-9) + 10.0**-decimals
        return query_block.select(["id", "point"]).append_column("reach", [radius])

    points_df = queries_df.select("id", "point")
    schema = StructType(
        [*points_df.schema, StructField("reach", DoubleType())]
    ).toNullable()
    radius_df = cogroup_by_cell(
        index.place(points_df), index.rows.drop("label"), compute_search_radius, schema
    )
    min_radius_df = top_k_per_key(radius_df, "id", ["reach"], 1).drop("rank")
    return _search_cells(index, min_radius_df, k, decimals)


def find_approximate_neighbors(
    train_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    decimals: int = 12,
    clusters: KMeansSplitter = KMeansSplitter(),
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return the `k` nearest rows within each query's closest clusters, with exact distances.

    Intended for high-dimensional data, where k-d tree pruning is ineffective. More probes improve
    recall.
    """
    index = CellIndex(_limit_duplicate_points(train_df, k), clusters, cell_rows, k)
    return _search_cells(
        index,
        queries_df.select("id", "point", F.lit(np.inf).alias("reach")),
        k,
        decimals,
    )


def knn_classify(neighbors_df: DataFrame) -> DataFrame:
    """Return `vote_share`, `nearest_id` and `is_predicted` for each query and neighbor label.

    The label with the most votes is predicted, with ties broken by the smallest label.
    """
    votes_df = neighbors_df.groupBy("id", "label").agg(
        F.count("*").alias("votes"), F.min_by("neighbor_id", "rank").alias("nearest_id")
    )
    rank_window = Window.partitionBy("id").orderBy(F.desc("votes"), "label")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return votes_df.select(
        "id",
        "label",
        (F.col("votes") / F.sum("votes").over(total_window)).alias("vote_share"),
        "nearest_id",
        (F.row_number().over(rank_window) == 1).alias("is_predicted"),
    )


def knn_regress(neighbors_df: DataFrame) -> DataFrame:
    """Return each query's `neighbor_ids`, nearest first, and their mean label as `prediction`."""
    sorted_neighbors = F.sort_array(F.collect_list(F.struct("rank", "neighbor_id")))
    return neighbors_df.groupBy("id").agg(
        sorted_neighbors["neighbor_id"].alias("neighbor_ids"),
        F.avg("label").alias("prediction"),
    )


def _limit_duplicate_points(train_df: DataFrame, k: int) -> DataFrame:
    """Keep the `k` rows with the smallest IDs per point; other duplicates can never be neighbors."""
    return top_k_per_key(
        train_df.select("id", "point", "label"), "point", ["id"], k
    ).drop("rank")


def _search_cells(
    index: CellIndex, queries_df: DataFrame, k: int, decimals: int
) -> DataFrame:
    def find_candidates(query_block: pa.Table, train_block: pa.Table) -> pa.Table:
        train_block = train_block.sort_by("id")
        neighbor_idx, distances = _find_nearest_in_block(
            query_block, train_block, k, decimals
        )
        return pa.table(
            {
                "id": query_block["id"].take(
                    np.repeat(np.arange(len(query_block)), neighbor_idx.shape[1])
                ),
                "neighbor_id": train_block["id"].take(neighbor_idx.ravel()),
                "squared_distance": distances.ravel(),
                "label": train_block["label"].take(neighbor_idx.ravel()),
            }
        )

    train_schema = index.rows.schema
    schema = (
        StructType()
        .add("id", queries_df.schema["id"].dataType)
        .add("neighbor_id", train_schema["id"].dataType)
        .add("squared_distance", DoubleType())
        .add("label", train_schema["label"].dataType)
    )
    candidates_df = cogroup_by_cell(
        index.place(queries_df), index.rows, find_candidates, schema
    )
    return top_k_per_key(candidates_df, "id", ["squared_distance", "neighbor_id"], k)


def _find_nearest_in_block(
    query_block: pa.Table, train_block: pa.Table, k: int, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and squared distances of each query's nearest training rows."""
    query_points = to_numpy_matrix(query_block["point"])
    train_points = to_numpy_matrix(train_block["point"])
    if all(
        block["point"].type.value_type.bit_width <= 16
        for block in (query_block, train_block)
    ):
        distances = pairwise_squared_distances(query_points, train_points)
    else:
        distances = np.zeros((len(query_points), len(train_points)))
        for query_coords, train_coords in zip(
            query_points.T, np.ascontiguousarray(train_points.T), strict=True
        ):
            distances += np.subtract.outer(query_coords, train_coords) ** 2
        distances = np.minimum(distances.round(decimals), np.finfo(np.float64).max)

    query_idx = np.arange(len(query_points))
    neighbor_idx = []
    neighbor_distances = []
    for _ in range(min(k, len(train_points))):
        neighbor_idx.append(distances.argmin(axis=1))
        neighbor_distances.append(distances[query_idx, neighbor_idx[-1]])
        distances[query_idx, neighbor_idx[-1]] = np.inf
    return np.column_stack(neighbor_idx), np.column_stack(neighbor_distances)
