"""Tests that compare nearest-neighbor search with a brute-force baseline."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.types import StructType

from fitloom.neighbors.cells import cogroup_by_cell
from fitloom.neighbors.search import (
    find_approximate_neighbors,
    knn_classify,
    find_nearest_neighbors,
)
from fitloom.neighbors.splitters import KDTreeSplitter, KMeansSplitter
from fitloom.runtime import create_local_dataframe
from tests.support import assert_same_rows


def make_points_df(spark, points, labels=None):
    labels = [0] * len(points) if labels is None else labels
    rows = zip(
        range(len(points)), np.asarray(points, float).tolist(), labels, strict=True
    )
    return create_local_dataframe(
        spark, rows, "id bigint, point array<double>, label int"
    )


def brute_force_neighbors(
    train: np.ndarray, queries: np.ndarray, k: int
) -> pd.DataFrame:
    sq_distances = ((queries[:, None] - train) ** 2).sum(axis=2).round(12)
    neighbor_ids = np.argsort(sq_distances, axis=1, kind="stable")[:, :k]
    query_ids, ranks = np.indices(neighbor_ids.shape).reshape(2, -1)
    return pd.DataFrame(
        {"id": query_ids, "rank": ranks + 1, "neighbor_id": neighbor_ids.ravel()}
    )


def test_knn_classify_uses_majority_vote(spark):
    train_df = make_points_df(spark, [[0], [1], [2], [3]], [0, 0, 1, 1])
    votes_df = knn_classify(
        find_nearest_neighbors(train_df, make_points_df(spark, [[0.9]]), k=3)
    )
    assert sorted(votes_df.collect()) == [
        (0, 0, 2 / 3, 1, True),
        (0, 1, 1 / 3, 2, False),
    ]


def test_two_level_exact_search_handles_ties_duplicates_and_outliers(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    train = rng.normal(size=(900, 3)).round(1)
    train[::3] = 0.5
    queries = np.vstack(
        [rng.normal(size=(80, 3)).round(1), train[:9], [[1e6, 0, -1e6]]]
    )
    neighbors_df = find_nearest_neighbors(
        make_points_df(spark, train),
        make_points_df(spark, queries),
        4,
        boxes=KDTreeSplitter(fan_out=8),
        cell_rows=12,
    )
    assert_same_rows(neighbors_df.toArrow(), brute_force_neighbors(train, queries, 4))


def test_two_level_approximate_search_has_high_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(700, 3)) @ rng.normal(size=(3, 40))
    train, queries = points[:640], points[640:]
    neighbors_pdf = find_approximate_neighbors(
        make_points_df(spark, train),
        make_points_df(spark, queries),
        k=3,
        clusters=KMeansSplitter(probes=4, fan_out=8),
        cell_rows=16,
    ).toPandas()
    assert len(neighbors_pdf) == 3 * len(queries)
    assert (
        len(
            neighbors_pdf.merge(
                brute_force_neighbors(train, queries, 3), on=["id", "neighbor_id"]
            )
        )
        > 160
    )


def test_skewed_cell_is_cogrouped_in_bounded_blocks(spark):
    def get_block_sizes(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"n_left": [len(left)], "n_right": [len(right)]})

    skewed_df = spark.range(600).selectExpr("id", "if(id < 500, 0, id) AS cell")
    schema = StructType.fromDDL("n_left bigint, n_right bigint")
    block_sizes = cogroup_by_cell(
        skewed_df, skewed_df, get_block_sizes, schema, block_rows=100
    ).toPandas()
    assert (block_sizes.n_left * block_sizes.n_right).sum() == 500 * 500 + 100
    assert block_sizes.to_numpy().max() < 150


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    arrays(float, (40, 2), elements=st.integers(-4, 4), fill=st.nothing()),
    st.integers(0, 30),
)
def test_kd_tree_routing_covers_all_points_within_radius(points, sq_radius):
    splitter = KDTreeSplitter()
    tree = splitter.learn(points, n_parts=8, min_rows=2)
    row_indices, cell_ids, _ = splitter.route(tree, points, None)
    cell_by_row = dict(zip(row_indices, cell_ids, strict=True))
    assert (
        sorted(row_indices) == list(range(40))
        and np.unique(cell_ids, return_counts=True)[1].min() >= 2
    )

    visited = set(
        zip(*splitter.route(tree, points, np.full(40, sq_radius))[:2], strict=True)
    )
    within_radius = ((points[:, None] - points) ** 2).sum(axis=2) <= sq_radius
    assert {
        (query, cell_by_row[neighbor]) for query, neighbor in np.argwhere(within_radius)
    } <= visited


@pytest.mark.parametrize("n_train", [0, 2])
def test_fewer_training_rows_than_k(spark, n_train):
    neighbors_df = find_nearest_neighbors(
        make_points_df(spark, [[1]] * n_train), make_points_df(spark, [[0]]), k=5
    )
    assert neighbors_df.count() == n_train
