"""Tests that pivot index search exactly matches brute-force top-k search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm.pivot_pages import NO_SCORE_THRESHOLD, IndexPage, Points
from fitloom.llm.queries import find_nearest_embeddings
from fitloom.llm.vector_search import IndexConfig, PivotIndex
from fitloom.llm.vectors import quantize
from fitloom.runtime import create_local_dataframe
from tests.llm.support import read_rows

SCHEMA = "id long, vector array<long>"


def brute_force_top_k(rows, queries, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in rows if n != query_id
        ]
        hits += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(hits)


def test_multi_page_search_handles_clusters_ties_and_skew(spark, many_partitions):
    rng = np.random.default_rng(9)
    centres = rng.integers(-60, 60, (8, 5))
    points = centres[rng.integers(8, size=3000)] + rng.integers(-4, 5, (3000, 5))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), start=-1000))
    config = IndexConfig(page_rows=300, min_pivots=4, sample_rows=200)
    index = PivotIndex(create_local_dataframe(spark, rows, SCHEMA), config)
    actual = index.search(
        create_local_dataframe(spark, rows[::50], SCHEMA), 20
    ).collect()
    assert sorted(actual) == brute_force_top_k(rows, rows[::50], 20)
    assert (
        index.entries.groupBy("pivot", "page").count().agg(F.max("count")).first()[0]
        < 400
    )


def test_search_prunes_distant_annuli():
    angles = np.linspace(0, np.pi, 5000)
    points = np.rint(1e4 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    pivot_distances = np.linalg.norm(points - points[0], axis=1)
    ids = np.arange(len(points))
    order = pivot_distances.argsort()
    matrix = np.pad(points.astype(float), ((0, 0), (0, 1)))
    page = IndexPage(
        matrix[0], ids[order], Points(matrix[order]), pivot_distances[order]
    )
    query_ids = ids[::250]
    _, neighbour_ids, _ = page.search(
        query_ids,
        Points(matrix[query_ids]),
        np.full(len(query_ids), NO_SCORE_THRESHOLD),
        3,
        True,
    )
    rows = list(enumerate(points.tolist()))
    assert neighbour_ids.tolist() == [
        hit[2] for hit in brute_force_top_k(rows, rows[::250], 3)
    ]
    assert page.n_scored < 0.15 * len(query_ids) * len(points)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 3]),
        (3, []),
        (4, [-1, 5, 7]),
        (4, [-1, 5, 7]),
    ]
    rows = [*valid_rows, (5, None), (6, [1, None]), (None, [1, 1])]
    vectors = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {"pivot": F.lit("x"), "floor": F.lit(0)}
    )
    assert sorted(
        PivotIndex(vectors).search(vectors, 20).collect()
    ) == brute_force_top_k(valid_rows, valid_rows[:-1], 20)
    assert PivotIndex(vectors.filter("false")).search(vectors, 3).collect() == []


def test_large_components_score_exactly_or_raise_on_overflow(spark):
    rows = [
        (0, [64, 0]),
        (1, [32, 32]),
        (2, [6_400_000_000, 0]),
        (3, [2**100, -(2**100)]),
    ]
    rows += [(4, [2**55, 1]), (5, [-(2**90), 0])]
    double_rows = [(n, list(map(float, vector))) for n, vector in rows]
    vectors = create_local_dataframe(
        spark, double_rows, "id long, vector array<double>"
    )
    index = PivotIndex(vectors)
    actual = index.search(vectors.filter("id = 1"), 4).collect()
    assert sorted(actual) == brute_force_top_k(rows, rows[1:2], 4)
    with pytest.raises(Exception, match="no long holds a score"):
        index.search(vectors.filter("id = 1"), 5).collect()


def test_mixed_length_vectors_are_not_padded_or_truncated(spark):
    rows = [(n, [n % 7, n % 5]) for n in range(100)] + [
        (n, [n - 99] * 5000) for n in (100, 101)
    ]
    vectors = create_local_dataframe(spark, rows, SCHEMA)
    index = PivotIndex(vectors)
    assert index.entries.agg(F.sum(F.size("vector"))).first()[0] == 10_200
    actual = index.search(vectors.filter("id >= 99"), 3).collect()
    assert sorted(actual) == brute_force_top_k(rows, rows[99:], 3)


def test_quantize_rounds_down_and_nulls_non_finite_components(spark):
    df = create_local_dataframe(
        spark, [([0.5, -0.001, np.nan, -np.inf, None],)], "x array<float>"
    )
    assert df.select(quantize("x", 64)).first()[0] == [32, -1, None, None, None]


def test_stored_embeddings_match_brute_force(spark, learning_dir):
    rows = [
        (row["vec_id"], np.floor(64 * np.array(row["embedding"])).astype(int).tolist())
        for row in read_rows(learning_dir, "embeddings")
    ]
    expected = brute_force_top_k(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert sorted(find_nearest_embeddings(spark, learning_dir).collect()) == expected
