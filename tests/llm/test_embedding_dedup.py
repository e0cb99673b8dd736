"""Test embedding near-deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.arrow import to_list_array
from fitloom.llm.embedding_dedup import find_embedding_duplicate_groups
from fitloom.llm.pca_tiles import TiledComparison
from fitloom.llm.queries import find_embedding_components
from fitloom.runtime import create_local_dataframe
from tests.llm.support import read_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def cosine_similarity_matrix(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=1)
    return points @ points.T / np.outer(norms, norms)


def brute_force_duplicates(
    ids: np.ndarray, points: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    adjacency = (cosine_similarity_matrix(points) >= 0.98) & (labels[:, None] == labels)
    components = ids
    while (
        components
        != (updated := np.where(adjacency, components, ids.max()).min(axis=1))
    ).any():
        components = updated
    return sorted(zip(ids, adjacency.sum(axis=1) - 1, components, ids == components))


def link_matrix(comparison: TiledComparison, n: int) -> np.ndarray:
    adjacency = np.zeros((n, n), bool)
    for rows, columns, linked in comparison.tiles(np.arange(n), np.arange(n)):
        adjacency[np.ix_(rows, columns)] = linked
    return adjacency


def test_duplicates_clusters_and_chain_match_brute_force_across_blocks(
    spark, many_partitions
):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1200, 40))
    labels = rng.integers(2, size=1200)
    points[:400] = points[0]
    points[400:700] = points[0] + rng.normal(0, 0.16, (300, 40))
    angles = 0.15 * np.arange(40)
    points[700:740] = np.column_stack([np.cos(angles), np.sin(angles)]) @ np.eye(2, 40)
    labels[700:740] = 0
    ids = rng.permutation(1200) - 500
    vectors = create_local_dataframe(
        spark, zip(ids.tolist(), points.tolist(), labels.tolist()), SCHEMA
    )
    actual = find_embedding_duplicate_groups(vectors, block_cells=40 * 50).collect()
    assert sorted(actual) == brute_force_duplicates(ids, points, labels)


def test_tiles_prune_on_leading_dimensions_without_missing_links():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1024, 64))
    points[-40:] = points[:40] + rng.normal(0, 0.2, (40, 64))
    comparison = TiledComparison(to_list_array(points), np.eye(64), 0.98)
    expected = np.triu(cosine_similarity_matrix(points) >= 0.98, 1)
    assert 0 < expected.sum() < 40 and (link_matrix(comparison, 1024) == expected).all()
    n_tiles = 10
    assert comparison.n_products < 0.26 * n_tiles * 256**2 * 64


@pytest.mark.parametrize("scale", [2.0**-600, 1.0, 2.0**600])
def test_similarity_threshold_is_inclusive_and_exact(scale):
    points = scale * np.array([[1.0, 0, 0, 0], [49, 9, 3, 3], [49, -9, -3, -3 - 1e-10]])
    rotation = np.linalg.qr(np.random.default_rng(6).normal(size=(4, 4)))[0]
    actual = link_matrix(TiledComparison(to_list_array(points), rotation, 0.98), 3)
    assert np.argwhere(actual).tolist() == [[0, 1]]


def test_edge_case_rows(spark):
    unit_x, zero_prefix = [1.0, 0.0], [0.0] * 4999
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, 0.0, None],
        [np.nan, 0.0],
        [np.inf, 0.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)] + [
        (7, unit_x, None),
        (8, unit_x, None),
    ]
    rows += [
        (10, unit_x, 0),
        (10, unit_x, 0),
        (None, [2.0, -0.0], 0),
        (11, [3.0], 0),
        (12, unit_x, 1),
    ]
    rows += [
        (20, [*zero_prefix, 1.0], 0),
        (21, [*zero_prefix, 5.0], 0),
        (22, [*zero_prefix, -1.0], 0),
    ]
    conflicting_cols = dict.fromkeys(
        ["key", "vector", "node", "kept", "a.b"], F.lit("extra")
    )
    vectors = create_local_dataframe(spark, rows, SCHEMA).withColumns(conflicting_cols)
    expected = [(None, 3, 10, False), *((n, 0, n, True) for n in range(9))]
    expected += [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (11, 3, 10, False),
        (12, 0, 12, True),
    ]
    expected += [(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)]
    assert (
        find_embedding_duplicate_groups(vectors).orderBy("vec_id").collect() == expected
    )
    assert find_embedding_duplicate_groups(vectors.filter("false")).collect() == []


def test_stored_embeddings_match_brute_force(spark, learning_dir):
    stored_rows = read_rows(learning_dir, "embeddings")
    columns = (
        np.array([row[name] for row in stored_rows])
        for name in ("vec_id", "embedding", "label")
    )
    assert sorted(
        find_embedding_components(spark, learning_dir).collect()
    ) == brute_force_duplicates(*columns)
