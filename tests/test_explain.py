"""Tests for model explanations against their mathematical definitions."""

import functools
import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from fitloom.explain.dependence import partial_dependence
from fitloom.models.forests import Forest
from fitloom.models.nodes import LEAF, TreeBlock

FEATURES = ["a", "b", "c", "unused"]


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(0, 512, numPartitions=2).selectExpr(
        "id",
        "sin(id) AS a",
        "cos(id * 1.7) AS b",
        "double(id % 2) AS c",
        "1D AS unused",
    )
    return features_df.selectExpr("*", "3 * a + 2 * b * c AS y")


def make_formula_model(prediction_expr: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {prediction_expr} AS prediction FROM __THIS__"
    )


def shapley_values(value_fn) -> np.ndarray:
    """Return each feature's mean marginal contribution over all feature permutations."""
    totals = np.zeros(len(FEATURES))
    cached_value = functools.cache(lambda coalition: value_fn(tuple(coalition)))
    for order in itertools.permutations(range(len(FEATURES))):
        for i, feature in enumerate(order):
            totals[feature] += cached_value(frozenset(order[: i + 1])) - cached_value(
                frozenset(order[:i])
            )
    return totals / math.factorial(len(FEATURES))


def expected_output(
    trees: TreeBlock, node: int, point, coalition: tuple[int, ...]
) -> np.ndarray:
    feature = trees.feature[node]
    children = trees.children[node]
    if feature == LEAF:
        return trees.value[node]
    if feature in coalition:
        goes_right = int(point[feature] > trees.threshold[node])
        return expected_output(trees, children[goes_right], point, coalition)
    outputs = [expected_output(trees, child, point, coalition) for child in children]
    return trees.n_rows[children] @ outputs / trees.n_rows[children].sum()


def assert_exact_tree_shap(forest: Forest, explanations: list) -> None:
    trees = TreeBlock.of(forest.nodes.toArrow())
    for row in explanations:
        point = [entry.feature_value for entry in row.attributions]

        def value_fn(coalition, point=point, output=row.output):
            tree_outputs = [
                expected_output(trees, root, point, coalition) for root in trees.roots
            ]
            return np.mean(tree_outputs, axis=0)[output]

        actual = [entry.attribution for entry in row.attributions]
        np.testing.assert_allclose(actual, shapley_values(value_fn), atol=1e-12)
        assert (row.base_value, row.prediction) == pytest.approx(
            (value_fn(()), value_fn((0, 1, 2, 3)))
        )


def random_tree(n_leaves: int, rng) -> TreeBlock:
    """Build a random two-output tree whose splits reuse features and thresholds."""
    n_nodes = 2 * n_leaves - 1
    feature = np.full(n_nodes, LEAF)
    children = np.repeat(np.arange(n_nodes), 2).reshape(-1, 2)
    n_rows = rng.integers(1, 9, n_nodes).astype(float)
    leaves = [0]
    for child in range(1, n_nodes, 2):
        node = leaves.pop(rng.integers(len(leaves)))
        feature[node], children[node] = rng.integers(3), [child, child + 1]
        leaves += [child, child + 1]
    for node in np.flatnonzero(feature != LEAF)[::-1]:
        n_rows[node] = n_rows[children[node]].sum()
    thresholds = rng.integers(20, size=n_nodes) / 1.0
    values = rng.normal(size=(n_nodes, 2))
    return TreeBlock(np.array([0]), feature, thresholds, children, values, n_rows)


def test_partial_dependence_averages_over_other_features(rows):
    curve = partial_dependence(
        make_formula_model("b * c + 1"), rows, ["b", "c"], {"b": [4.0, 4.0, 10.0]}
    )
    assert sorted(curve.collect()) == [
        ("b", 0, 4.0, 3.0),
        ("b", 1, 4.0, 3.0),
        ("b", 2, 10.0, 6.0),
    ]
