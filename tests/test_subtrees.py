"""Tests for large trees trained on executors, checked against MLlib and their training data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.wrapper import JavaEstimator

from fitloom.explain.dependence import partial_dependence
from fitloom.models import forests, splitting, subtrees
from fitloom.models.fitting import fit_model
from fitloom.models.learners import build_forest_classifier, build_forest_regressor
from fitloom.models.nodes import LEAF, TreeBlock
from tests.support import assert_same_rows

FEATURES = ["a", "b"]


@pytest.fixture(autouse=True)
def no_room_in_the_application(monkeypatch):
    monkeypatch.setattr(forests, "GROUP_NODES", 1)


@pytest.fixture(scope="module")
def rows(spark):
    inputs = spark.range(0, 3000, numPartitions=2).selectExpr(
        "id", "sin(id) a", "cos(id * 1.7) b"
    )
    return inputs.selectExpr(
        "*", "3 * a * b + cos(id * 9) y", "int(y > -1) + int(y > 1) grade"
    )


def test_bootstrapped_trees_track_row_counts_and_round_trip(
    rows, monkeypatch, tmp_path
):
    monkeypatch.setattr(subtrees, "SUBTREE_ROWS", 2000)
    monkeypatch.setattr(JavaEstimator, "_fit", None)
    model = fit_model(build_forest_classifier(5), rows, FEATURES, "grade")
    trees = TreeBlock.of(model.stages[0].nodes.toArrow())
    is_split = trees.feature != LEAF
    counts = trees.value * trees.n_rows[:, None]
    np.testing.assert_allclose(
        counts[trees.children[is_split]].sum(axis=1), counts[is_split], atol=1e-9
    )
    assert trees.n_rows[trees.roots] == pytest.approx([3000] * 5, rel=0.1)
    assert len(set(trees.n_rows[trees.roots])) > 1

    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    predictions = [sorted(m.transform(rows).collect()) for m in (model, loaded_model)]
    assert predictions[0] == predictions[1]
    assert np.mean([row.prediction == row.grade for row in predictions[0]]) > 0.7


def test_leaf_values_are_weighted_means(spark):
    df = spark.range(1200).selectExpr(
        "id % 2 x", "x + id % 3 y", "if(id % 3 = 0, 4D, 1D) w"
    )
    estimator = build_forest_regressor(1).setBootstrap(False).setWeightCol("w")
    predictions = fit_model(estimator, df, ["x"], "y").transform(df).toPandas()
    np.testing.assert_allclose(predictions.prediction, predictions.x + 0.5)


@pytest.mark.parametrize(("min_rows", "max_depth"), [(1, 6), (3, 30)])
def test_small_node_splits_match_histogram_splits(monkeypatch, min_rows, max_depth):
    rng = np.random.default_rng(0)
    bins = rng.integers(32, size=(3, 500), dtype=np.uint8)
    labels = rng.random((2, 500))
    sample = bins, labels, rng.integers(1, 3, 500)
    params = splitting.TreeParams(
        np.zeros((3, 32)), 0, 3, max_depth, min_rows, True, 1.0, 0
    )
    default_tree = splitting.Subtree(*sample, 0, params, rng)
    monkeypatch.setattr(splitting, "FEW_ROWS", 1)
    histogram_tree = splitting.Subtree(*sample, 0, params, rng)
    assert default_tree.n_rows.min() == min_rows
    for field in ("value", "n_rows", "gain"):
        sorted_values = (
            np.sort(getattr(tree, field)) for tree in (default_tree, histogram_tree)
        )
        np.testing.assert_allclose(*sorted_values, atol=1e-9)


@pytest.mark.parametrize("label", ["y", "grade"])
def test_holdout_is_scored_without_materializing_trees(rows, monkeypatch, label):
    monkeypatch.setattr(subtrees, "SUBTREE_ROWS", 1500)
    monkeypatch.setattr(forests, "SUBTREE_ROWS", 200)
    estimator = (
        build_forest_regressor(3) if label == "y" else build_forest_classifier(3)
    )
    (forest,) = fit_model(estimator, rows, FEATURES, label).stages
    holdout_df = rows.where("id < 500").selectExpr(
        "id", "if(id % 9 = 0, NULL, b) a", "a AS b"
    )
    first_predictions = forest.transform(holdout_df).toArrow()
    assert forest.pieces is None
    assert_same_rows(forest.transform(holdout_df).toArrow(), first_predictions, 1e-12)
    assert forest.pieces is not None


@pytest.fixture
def scored_rows(monkeypatch) -> list[int]:
    """Record the row count of every DataFrame that a forest scores."""
    row_counts = []
    original_numbered = forests.Forest._numbered

    def spy_numbered(forest, df):
        row_counts.append(df.count())
        return original_numbered(forest, df)

    monkeypatch.setattr(forests.Forest, "_numbered", spy_numbered)
    return row_counts


def test_rows_with_identical_bins_are_aggregated_before_splitting(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(3, size=(2, 9000), dtype=np.uint8)
    labels = rng.random((1, 9000))
    params = splitting.TreeParams(np.zeros((2, 32)), 0, 2, 30, 1, True, 1.0, 0)
    monkeypatch.setattr(splitting.Subtree, "_by_histograms", None)
    tree = splitting.Subtree(bins, labels, np.ones(9000, np.uint8), 0, params, rng)
    group_ids = 3 * bins[0] + bins[1]
    group_means = np.bincount(group_ids, labels[0]) / np.bincount(group_ids)
    np.testing.assert_allclose(tree.values_at(bins)[:, 0], group_means[group_ids])
    assert sorted(tree.n_rows[tree.feature == LEAF]) == sorted(np.bincount(group_ids))


def test_partial_dependence_deduplicates_rows_by_bin_before_scoring(rows, scored_rows):
    model = fit_model(build_forest_regressor(2, bins=4), rows, FEATURES, "y")
    by_bin = partial_dependence(model, rows, FEATURES, {"a": [-0.9, 0.3]}).toArrow()
    del model.stages[0].state["thresholds"]
    by_row = partial_dependence(model, rows, FEATURES, {"a": [-0.9, 0.3]}).toArrow()
    assert_same_rows(by_bin, by_row, 1e-12)
    assert scored_rows == [32, 6000]


@pytest.mark.parametrize("n_classes", [0, 2])
def test_split_search_skips_small_pure_nodes(monkeypatch, n_classes):
    bins = np.arange(10, dtype=np.uint8)[None]
    params = splitting.TreeParams(np.zeros((1, 32)), n_classes, 1, 30, 1, True, 1.0, 0)
    searched_nodes = []
    original_split = splitting.Subtree._split

    def spy_split(tree, nodes, *args):
        searched_nodes.extend(nodes)
        return original_split(tree, nodes, *args)

    monkeypatch.setattr(splitting.Subtree, "_split", spy_split)
    sample = bins, 1.0 * (bins > 3), np.arange(1, 11)
    tree = splitting.Subtree(*sample, 0, params, np.random.default_rng(0))
    assert (
        searched_nodes == [0]
        and tree.values_at(bins)[:, -1].tolist() == [0] * 4 + [1] * 6
    )
