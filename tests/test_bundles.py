"""Tests that each row is shuffled to a task only once, regardless of how many trees use it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.models import forests, subtrees
from fitloom.models.bundles import SampleBundle, SubtreeSample, pack_bundle
from fitloom.models.fitting import fit_model
from fitloom.models.learners import build_forest_regressor


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(forests, "SUBTREE_ROWS", 500)
    columns = "id", "transform(sequence(1, 40), k -> sin(id * k)) x", "x[0] + x[1] y"
    return spark.range(0, 2000, numPartitions=2).selectExpr(*columns)


def test_bundle_round_trips_each_subtree_sample():
    column = np.arange(2000).reshape(2, -1)
    indices_by_key = {
        (0, 1): np.arange(1, 900),
        (0, 2): np.array([0]),
        (3, 1): np.array([5, 999]),
    }
    samples = [
        SubtreeSample(*key, indices, indices % 3 + 1)
        for key, indices in indices_by_key.items()
    ]
    bundle = SampleBundle(pack_bundle(samples, [column]))
    assert list(bundle) == list(indices_by_key) and (3, 2) not in bundle
    for key, indices in indices_by_key.items():
        np.testing.assert_equal(bundle[key], [column[:, indices], indices % 3 + 1])


def test_rows_are_not_shuffled_once_per_tree(spark, rows, monkeypatch):
    shuffle_bytes = []
    original_in_tasks = subtrees._in_tasks

    def spy_in_tasks(parts, plan):
        shuffle_bytes.append(parts.agg(F.sum(F.length("data"))).first()[0])
        return original_in_tasks(parts, plan)

    monkeypatch.setattr(subtrees, "_in_tasks", spy_in_tasks)
    n_trees = 12 * spark.sparkContext.defaultParallelism
    fit_model(build_forest_regressor(n_trees, max_depth=2), rows, ["x"], "y").transform(
        rows
    )
    assert 0 < sum(shuffle_bytes) < 0.4 * n_trees * 2000 * 40


def test_predictions_are_independent_of_task_size(rows, monkeypatch):
    def collect_predictions() -> list:
        model = fit_model(build_forest_regressor(6), rows, ["x"], "y")
        return sorted(model.transform(rows).select("id", "prediction").collect())

    monkeypatch.setattr(subtrees, "SUBTREE_ROWS", 900)
    expected = collect_predictions()
    monkeypatch.setattr(subtrees, "TASK_BYTES", 1)
    assert collect_predictions() == expected
