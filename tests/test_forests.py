"""Tests for random forests stored as node tables, compared with their source MLlib models."""

import gc
import threading
import weakref

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import functions as F

from fitloom.features.steps import AssembleFeatures
from fitloom.models import forests
from fitloom.models.fitting import fit_model
from fitloom.models.learners import build_forest_classifier, build_forest_regressor
from fitloom.runtime import (
    MAX_CONCURRENT_JOBS,
    MemoryBudget,
    run_concurrently,
    get_task_count,
)
from tests.support import assert_same_rows, physical_plan

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(0, 120, numPartitions=2).selectExpr(
        "id", "sin(id) a", "cos(id * 1.7) b"
    )
    return features_df.selectExpr(
        "*", "3 * a * b + cos(id * 9) y", "int(y > -1) + int(y > 1) grade"
    )


@pytest.fixture
def on_fit(monkeypatch):
    """Limit tree groups to two trees and return a function that registers an MLlib fit callback."""
    monkeypatch.setattr(forests, "GROUP_NODES", 320)
    monkeypatch.setattr(forests, "_held_nodes", MemoryBudget(320))
    monkeypatch.setattr(forests, "BLOCK_NODES", 200)
    original_fit = JavaEstimator._fit

    def register_callback(callback) -> None:
        def fit_with_callback(estimator, dataset):
            callback(model := original_fit(estimator, dataset))
            return model

        monkeypatch.setattr(JavaEstimator, "_fit", fit_with_callback)

    return register_callback


def test_saved_forest_predicts_mean_of_mllib_trees(rows, on_fit, tmp_path):
    subforests = []
    assembled_df = AssembleFeatures(columns=FEATURES).transform(rows)
    on_fit(subforests.append)
    fit_model(build_forest_regressor(3), rows, FEATURES, "y").save(
        str(tmp_path / "model")
    )
    predictions = [
        subforest.transform(assembled_df).select("prediction").collect()
        for subforest in subforests
    ]
    assert len(subforests) == 3 and predictions[0] != predictions[1]

    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(rows.union(rows))
    assert (
        "Broadcast" not in physical_plan(scored_df)
        and scored_df.columns[:-1] == rows.columns
    )
    expected = rows.toPandas().assign(prediction=np.mean(predictions, axis=0)[:, 0])
    assert_same_rows(scored_df.toArrow(), expected.loc[expected.index.repeat(2)], 1e-12)


def test_forest_classifier_averages_class_probabilities(rows, on_fit):
    subforests = []
    assembled_df = AssembleFeatures(columns=FEATURES).transform(rows)
    on_fit(subforests.append)
    model = fit_model(build_forest_classifier(3, max_depth=4), rows, FEATURES, "grade")
    probability_col = vector_to_array(F.col("probability"))
    subforest_probs = [
        subforest.transform(assembled_df).select(probability_col).collect()
        for subforest in subforests
    ]
    scored_pdf = model.transform(rows).orderBy("id").toPandas()
    actual = np.stack(scored_pdf.probability)
    np.testing.assert_allclose(
        actual, np.mean(subforest_probs, axis=0)[:, 0], atol=1e-12
    )
    assert (scored_pdf.prediction == actual.argmax(axis=1)).all()


def test_concurrent_forest_fits_share_memory_budget(spark, rows, on_fit):
    live_models = weakref.WeakSet()
    live_counts = []
    lock = threading.Lock()

    def track_model(model) -> None:
        with lock:
            live_models.add(model)
            live_counts.append(len(live_models))

    on_fit(track_model)
    models = run_concurrently(
        spark,
        lambda label: fit_model(build_forest_regressor(2), rows, FEATURES, label),
        "ya",
    )
    gc.collect()
    assert len(live_counts) == 4 and max(live_counts) <= 2 and not live_models
    assert [model.stages[0].nodes.where("node = 0").count() for model in models] == [
        2,
        2,
    ]


@pytest.mark.parametrize(("n_rows", "largest"), [(100, 100), (15_000, 4), (10**9, 1)])
def test_subforest_size_decreases_with_row_count(spark, n_rows, largest):
    subforests = forests.split_into_subforests(build_forest_regressor(100), n_rows)
    sizes = [subforest.getNumTrees() for subforest in subforests.values()]
    assert max(sizes) == largest and [*subforests, 100] == [0, *np.cumsum(sizes)]
    assert {subforest.getMaxDepth() for subforest in subforests.values()} == {30}
    assert len(subforests) in (1, 100) or len(subforests) % MAX_CONCURRENT_JOBS == 0


def test_trees_are_replicated_only_for_large_inputs(spark, rows):
    forest = fit_model(build_forest_regressor(2), rows, FEATURES, "y").stages[0]

    def count_tasks(df) -> int:
        means_df = forest.with_means(
            df, lambda _, batch: np.full((len(batch), 1), 2 / len(batch)), 999
        )
        return round(means_df.agg(F.sum(F.col("_means")[0])).first()[0])

    assert count_tasks(rows.limit(50)) == 1
    assert count_tasks(
        spark.range(50_000).selectExpr("sin(id) a", "cos(id) b")
    ) == get_task_count(spark)
