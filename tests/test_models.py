"""Tests that compare estimators with direct reference solutions."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from fitloom.models import linear
from fitloom.models.fitting import fit_model, checkpoint_training_rows
from fitloom.models.learners import build_forest_regressor
from tests.support import fit_and_predict

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(0, 300, numPartitions=2).selectExpr(
        "id",
        "int(id % 3) AS fold",
        "sin(id) AS a",
        "cos(id * 1.7) AS b",
        "sin(id * id) AS c",
    )
    return features_df.selectExpr(
        "*", "4 + 3 * a - 2 * b * (fold + 1) + 0.1 * c + cos(id * 9) AS y"
    )


@pytest.fixture
def fitted_trees(monkeypatch) -> list:
    """Record each model that MLlib's `DecisionTreeRegressor` fits during the test."""
    models = []
    original_fit = DecisionTreeRegressor._fit

    def fit_and_record(estimator, dataset):
        models.append(model := original_fit(estimator, dataset))
        return model

    monkeypatch.setattr(DecisionTreeRegressor, "_fit", fit_and_record)
    return models


def test_grouped_regression_matches_least_squares(rows):
    collinear_df = rows.selectExpr("*", "2 * a AS twice_a", "0.1D AS flat")
    feature_cols = [*FEATURES, "twice_a", "flat"]
    models = linear.fit_linear_regression(
        collinear_df, feature_cols, "y", keys=["fold"]
    ).collect()
    assert len(models) == 3
    for model in models:
        fold_pdf = collinear_df.where(f"fold = {model.fold}").toPandas()
        expected = fit_and_predict(fold_pdf[FEATURES], fold_pdf.y, fold_pdf[FEATURES])
        np.testing.assert_allclose(
            model.intercept + fold_pdf[feature_cols] @ model.weights, expected
        )


def test_exact_fit_has_zero_rmse(rows):
    noiseless_df = rows.selectExpr("a", "b", "2e5 + 9e4 * a - 7e4 * b AS price")
    assert (
        linear.fit_linear_regression(noiseless_df, ["a", "b"], "price")
        .first()
        .train_rmse
        == 0
    )


def test_lasso_drops_weak_feature(rows):
    penalties = {"lasso": linear.Penalty(l1=0.5)}
    model = linear.fit_linear_regression(rows, FEATURES, "y", (), penalties).first()
    pdf = rows.toPandas()
    residual = pdf.y - model.intercept - pdf[FEATURES] @ model.weights
    neg_gradient = pdf[FEATURES].T @ residual / len(pdf)
    assert model.weights[2] == 0 and abs(neg_gradient["c"]) < 0.5
    assert neg_gradient[["a", "b"]].tolist() == pytest.approx([0.5, -0.5])


def test_lasso_converges_or_raises(monkeypatch):
    x = np.random.default_rng(0).normal(size=(50, 2))
    collinear, near_collinear = (
        np.column_stack([x[:, 0] + noise * x[:, 1], x[:, 0]]) for noise in (0, 0.2)
    )
    covariances = [
        np.cov(features.T, 5 * x[:, 0], bias=True)
        for features in (collinear, near_collinear)
    ]
    for covariance in covariances:
        assert linear._solve_weights(
            covariance, 50, linear.LASSO
        ).sum() == pytest.approx(3.8, abs=0.3)
    monkeypatch.setattr(linear, "_MAX_SWEEPS", 0)
    with pytest.raises(RuntimeError, match="did not converge"):
        linear._solve_weights(covariances[1], 50, linear.LASSO)


def test_forest_is_independent_of_input_order_and_partitioning(rows):
    baseline_model, repartitioned_model = (
        fit_model(
            build_forest_regressor(3, 3),
            checkpoint_training_rows(df, ["id"]),
            FEATURES,
            "y",
        )
        for df in (rows, rows.repartition(7, "a"))
    )
    assert sorted(baseline_model.transform(rows).collect()) == sorted(
        repartitioned_model.transform(rows).collect()
    )
