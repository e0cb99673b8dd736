"""Tests that boosted models trained in shared data passes match separate MLlib fits."""

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator

from fitloom.models.learners import build_boosted_regressor
from fitloom.timeseries import forecast
from fitloom.timeseries.series import SeriesSpec


@pytest.mark.parametrize("chained", [False, True])
def test_joint_fit_forecasts_match_separate_fits(spark, monkeypatch, chained):
    df = spark.range(600).selectExpr(
        "id AS shop",
        "DATE '2020-01-01' AS day",
        "array(sin(id), cos(id * 1.7)) AS lags",
        "array(lags[0] + sin(id * 5), lags[1] * 2 - sin(id * 5)) AS targets",
    )
    estimator = build_boosted_regressor(2, learning_rate=0.5, max_depth=2, min_split=20)

    def fit_and_forecast() -> list:
        series_spec = SeriesSpec(("shop",), "day")
        models = forecast.fit_per_step(estimator, df, series_spec, ["lags"], 2, chained)
        rows = forecast.forecast_per_step(models, df).collect()
        return [row.forecasts for row in sorted(rows)]

    separate_forecasts = fit_and_forecast()
    monkeypatch.setattr(forecast, "SEPARATE_FIT_ROWS", 100)
    monkeypatch.setattr(JavaEstimator, "_fit", None)
    np.testing.assert_allclose(fit_and_forecast(), separate_forecasts, atol=1e-9)
