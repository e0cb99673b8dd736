"""Hybrid models that combine a per-series trend, which can extrapolate, with a global model.

Both expect `split` and `trend` columns in the input, such as the output of `with_fitted_values`.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.models.fitting import fit_model, checkpoint_training_rows
from fitloom.operators.splits import filter_training_rows
from fitloom.timeseries.series import SeriesSpec


def boosted_hybrid(
    trend_df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    estimator: Estimator,
    features: Sequence[str],
) -> DataFrame:
    """Fit a model on the trend residuals and add its `residual` to the trend as `prediction`."""
    residuals_df = filter_training_rows(trend_df).withColumn(
        "_missed", F.col(value_col) - F.col("trend")
    )
    train_df = checkpoint_training_rows(
        residuals_df, series.index, [*features, "_missed"]
    )
    model = fit_model(estimator, train_df, features, "_missed", output="residual")
    return model.transform(trend_df).withColumn(
        "prediction", F.col("trend") + F.col("residual")
    )


def stacked_hybrid(
    trend_df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    estimator: Estimator,
    features: Sequence[str],
) -> DataFrame:
    """Fit a model on `value_col` with the trend as an extra feature, and add its `prediction`."""
    input_cols = ["trend", *features]
    train_df = checkpoint_training_rows(
        filter_training_rows(trend_df), series.index, [*input_cols, value_col]
    )
    return fit_model(estimator, train_df, input_cols, value_col).transform(trend_df)
