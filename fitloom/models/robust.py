"""Random forests that are robust to label outliers."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.aggregates import mae
from fitloom.functions.columns import column
from fitloom.models.fitting import fit_model
from fitloom.runtime import materialize


def fit_absolute_error_forest(
    estimator: RandomForestRegressor,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
) -> PipelineModel:
    """Fit a forest for absolute error using one step of iteratively reweighted least squares.

    A small pilot forest estimates each row's residual. Weighting by the inverse absolute residual
    turns squared error into absolute error. Residuals are floored so that rows with near-zero
    error do not dominate.
    """
    pilot_model = fit_model(
        estimator.copy().setNumTrees(10), train_df, features, label, output="_pilot"
    )
    scored_df = materialize(pilot_model.transform(train_df))
    min_residual = (scored_df.agg(mae(label, "_pilot")).first()[0] or 1.0) / 2
    weight = min_residual / F.greatest(
        F.abs(column(label) - F.col("_pilot")), F.lit(min_residual)
    )
    weighted_estimator = estimator.copy().setWeightCol("_weight")
    return fit_model(
        weighted_estimator, scored_df.withColumn("_weight", weight), features, label
    )
