"""Per-series least-squares regression on arbitrary feature arrays."""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fitloom.arrow import stack_columns, to_list_array, to_numpy_matrix, to_numpy_vector
from fitloom.functions.columns import ColumnOrName
from fitloom.functions.numbers import dot
from fitloom.operators.splits import SPLIT, TRAIN
from fitloom.timeseries.series import SeriesSpec, transform_series, map_series

# Variation below this fraction of a feature's magnitude or the top singular value is rounding noise.
_NOISE_TOLERANCE = 1e-12


def least_squares(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercept and weights per label column, allowing constant and collinear features.

    Features are standardized and the system is solved by SVD, which stays accurate for high-order
    trends where the normal equations would not.
    """
    feature_means = features.mean(axis=0)
    label_means = labels.mean(axis=0)
    scale = features.std(axis=0)
    scale[scale <= _NOISE_TOLERANCE * np.maximum(np.abs(feature_means), 1.0)] = np.inf
    scaled_weights = np.linalg.lstsq(
        (features - feature_means) / scale, labels - label_means, rcond=_NOISE_TOLERANCE
    )[0]
    weights = scaled_weights / scale[:, None]
    return label_means - feature_means @ weights, weights


def fit_series(
    df: DataFrame,
    series: SeriesSpec,
    label_col: str,
    features: ColumnOrName,
    min_rows: int = 1,
    at_origin: Mapping[str, Column] | None = None,
    basis: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Fit one model per series and return its last date, `intercept`, `weights` and `train_rmse`.

    `at_origin` specifies extra columns to take from the series' last row, for use in forecasting.
    `basis` expands the feature matrix inside the task, which reduces the data Spark transfers.
    """
    at_origin = at_origin or {}

    def fit(table):
        x = to_numpy_matrix(table["_features"])
        y = to_numpy_matrix(table["_label"])
        x = x if basis is None else basis(x)
        intercept, weights = least_squares(x, y)
        return {
            **{name: table[name][-1:] for name in origin_cols},
            "intercept": intercept,
            "weights": to_list_array(weights.T),
            "train_rmse": np.sqrt(np.mean((y - intercept - x @ weights) ** 2, axis=0)),
        }

    origin_df = df.select(
        series.time, *[expr.alias(name) for name, expr in at_origin.items()]
    )
    origin_cols = origin_df.columns
    model_schema = StructType.fromDDL(
        "intercept double, weights array<double>, train_rmse double"
    )
    inputs = {"_label": label_col, "_features": features, **at_origin}
    return map_series(
        df,
        series,
        inputs,
        fit,
        StructType([*origin_df.schema, *model_schema]),
        min_rows,
    )


def predict(features: ColumnOrName) -> Column:
    """Return the prediction for rows that have `intercept` and `weights` from `fit_series`."""
    return F.col("intercept") + dot("weights", features)


def with_fitted_values(
    df: DataFrame,
    series: SeriesSpec,
    label_col: str,
    models: Mapping[str, ColumnOrName],
    min_rows: int = 1,
) -> DataFrame:
    """Add the fitted values of nested models, each using its own features and all earlier ones.

    If `df` has a `split` column, models are fitted on the training rows and score all rows. Series
    with fewer than `min_rows` training rows are dropped. An array label produces array outputs.
    """
    feature_blocks = {
        f"_features_{i}": features for i, features in enumerate(models.values())
    }
    model_names = list(models)
    block_names = list(feature_blocks)
    is_multioutput = isinstance(df.schema[label_col].dataType, ArrayType)

    def fit_predict(table):
        train_mask = to_numpy_vector(table["_trains"], bool)
        if train_mask.sum() < min_rows:
            return {}
        y, fitted = to_numpy_matrix(table[label_col]), {}
        for i, name in enumerate(model_names):
            x = stack_columns(table, block_names[: i + 1])
            intercept, weights = least_squares(x[train_mask], y[train_mask])
            predictions = intercept + x @ weights
            fitted[name] = (
                to_list_array(predictions) if is_multioutput else predictions[:, 0]
            )
        return fitted

    is_train = F.col(SPLIT) == TRAIN if SPLIT in df.columns else F.lit(True)
    value_type = "array<double>" if is_multioutput else "double"
    added_schema = ", ".join(f"{name} {value_type}" for name in model_names)
    return transform_series(
        df, series, {"_trains": is_train, **feature_blocks}, fit_predict, added_schema
    )


def backtest(
    df: DataFrame,
    series: SeriesSpec,
    label_col: str,
    features: ColumnOrName,
    first_origin: str,
    horizon: int,
    min_rows: int = 1,
) -> DataFrame:
    """Run an expanding-window backtest, refitting at `first_origin` and every `horizon` steps after.

    Each row is forecast from the latest origin on or before its date, by a model fitted on the
    `n_train` rows before that origin. Origins with fewer than `min_rows` training rows are skipped.
    Returns the `origin`, 1-based `step`, label, `forecast` and a `naive` baseline (the last
    training label). All origins of a series run in one task, so no rows are duplicated.
    """

    def backtest_series(table):
        x = to_numpy_matrix(table["_features"])
        y = to_numpy_matrix(table[label_col])
        folds, steps = np.divmod(to_numpy_vector(table["_steps"], np.int64), horizon)
        n_train = folds.searchsorted(folds)
        forecast = np.zeros(len(y))
        test_indices = np.flatnonzero((folds >= 0) & (n_train >= max(min_rows, 1)))
        for train_size in np.unique(n_train[test_indices]):
            intercept, weights = least_squares(x[:train_size], y[:train_size])
            forecast[n_train == train_size] = (
                intercept + x[n_train == train_size] @ weights
            )[:, 0]
        results = {"step": steps + 1, "n_train": n_train, "forecast": forecast}
        results["naive"] = y[n_train - 1, 0]
        actuals = {name: table[name] for name in (series.time, label_col)}
        return {
            name: values.take(test_indices)
            for name, values in (actuals | results).items()
        }

    start_date = F.lit(first_origin).cast("date")
    inputs = {
        label_col: label_col,
        "_features": features,
        "_steps": series.steps_since(start_date),
    }
    added_schema = StructType.fromDDL(
        "step int, n_train bigint, forecast double, naive double"
    )
    result_schema = StructType(
        [df.schema[series.time], df.schema[label_col], *added_schema]
    )
    paths_df = map_series(df, series, inputs, backtest_series, result_schema)
    return paths_df.withColumn("origin", series.shifted(1 - F.col("step")))


def remove_component(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    features: ColumnOrName,
    output_col: str,
    min_rows: int = 1,
) -> DataFrame:
    """Add the residuals of `value_col` regressed on `features`, to detrend or deseasonalize it."""
    fitted_df = with_fitted_values(
        df, series, value_col, {output_col: features}, min_rows
    )
    return fitted_df.withColumn(output_col, F.col(value_col) - F.col(output_col))
