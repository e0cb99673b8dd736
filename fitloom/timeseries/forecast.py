"""Forecasting strategies: seasonal, recursive, direct and chained."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.aggregates import deviation, rmse
from fitloom.models.fitting import fit_model, checkpoint_training_rows
from fitloom.models.joint_boosting import boost_jointly, is_plain_booster
from fitloom.runtime import run_concurrently, materialize
from fitloom.timeseries.regression import fit_series, predict
from fitloom.timeseries.series import SeriesSpec, expand_future_periods
from fitloom.timeseries.windows import lags, value_at_offset

# Maximum row count at which each step's model can afford to cache its own copy of the data.
SEPARATE_FIT_ROWS = 400_000


def seasonal_forecast(
    df: DataFrame,
    series: SeriesSpec,
    value: str,
    design: Column,
    horizon: int,
    min_rows: int = 1,
) -> DataFrame:
    """Fit each series on a `design_matrix` and forecast the next `horizon` steps."""
    models = fit_series(df, series, value, design, min_rows)
    return expand_future_periods(models, series, horizon).select(
        *series.index, predict(design).alias("forecast"), "train_rmse"
    )


def lag_regression(
    df: DataFrame, series: SeriesSpec, value: str, lag: int = 1
) -> DataFrame:
    """Fit a linear regression of each series on its own value `lag` steps earlier.

    Returns `intercept`, `weight`, `n_pairs` and `train_mse` per series. Series whose lagged
    values have zero variance are excluded.
    """
    lagged_df = df.withColumn("_then", value_at_offset(series, value, -lag)).dropna(
        subset=[value, "_then"]
    )
    slope = F.regr_slope(value, "_then")
    residual_variance = F.var_pop(value) - slope * F.covar_pop(value, "_then")
    models = lagged_df.groupBy(*series.keys).agg(
        F.count("*").alias("n_pairs"),
        F.regr_intercept(value, "_then").alias("intercept"),
        slope.alias("weight"),
        F.greatest(residual_variance, F.lit(0.0)).alias("train_mse"),
        deviation("_then").alias("_spread"),
    )
    return models.filter(F.col("_spread") > 0).drop("_spread")


def forecast_recursive(
    df: DataFrame,
    series: SeriesSpec,
    value: str,
    n_lags: int,
    steps: int,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a one-step autoregressive model per series and forecast `steps` steps recursively.

    Each forecast is used as a lag input for later steps. Missing lags are filled with 0.
    """
    observed_df = df.filter(F.col(value).isNotNull())
    origin_lags = {"_recent": lags(series, value, n_lags, lead_time=0, fill=0.0)}
    models = fit_series(
        observed_df,
        series,
        value,
        lags(series, value, n_lags, fill=0.0),
        min_rows,
        at_origin=origin_lags,
    )
    reversed_path = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        "_recent",
        lambda history, _: F.array_prepend(
            history, predict(F.slice(history, 1, n_lags))
        ),
    )
    paths_df = models.withColumn("_path", F.reverse(F.slice(reversed_path, 1, steps)))
    return expand_future_periods(paths_df, series, steps).select(
        *series.keys,
        "step",
        series.time,
        F.element_at("_path", F.col("step")).alias("forecast"),
    )


def fit_per_step(
    estimator: Estimator,
    df: DataFrame,
    series: SeriesSpec,
    features: Sequence[str],
    steps: int,
    chained: bool = False,
) -> PipelineModel:
    """Fit one global model (shared by all series) per step of `build_forecast_frame` output.

    Direct models use only `features`. With `chained`, each model also uses the earlier steps:
    their actual values in training, and their forecasts in `forecast_per_step`. The fits are
    independent, so they run concurrently. Above `SEPARATE_FIT_ROWS` rows, boosted models are
    trained jointly to share passes over the data.
    """
    step_cols = _step_column_names(steps)
    targets = {
        name: F.col("targets")[step_idx] for step_idx, name in enumerate(step_cols)
    }
    train_df = checkpoint_training_rows(
        df.withColumns(targets), series.index, [*features, *step_cols]
    )
    if (
        is_plain_booster(estimator)
        and features
        and (n_rows := train_df.count()) > SEPARATE_FIT_ROWS
    ):
        return PipelineModel(
            boost_jointly(estimator, train_df, n_rows, features, step_cols, chained)
        )

    def fit_step(step_idx: int) -> PipelineModel:
        input_cols = [*features, *step_cols[:step_idx]] if chained else features
        return fit_model(
            estimator,
            train_df,
            input_cols,
            step_cols[step_idx],
            output=step_cols[step_idx],
        )

    return PipelineModel(run_concurrently(df.sparkSession, fit_step, range(steps)))


def forecast_per_step(models: PipelineModel, origins_df: DataFrame) -> DataFrame:
    """Add a `forecasts` array column with one prediction per model from `fit_per_step`.

    The result is checkpointed to block predicate pushdown: a filter expression pushed through
    chained models would double in size at every step.
    """
    forecasts = F.array(*_step_column_names(len(models.stages))).alias("forecasts")
    return materialize(
        models.transform(origins_df).select(*origins_df.columns, forecasts)
    )


def explode_forecast_paths(
    origins_df: DataFrame,
    series: SeriesSpec,
    target_time_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode the `targets` and `forecasts` arrays into one row per `origin` and `step`.

    Each row's target time is written to `target_time_col`. For step 1, it equals the origin.
    """
    exploded_df = origins_df.select(
        *series.index,
        *keep,
        "targets",
        F.posexplode("forecasts").alias("_ahead", "forecast"),
    )
    offset = F.col("_ahead")
    return exploded_df.select(
        *series.keys,
        *keep,
        F.col(series.time).alias("origin"),
        (offset + 1).alias("step"),
        series.shifted(offset).alias(target_time_col),
        F.get("targets", offset).alias("actual"),
        "forecast",
    )


def multistep_rmse(paths_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the mean per-step RMSE as `rmse` for each group of `explode_forecast_paths` rows."""
    step_rmse_df = paths_df.groupBy(*by, "step").agg(
        rmse("actual", "forecast").alias("rmse")
    )
    return step_rmse_df.groupBy(*by).agg(F.avg("rmse").alias("rmse"))


def _step_column_names(steps: int) -> list[str]:
    return [f"_step_{step}" for step in range(1, steps + 1)]
