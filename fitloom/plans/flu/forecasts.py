"""Flu visit forecasts at one-week, eight-week and four-year horizons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.dates import polynomial_terms
from fitloom.models.learners import build_boosted_regressor
from fitloom.operators.splits import (
    SPLIT,
    TEST,
    filter_holdout_rows,
    filter_training_rows,
)
from fitloom.plans.catalog import job
from fitloom.plans.flu.panel import (
    REGION_MONTHLY_SERIES,
    REGION_WEEKLY_SERIES,
    SEARCH_TERMS,
    load_flu_panel,
    load_observed_visits,
)
from fitloom.runtime import materialize
from fitloom.sources.outputs import OutputFolder
from fitloom.timeseries import forecast
from fitloom.timeseries.hybrids import boosted_hybrid
from fitloom.timeseries.regression import with_fitted_values
from fitloom.timeseries.series import (
    aggregate_series,
    filter_by_min_length,
    split_by_time,
)
from fitloom.timeseries.windows import build_forecast_frame, lags

N_LAGS = 4
HORIZON = 8
MIN_WEEKS = 40


@job
def flu_indicator_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each region's last 60 weeks from lagged visits, with and without search term lags."""
    search_lags = F.concat(
        *[lags(REGION_WEEKLY_SERIES, term, 3, fill=0.0) for term in SEARCH_TERMS]
    )
    features_df = load_flu_panel(spark, data_dir).select(
        *REGION_WEEKLY_SERIES.index,
        "flu_visits",
        lags(REGION_WEEKLY_SERIES, "flu_visits", N_LAGS, fill=0.0).alias("own_lags"),
        search_lags.alias("search_lags"),
    )
    split_df = split_by_time(
        features_df.dropna(subset="flu_visits"), REGION_WEEKLY_SERIES, last_n=60
    )
    model_features = {"lag_forecast": "own_lags", "indicator_forecast": "search_lags"}
    fitted_df = with_fitted_values(
        split_df, REGION_WEEKLY_SERIES, "flu_visits", model_features, min_rows=100
    )
    return filter_holdout_rows(fitted_df).select(
        *REGION_WEEKLY_SERIES.index, "flu_visits", *model_features
    )


@job
def flu_multioutput_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast eight weeks with one multi-output linear model per region. Writes `errors`."""
    fitted_df = with_fitted_values(
        _build_forecast_origins(spark, data_dir),
        REGION_WEEKLY_SERIES,
        "targets",
        {"forecasts": "lags"},
    )
    return _report_forecast_errors(
        materialize(fitted_df.drop("lags")), OutputFolder(spark, output_dir)
    )


@job
def flu_direct_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_trees: int = 6
) -> DataFrame:
    """Forecast eight weeks with one gradient-boosted model per step, shared across regions.

    Writes `errors`.
    """
    origins_df = materialize(_build_forecast_origins(spark, data_dir))
    regressor = build_boosted_regressor(
        n_trees, learning_rate=0.5, min_split=20, bins=128
    )
    models = forecast.fit_per_step(
        regressor,
        filter_training_rows(origins_df),
        REGION_WEEKLY_SERIES,
        ["lags"],
        HORIZON,
    )
    forecasts_df = forecast.forecast_per_step(models, origins_df)
    return _report_forecast_errors(forecasts_df, OutputFolder(spark, output_dir))


@job
def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next eight weeks recursively with one autoregressive model per region."""
    visits_df = load_observed_visits(spark, data_dir)
    forecasts_df = forecast.forecast_recursive(
        visits_df, REGION_WEEKLY_SERIES, "flu_visits", N_LAGS, HORIZON, MIN_WEEKS
    )
    return forecasts_df.withColumnRenamed("week_start", "target_week")


@job
def monthly_hybrid_forecast(
    spark: SparkSession, data_dir: str, n_trees: int = 10
) -> DataFrame:
    """Forecast 48 months of visits with per-region quadratic trends and a shared seasonal model."""
    series_spec = REGION_MONTHLY_SERIES
    weekly_df = load_observed_visits(spark, data_dir).withColumnRenamed(
        "week_start", series_spec.time
    )
    monthly_df = aggregate_series(
        weekly_df, series_spec, {"mean_visits": F.avg("flu_visits")}
    )
    split_df = split_by_time(
        filter_by_min_length(monthly_df, series_spec, 72),
        series_spec,
        last_n=48,
        held_out=TEST,
    )
    trend_df = with_fitted_values(
        split_df,
        series_spec,
        "mean_visits",
        {"trend": polynomial_terms(series_spec.time_step(), 2)},
    )
    forecasts_df = boosted_hybrid(
        materialize(trend_df.withColumn("month_of_year", F.month(series_spec.time))),
        series_spec,
        "mean_visits",
        build_boosted_regressor(n_trees, learning_rate=0.5, bins=256),
        ["region_id", "month_of_year"],
    )
    return forecasts_df.select(
        *series_spec.index, SPLIT, "mean_visits", "trend", "residual", "prediction"
    )


def _build_forecast_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks with all eight targets observed, holding out the last 25% per region."""
    visits_df = load_observed_visits(spark, data_dir)
    origins_df = build_forecast_frame(
        visits_df, REGION_WEEKLY_SERIES, "flu_visits", N_LAGS, HORIZON, fill=0.0
    )
    return split_by_time(
        filter_by_min_length(origins_df, REGION_WEEKLY_SERIES, MIN_WEEKS),
        REGION_WEEKLY_SERIES,
        fraction=0.25,
        held_out=TEST,
    )


def _report_forecast_errors(forecasts_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the training and test RMSE per region, and return the holdout forecasts."""
    exploded_df = forecast.explode_forecast_paths(
        forecasts_df, REGION_WEEKLY_SERIES, "target_week", keep=[SPLIT]
    )
    output.write_table(
        "errors", forecast.multistep_rmse(exploded_df, ["region_id", SPLIT])
    )
    return filter_holdout_rows(exploded_df).drop(SPLIT)
