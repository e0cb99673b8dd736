"""Hybrid and multistep forecasts that use a global model shared by all series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.features.encoding import Codebook
from fitloom.features.steps import concat_feature_columns
from fitloom.functions.numbers import clip
from fitloom.models.learners import build_boosted_regressor
from fitloom.models.linear import ELASTIC_NET, fit_linear_regression
from fitloom.neighbors.search import knn_regress, find_nearest_neighbors
from fitloom.operators.splits import SPLIT, filter_holdout_rows, filter_training_rows
from fitloom.plans.catalog import job
from fitloom.plans.sales.features import N_LAGS
from fitloom.plans.sales.panel import (
    FAMILY_SALES_SERIES,
    HORIZON,
    MODEL_YEAR,
    SALES_SERIES,
    load_observed_sales,
)
from fitloom.runtime import materialize
from fitloom.timeseries.design import design_matrix
from fitloom.timeseries.forecast import (
    fit_per_step,
    explode_forecast_paths,
    forecast_per_step,
)
from fitloom.timeseries.hybrids import boosted_hybrid, stacked_hybrid
from fitloom.timeseries.regression import predict, with_fitted_values
from fitloom.timeseries.series import (
    aggregate_series,
    sample_every_nth_period,
    split_by_time,
)
from fitloom.timeseries.windows import build_forecast_frame

LAST_TRAINING_DAY = "2017-07-01"
FIRST_REPORTED_ORIGIN = "2017-04-01"
SHARED_FEATURES = ("onpromotion", "family_code", "day_of_month")


@job
def boosted_hybrid_forecast(
    spark: SparkSession, data_dir: str, n_trees: int = 10
) -> DataFrame:
    """Forecast with per-series linear trends plus a global boosted-tree model of the residuals.

    The trees capture promotion and payday effects.
    """
    regressor = build_boosted_regressor(n_trees, learning_rate=0.5, min_split=20)
    forecasts = boosted_hybrid(
        _load_sales_with_trend(spark, data_dir),
        SALES_SERIES,
        "sales",
        regressor,
        SHARED_FEATURES,
    )
    prediction = clip("prediction", 0.0).alias("prediction")
    return forecasts.select(
        *SALES_SERIES.index, SPLIT, "sales", "trend", "residual", prediction
    )


@job
def stacked_hybrid_forecast(
    spark: SparkSession, data_dir: str, n_trees: int = 10
) -> DataFrame:
    """Forecast holdout days with global boosted trees that use each series' trend as a feature."""
    regressor = build_boosted_regressor(
        n_trees, learning_rate=0.5, min_split=20, bins=256
    )
    forecasts = stacked_hybrid(
        _load_sales_with_trend(spark, data_dir),
        SALES_SERIES,
        "sales",
        regressor,
        SHARED_FEATURES,
    )
    prediction = clip("prediction", 0.0).alias("prediction")
    return filter_holdout_rows(forecasts).select(
        *SALES_SERIES.index, "sales", "trend", prediction
    )


@job
def elastic_neighbor_hybrid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast mean family sales with an elastic-net trend plus k-NN (k=5) on the residuals."""
    measures = {
        "mean_sales": F.avg("sales"),
        "onpromotion": F.avg(F.zeroifnull("onpromotion")),
    }
    sales = load_observed_sales(spark, data_dir, MODEL_YEAR, MODEL_YEAR)
    means = aggregate_series(sales, FAMILY_SALES_SERIES, measures).withColumns(
        {"day": FAMILY_SALES_SERIES.tick(), "day_of_month": F.dayofmonth("sale_date")}
    )
    with_split = materialize(
        split_by_time(means, FAMILY_SALES_SERIES, cutoff=LAST_TRAINING_DAY)
    )
    trend_models = fit_linear_regression(
        filter_training_rows(with_split),
        ["day"],
        "mean_sales",
        ["family"],
        {"line": ELASTIC_NET},
    )
    encoded = Codebook.sorted(filter_training_rows(with_split), ["family"]).encode(
        with_split, FAMILY_SALES_SERIES.index
    )
    trend = predict(F.array("day"))
    # IDs sort by date and then family, which breaks ties between equidistant neighbors.
    with_trend = materialize(
        encoded.join(trend_models, "family").withColumns(
            {
                "id": F.shiftleft(F.col("day").cast("long"), 32) + F.col("family_code"),
                "point": concat_feature_columns(encoded, SHARED_FEATURES),
                "trend": trend,
                "label": F.col("mean_sales") - trend,
            }
        )
    )
    residuals = knn_regress(
        find_nearest_neighbors(
            filter_training_rows(with_trend), with_trend, k=5, decimals=6
        )
    )
    prediction = clip(F.col("trend") + F.col("prediction"), 0.0).alias("prediction")
    return with_trend.join(residuals, "id").select(
        *FAMILY_SALES_SERIES.index, SPLIT, "mean_sales", "trend", prediction
    )


@job
def chained_multistep_forecast(
    spark: SparkSession, data_dir: str, n_trees: int = 6
) -> DataFrame:
    """Forecast 16 days ahead with a regressor chain of global boosted-tree models.

    Each step's model uses the preceding steps as features. The chain is trained on every origin,
    but forecasts are returned only for every 16th origin so that their horizons do not overlap.
    """
    sales = load_observed_sales(spark, data_dir, MODEL_YEAR, MODEL_YEAR)
    frame = materialize(
        build_forecast_frame(sales, SALES_SERIES, "sales", N_LAGS, HORIZON)
    )
    encoded = Codebook.sorted(frame, ["family"]).encode(frame, SALES_SERIES.index)
    regressor = build_boosted_regressor(
        n_trees, learning_rate=0.5, max_depth=4, min_split=20
    )
    chain = fit_per_step(
        regressor, encoded, SALES_SERIES, ["family_code", "lags"], HORIZON, chained=True
    )
    origins = sample_every_nth_period(
        encoded, SALES_SERIES, HORIZON, start=FIRST_REPORTED_ORIGIN
    )
    forecasts = explode_forecast_paths(
        forecast_per_step(chain, origins), SALES_SERIES, "target_date"
    )
    return forecasts.withColumn("forecast", clip("forecast", 0.0))


def _load_sales_with_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model year's sales with split labels, linear trends and the shared features.

    Each series' trend is fitted on its training rows.
    """
    sales = load_observed_sales(spark, data_dir, MODEL_YEAR, MODEL_YEAR).fillna(
        0, "onpromotion"
    )
    with_split = split_by_time(sales, SALES_SERIES, cutoff=LAST_TRAINING_DAY)
    with_trend = materialize(
        with_fitted_values(
            with_split,
            SALES_SERIES,
            "sales",
            {"trend": design_matrix(SALES_SERIES)},
            min_rows=30,
        )
    )
    encoded = Codebook.sorted(with_trend, ["family"]).encode(
        with_trend, SALES_SERIES.index
    )
    return encoded.withColumn("day_of_month", F.dayofmonth("sale_date"))
