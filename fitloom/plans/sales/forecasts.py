"""Linear forecasts that fit a separate model to each series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.aggregates import rmsle
from fitloom.functions.numbers import clip
from fitloom.operators.joins import join_responses_to_requests
from fitloom.operators.splits import SPLIT, TRAIN, VALID
from fitloom.plans.catalog import job
from fitloom.plans.sales.panel import (
    FORECAST_ORIGIN,
    HORIZON,
    MODEL_YEAR,
    SALES_SERIES,
    load_observed_sales,
    build_seasonal_terms,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table
from fitloom.timeseries.design import design_matrix
from fitloom.timeseries.forecast import seasonal_forecast
from fitloom.timeseries.regression import (
    backtest,
    fit_series,
    predict,
    remove_component,
    with_fitted_values,
)
from fitloom.timeseries.series import split_by_time
from fitloom.timeseries.trends import linear_trend, polynomial_trend
from fitloom.timeseries.windows import value_at_offset

MIN_TRAINING_DAYS = 60
FIRST_BACKTEST_ORIGIN = "2017-04-01"


@job
def store_forecast_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each request from its series' trend and seasonality and write the `submission` CSV.

    The forecast is null if the series has too little history or the date is outside the horizon.
    """
    design = build_seasonal_terms()
    history = load_observed_sales(spark, data_dir, MODEL_YEAR, FORECAST_ORIGIN)
    models = fit_series(history, SALES_SERIES, "sales", design, MIN_TRAINING_DAYS).drop(
        "sale_date"
    )
    requests = join_responses_to_requests(
        models, read_table(spark, data_dir, "forecast_requests"), SALES_SERIES.keys
    )
    in_horizon = SALES_SERIES.steps_since(F.lit(FORECAST_ORIGIN).cast("date")).between(
        1, HORIZON
    )
    forecasts = requests.select(
        "id", F.when(in_horizon, predict(design)).alias("sales")
    )
    return OutputFolder(spark, output_dir).write_csv("submission", forecasts)


@job
def store_forecast_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the 16-day forecast from rolling origins against a naive last-value baseline.

    Writes every scored day to `forecasts` and returns model and baseline RMSLE per series and origin.
    """
    sales = load_observed_sales(spark, data_dir, MODEL_YEAR, MODEL_YEAR)
    forecasts = backtest(
        sales,
        SALES_SERIES,
        "sales",
        build_seasonal_terms(),
        FIRST_BACKTEST_ORIGIN,
        HORIZON,
        MIN_TRAINING_DAYS,
    )
    saved_forecasts = OutputFolder(spark, output_dir).write_table(
        "forecasts", forecasts
    )
    return saved_forecasts.groupBy(*SALES_SERIES.keys, "origin", "n_train").agg(
        F.count("*").alias("n_scored"),
        rmsle("sales", "forecast").alias("rmsle"),
        rmsle("sales", "naive").alias("naive_rmsle"),
    )


@job
def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each series' linear trend 30 days ahead."""
    return linear_trend(
        load_observed_sales(spark, data_dir), SALES_SERIES, "sales", horizon=30
    )


@job
def polynomial_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate polynomial trends of degree 3 and 11 by 90 days.

    The degree-11 trend overfits: it has lower training error but forecasts far worse.
    """
    sales = load_observed_sales(spark, data_dir)
    cubic, high_degree = (
        polynomial_trend(
            sales, SALES_SERIES, "sales", degree, horizon=90, min_rows=365
        ).select(
            *SALES_SERIES.keys,
            F.lit(degree).alias("degree"),
            "sale_date",
            "forecast",
            "train_rmse",
        )
        for degree in (3, 11)
    )
    return cubic.unionByName(high_degree)


@job
def annual_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90 days ahead from trend, day-of-week and annual Fourier terms.

    Requires at least 400 observed days per series.
    """
    design = design_matrix(SALES_SERIES, weekdays=True, annual_order=10)
    sales = load_observed_sales(spark, data_dir)
    return seasonal_forecast(
        sales, SALES_SERIES, "sales", design, horizon=90, min_rows=400
    )


@job
def promotion_lag_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress sales on seasonal terms, lagged deseasonalized sales and promotion leads and lags.

    Holds out the last 30 days for validation. Writes daily predictions to `predictions` and returns
    the training and validation RMSLE per series.
    """
    design = build_seasonal_terms()
    sales = load_observed_sales(spark, data_dir, MODEL_YEAR, MODEL_YEAR)
    regressors = F.array(
        value_at_offset(SALES_SERIES, "cycle", -1),
        *[
            value_at_offset(SALES_SERIES, "onpromotion", offset)
            for offset in (-1, 0, 1)
        ],
    )
    complete_rows = (
        remove_component(sales, SALES_SERIES, "sales", design, "cycle")
        .select(*SALES_SERIES.index, "sales", regressors.alias("signals"))
        .filter(~F.exists("signals", F.isnull))
    )
    fitted = with_fitted_values(
        split_by_time(complete_rows, SALES_SERIES, last_n=30),
        SALES_SERIES,
        "sales",
        {"prediction": F.concat(design, "signals")},
        MIN_TRAINING_DAYS,
    )
    predictions = OutputFolder(spark, output_dir).write_table(
        "predictions",
        fitted.drop("signals").withColumn("prediction", clip("prediction", 0.0)),
    )
    errors = [
        rmsle(F.when(F.col(SPLIT) == split, F.col("sales")), "prediction").alias(
            f"rmsle_{split}"
        )
        for split in (TRAIN, VALID)
    ]
    n_train = F.count_if(F.col(SPLIT) == TRAIN).alias("n_train")
    return predictions.groupBy(*SALES_SERIES.keys).agg(n_train, *errors)
