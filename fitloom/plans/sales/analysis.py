"""Exploratory analysis of sales trends, seasonality, holidays and promotions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.aggregates import mae, mse, rmse, rmsle
from fitloom.operators.frames import filter_date_range
from fitloom.operators.profile import approximate_profile, levels
from fitloom.operators.reshape import to_long
from fitloom.plans.catalog import job
from fitloom.plans.sales.panel import (
    FAMILY_SALES_SERIES,
    FORECAST_ORIGIN,
    MODEL_YEAR,
    SALES_SERIES,
    load_observed_sales,
    load_public_holidays,
    load_sales_panel,
    build_seasonal_terms,
)
from fitloom.sources.tables import read_table
from fitloom.timeseries import dependence
from fitloom.timeseries.design import design_matrix, holiday_indicators, with_holidays
from fitloom.timeseries.forecast import lag_regression
from fitloom.timeseries.regression import remove_component, with_fitted_values
from fitloom.timeseries.series import SeriesSpec, aggregate_series
from fitloom.timeseries.trends import spline_trend
from fitloom.timeseries.windows import value_at_offset

MIN_DAYS = 60
NAIVE_LAGS = {"previous_day": 1, "previous_week": 7}
ERROR_METRICS = {"mae": mae, "mse": mse, "rmse": rmse, "rmsle": rmsle}


@job
def approximate_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw sales per family in one pass, with approximate quartiles and distinct counts."""
    feed = read_table(spark, data_dir, "store_sales")
    return approximate_profile(
        feed, "sales", ["family"], also_count={"n_stores": "store_nbr"}
    )


@job
def average_sales_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress average daily sales on the time step and, separately, on its one-day lag."""
    daily_spec = SeriesSpec((), "sale_date")
    averages = aggregate_series(
        load_observed_sales(spark, data_dir),
        daily_spec,
        {"average_sales": F.avg("sales")},
    )
    y = F.col("average_sales")
    full_window = daily_spec.frame()

    def fit_line(x: Column) -> Column:
        return (
            F.regr_intercept(y, x).over(full_window)
            + F.regr_slope(y, x).over(full_window) * x
        )

    regressors = {
        "time_step": daily_spec.time_step(),
        "lag_1": value_at_offset(daily_spec, y, -1),
    }
    return averages.withColumns(regressors).withColumns(
        {"time_fit": fit_line(F.col("time_step")), "lag_fit": fit_line(F.col("lag_1"))}
    )


@job
def series_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each series to measure day-to-day serial dependence."""
    return lag_regression(load_observed_sales(spark, data_dir), SALES_SERIES, "sales")


@job
def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's mean sales by day of week and by day of year."""
    seasons = {
        "week": (F.weekofyear("sale_date"), F.weekday("sale_date")),
        "year": (F.year("sale_date"), F.dayofyear("sale_date")),
    }
    sales = load_observed_sales(spark, data_dir)
    profile = dependence.seasonal_profile(sales, ["family"], "sales", seasons)
    return profile.withColumnRenamed("mean", "mean_sales")


@job
def series_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' periodogram (variance by frequency) to help choose seasonal terms."""
    return dependence.periodogram(
        load_sales_panel(spark, data_dir), SALES_SERIES, "sales"
    )


@job
def deseasonalized_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each family's raw and deseasonalized periodograms to reveal residual seasonality."""
    cycles = _compute_family_cycles(spark, data_dir)
    unpivoted = to_long(
        cycles, FAMILY_SALES_SERIES.index, ["sales", "cycle"], "stage", "value"
    )
    spectra = dependence.periodogram(
        unpivoted, SeriesSpec(("family", "stage"), "sale_date"), "value"
    )
    raw_power, cycle_power = (
        F.max(F.when(F.col("stage") == s, F.col("power"))) for s in ("sales", "cycle")
    )
    return spectra.groupBy("family", "k", "frequency").agg(
        raw_power.alias("power"), cycle_power.alias("deseasoned_power")
    )


@job
def family_cycle_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlogram of each family's deseasonalized sales for lags up to eight days."""
    lags = dependence.correlogram(
        _compute_family_cycles(spark, data_dir), FAMILY_SALES_SERIES, "cycle", max_lag=8
    )
    return lags.drop("n").withColumnRenamed("lag", "lag_days")


@job
def spline_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrend each series with a piecewise-linear spline whose knots are selected from its data."""
    sales = load_observed_sales(spark, data_dir).drop("onpromotion")
    return spline_trend(
        sales, SALES_SERIES, "sales", max_knots=20, min_rows=MIN_DAYS
    ).select(
        *sales.columns,
        "trend",
        (F.col("sales") - F.col("trend")).alias("detrended"),
        "is_knot",
    )


@job
def holiday_deseasonalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove trend and seasonality from each series and estimate the additional holiday effect."""
    date_range = MODEL_YEAR, FORECAST_ORIGIN
    holidays = filter_date_range(
        load_public_holidays(spark, data_dir), "holiday_date", *date_range
    )
    sales = load_observed_sales(spark, data_dir, *date_range).drop("onpromotion")
    designs = {
        "seasonal_fit": design_matrix(SALES_SERIES, weekdays=True, monthly_order=4),
        "holiday_fit": holiday_indicators(levels(holidays, "description")),
    }
    enriched = with_holidays(
        sales, SALES_SERIES, holidays, "holiday_date", "description"
    )
    return with_fitted_values(
        enriched, SALES_SERIES, "sales", designs, MIN_DAYS
    ).select(
        *sales.columns,
        "seasonal_fit",
        (F.col("sales") - F.col("seasonal_fit")).alias("deseasoned"),
        "holiday_fit",
        (F.size("holidays") > 0).alias("is_holiday"),
    )


@job
def promotion_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate deseasonalized sales with promotions at leads and lags up to three days."""
    sales = load_observed_sales(spark, data_dir, MODEL_YEAR, MODEL_YEAR)
    correlations = dependence.cross_correlation(
        remove_component(
            sales, SALES_SERIES, "sales", build_seasonal_terms(), "cycle", MIN_DAYS
        ),
        SALES_SERIES,
        target="cycle",
        indicator="onpromotion",
        offsets=range(-3, 4),
        above=1,
        min_pairs=3,
        min_deviation=1e-6,
    )
    return correlations.withColumnRenamed("lag", "lag_days")


@job
def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive baseline forecasts, per family and overall."""
    baselines = {
        name: value_at_offset(SALES_SERIES, "sales", -days)
        for name, days in NAIVE_LAGS.items()
    }
    forecasts = load_observed_sales(spark, data_dir).withColumns(baselines)
    unpivoted = to_long(
        forecasts, ["family", "sales"], list(baselines), "baseline", "guess"
    )
    errors = [
        metric("sales", "guess").alias(name) for name, metric in ERROR_METRICS.items()
    ]
    return (
        unpivoted.groupingSets(
            [["baseline", "family"], ["baseline"]], "baseline", "family"
        )
        .agg(
            (F.grouping("family") == 1).alias("is_total"),
            F.count("*").alias("n"),
            *errors,
        )
        .fillna("*", "family")
        .select("baseline", "is_total", "family", "n", *ERROR_METRICS)
    )


def _compute_family_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's mean daily `sales` in the model year and its deseasonalized `cycle`."""
    sales = load_observed_sales(spark, data_dir, MODEL_YEAR, MODEL_YEAR)
    means = aggregate_series(sales, FAMILY_SALES_SERIES, {"sales": F.avg("sales")})
    return remove_component(
        means, FAMILY_SALES_SERIES, "sales", build_seasonal_terms(), "cycle", MIN_DAYS
    )
