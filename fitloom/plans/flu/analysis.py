"""Reshaping, linear filtering and autocorrelation analysis of weekly flu visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.reshape import to_long
from fitloom.plans.catalog import job
from fitloom.plans.flu.panel import (
    REGION_MONTHLY_SERIES,
    REGION_WEEKLY_SERIES,
    SEARCH_TERMS,
    load_flu_panel,
    load_observed_visits,
)
from fitloom.runtime import materialize
from fitloom.sources.csv import MALFORMED_LINE_COLUMN, read_time_series
from fitloom.sources.outputs import OutputFolder
from fitloom.timeseries.dependence import correlogram, lowess
from fitloom.timeseries.series import aggregate_series
from fitloom.timeseries.windows import apply_linear_filter, value_at_offset

DATE_PARTS = ("Year", "Month", "Day")
FILE_SCHEMA = "region_id bigint, Year int, Month int, Day int, flu_visits bigint"

# Weights for Spencer's 15-point moving average, scaled by 320.
SPENCER_WEIGHTS = (-3, -6, -5, 3, 21, 46, 67, 74, 67, 46, 21, 3, -5, -6, -3)
KERNELS = {
    "difference": [-1.0, 1.0],
    "average": [0.2] * 5,
    "spencer": [weight / 320 for weight in SPENCER_WEIGHTS],
}


@job
def monthly_visits_from_files(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly averages of weekly visits from CSV files with Year, Month and Day columns.

    Writes lines that violate the schema or have an invalid date to `quarantine`.
    """
    parsed_df = materialize(
        read_time_series(
            spark, csv_path, "month_start", date_parts=DATE_PARTS, schema=FILE_SCHEMA
        )
    )
    OutputFolder(spark, output_dir).write_table(
        "quarantine", parsed_df.select(MALFORMED_LINE_COLUMN).dropna()
    )
    weekly_df = parsed_df.filter(F.col(MALFORMED_LINE_COLUMN).isNull()).drop(
        MALFORMED_LINE_COLUMN
    )
    aggregations = {
        "n_weeks": F.count("flu_visits"),
        "mean_visits": F.avg("flu_visits"),
    }
    return aggregate_series(weekly_df.distinct(), REGION_MONTHLY_SERIES, aggregations)


@job
def flu_terms_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot visits and search terms to long format, with one row per non-null value."""
    value_cols = ["flu_visits", *SEARCH_TERMS]
    return to_long(
        load_flu_panel(spark, data_dir),
        REGION_WEEKLY_SERIES.index,
        value_cols,
        "series_name",
        "amount",
    )


@job
def weekly_signal_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrend and smooth each region's visits, skipping windows with missing weeks."""
    filtered_df = load_observed_visits(spark, data_dir).withColumns(
        {
            name: apply_linear_filter(REGION_WEEKLY_SERIES, "flu_visits", kernel)
            for name, kernel in KERNELS.items()
        }
    )
    long_df = to_long(
        filtered_df, REGION_WEEKLY_SERIES.index, list(KERNELS), "kernel", "filtered"
    )
    return long_df.select("region_id", "kernel", "week_start", "filtered")


@job
def lag_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of each region's visits for lags of up to 12 weeks."""
    correlogram_df = correlogram(
        load_observed_visits(spark, data_dir),
        REGION_WEEKLY_SERIES,
        "flu_visits",
        max_lag=12,
    )
    return (
        correlogram_df.filter(F.col("n") >= 26)
        .drop("n")
        .withColumnRenamed("lag", "lag_weeks")
    )


@job
def lag_lowess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOWESS curve of visits against their one-week lag to capture nonlinear dependence."""
    visits_df = load_observed_visits(spark, data_dir)
    lagged_df = visits_df.withColumn(
        "lag_1", value_at_offset(REGION_WEEKLY_SERIES, "flu_visits", -1)
    ).dropna(subset="lag_1")
    return lowess(
        lagged_df, REGION_WEEKLY_SERIES, x="lag_1", y="flu_visits", min_rows=30
    )
