"""The sales feed as panel data, with one row per store, family and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import finite_or_null
from fitloom.operators.frames import (
    filter_by_values,
    get_latest_per_key,
    filter_date_range,
)
from fitloom.runtime import repartition_by_input_size
from fitloom.sources.tables import read_table
from fitloom.timeseries.design import design_matrix
from fitloom.timeseries.series import SeriesSpec

SALES_SERIES = SeriesSpec(("store_nbr", "family"), "sale_date")
FAMILY_SALES_SERIES = SeriesSpec(("family",), "sale_date")
PANEL_COLUMNS = (*SALES_SERIES.index, "id", "sales", "onpromotion")

# Training year, forecast origin date and forecast horizon in days.
MODEL_YEAR = "2017"
FORECAST_ORIGIN = "2017-08-15"
HORIZON = 16


def apply_corrections(feed: DataFrame) -> DataFrame:
    """Deduplicate by series and day, keeping the highest `id`, and set non-finite sales to null."""
    latest = get_latest_per_key(feed.select(*PANEL_COLUMNS), SALES_SERIES.index, "id")
    return latest.withColumn("sales", finite_or_null("sales"))


def load_sales_panel(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Load the corrected `sales` and `onpromotion` for every reported day.

    The `start` and `end` filters are pushed down to the scan.
    """
    feed = filter_date_range(
        read_table(spark, data_dir, "store_sales"), "sale_date", start, end
    )
    panel = apply_corrections(repartition_by_input_size(feed, SALES_SERIES.keys))
    return panel.select(
        *SALES_SERIES.index, F.col("sales").cast("double"), "onpromotion"
    )


def load_observed_sales(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Return the rows from `load_sales_panel` with non-null sales."""
    return load_sales_panel(spark, data_dir, start, end).filter(
        F.col("sales").isNotNull()
    )


def build_seasonal_terms() -> Column:
    """Build the default design matrix: trend, weekdays, monthly pay cycle and New Year's Day."""
    return design_matrix(SALES_SERIES, weekdays=True, monthly_order=4, new_year=True)


def load_public_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the national and regional holidays that have a non-null description."""
    events = read_table(spark, data_dir, "holiday_events").dropna(subset="description")
    return filter_by_values(events, "locale", ["National", "Regional"])
