"""Loaders for the flu panel data, with one row per region and week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.tables import read_table
from fitloom.timeseries.series import SeriesSpec

REGION_WEEKLY_SERIES = SeriesSpec(("region_id",), "week_start", "week")
REGION_MONTHLY_SERIES = SeriesSpec(("region_id",), "month_start", "month")
SEARCH_TERMS = (
    "q_contagious",
    "q_cough",
    "q_fever",
    "q_strain",
    "q_treatment",
    "q_sick",
    "q_pharmacy",
    "q_duration",
)


def load_flu_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly flu table, deduplicated by region and week."""
    return read_table(spark, data_dir, "flu_weeks").dropDuplicates(
        REGION_WEEKLY_SERIES.index
    )


def load_observed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct rows with non-null `flu_visits`, excluding the search term columns."""
    weekly_df = read_table(spark, data_dir, "flu_weeks").select(
        *REGION_WEEKLY_SERIES.index, "flu_visits"
    )
    return weekly_df.filter(F.col("flu_visits").isNotNull()).distinct()
