"""Feature tables for sales forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.dates import (
    calendar_fields,
    fourier_features,
    seasonal_indicators,
)
from fitloom.operators.frames import get_latest_per_key
from fitloom.operators.joins import concat_features
from fitloom.operators.profile import levels
from fitloom.operators.ranking import with_position
from fitloom.operators.reshape import pivot_to_arrays, to_wide
from fitloom.plans.catalog import job
from fitloom.plans.sales.panel import (
    FAMILY_SALES_SERIES,
    HORIZON,
    SALES_SERIES,
    load_public_holidays,
    load_sales_panel,
)
from fitloom.runtime import (
    repartition_by_input_size,
    materialize,
    get_task_count_for_rows,
    materialize_as_parquet,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table
from fitloom.timeseries import windows
from fitloom.timeseries.design import with_holidays
from fitloom.timeseries.series import aggregate_series, fill_missing_periods

N_LAGS = 4


@job
def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each series to a daily calendar through the forecast horizon, filling gaps with 0."""
    max_date = (
        read_table(spark, data_dir, "store_sales").agg(F.max("sale_date")).first()[0]
    )
    origin = F.lit(max_date).cast("date")
    sales = load_sales_panel(spark, data_dir).drop("onpromotion")
    filled = fill_missing_periods(sales, SALES_SERIES, end=F.date_add(origin, HORIZON))
    is_future = F.col("sale_date") > origin
    status = (
        F.when(is_future, "future")
        .when(F.col("sales").isNull(), "gap")
        .otherwise("observed")
    )
    return filled.select(
        *SALES_SERIES.index,
        "time_step",
        status.alias("status"),
        F.when(~is_future, F.coalesce("sales", F.lit(0.0))).alias("sales"),
    )


@job
def multistep_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows of four sales lags and 16 daily targets, keeping only complete rows."""
    frame = windows.build_forecast_frame(
        load_sales_panel(spark, data_dir), SALES_SERIES, "sales", N_LAGS, HORIZON
    )
    lags = [F.col("lags")[i].alias(f"lag_{i + 1}") for i in range(N_LAGS)]
    return frame.select(*SALES_SERIES.index, *lags, "targets")


@job
def moving_average_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 365-, 12- and 7-day moving averages of each series to show its trend and cycles."""
    return load_sales_panel(spark, data_dir).select(
        *SALES_SERIES.index,
        windows.moving_average(SALES_SERIES, "sales", 365, min_periods=183).alias(
            "mean_365"
        ),
        windows.moving_average(SALES_SERIES, "sales", 12, min_periods=6).alias(
            "mean_12"
        ),
        windows.moving_average(SALES_SERIES, "sales", 7).alias("mean_7"),
    )


@job
def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing sales statistics plus centered and lead promotion features.

    Sales features avoid lookahead. Promotion features can look ahead, as promotions are planned.
    """
    statistics = {
        "mean_7": F.avg,
        "std_7": F.stddev_samp,
        "min_7": F.min,
        "max_7": F.max,
    }
    return load_sales_panel(spark, data_dir).select(
        *SALES_SERIES.index,
        *[
            windows.rolling_aggregate(SALES_SERIES, "sales", agg, 7).alias(name)
            for name, agg in statistics.items()
        ],
        windows.rolling_median(SALES_SERIES, "sales", 14).alias("median_14"),
        windows.rolling_aggregate(
            SALES_SERIES, "onpromotion", F.sum, 7, center=True
        ).alias("promo_7"),
        windows.value_at_offset(SALES_SERIES, "onpromotion", 1).alias("promo_lead_1"),
    )


@job
def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted mean of prior sales, with weights decaying 25% per day."""
    sales = load_sales_panel(spark, data_dir).drop("onpromotion")
    return windows.ewm_mean(
        sales, SALES_SERIES, "sales", alpha=0.25, name="weighted_mean"
    ).drop("sales")


@job
def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trend, seasonal, calendar and holiday features for historical and requested dates."""
    historical, requested = (
        read_table(spark, data_dir, table).select(
            *SALES_SERIES.index, F.lit(is_future).alias("is_future")
        )
        for table, is_future in (("store_sales", False), ("forecast_requests", True))
    )
    features = (
        historical.unionByName(requested)
        .groupBy(*SALES_SERIES.index)
        .agg(F.every("is_future").alias("is_future"))
        .withColumn("t", SALES_SERIES.time_step() + 1)
        .withColumns(calendar_fields("sale_date"))
        .withColumn("week_flags", seasonal_indicators(F.col("t") - 1, 7))
        .withColumn("waves", fourier_features(F.col("t") - 1, 365.25, order=4))
    )
    holidays = load_public_holidays(spark, data_dir)
    return with_holidays(
        features, SALES_SERIES, holidays, "holiday_date", "description"
    )


@job
def family_sales_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families_per_table: int = 500,
) -> DataFrame:
    """Average sales and promotions across stores and pivot by family to one row per day.

    Returns array columns covering all families. Also writes the data in wide format, with one column
    per measure and family. Each table holds up to `families_per_table` families, and the tables are
    named `family_sales`, `family_sales_2` and so on.
    """
    measures = {"mean_sales": F.avg("sales"), "mean_promotion": F.avg("onpromotion")}
    means = materialize(
        aggregate_series(
            load_sales_panel(spark, data_dir), FAMILY_SALES_SERIES, measures
        )
    )
    families = with_position(means.select("family").distinct(), ["family"])
    with OutputFolder(spark, output_dir).together() as output:
        for table_number, start in enumerate(
            range(0, max(families.count(), 1), families_per_table), 1
        ):
            in_table = F.col("position").between(start, start + families_per_table - 1)
            family_names = levels(
                families.filter(in_table), "family", families_per_table
            )
            wide = to_wide(means, ["sale_date"], "family", family_names, list(measures))
            output.write_table(
                f"family_sales_{table_number}" if start else "family_sales", wide
            )
    pivoted = pivot_to_arrays(means, ["sale_date"], "family", list(measures))
    return pivoted.withColumnRenamed("family", "families")


@job
def sales_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Full outer join the target, lag and promotion feature blocks on series and date.

    The `blocks` column lists the blocks that contributed to each row. Rows with all five values
    present are written to `training`.
    """
    panel = materialize_as_parquet(load_sales_panel(spark, data_dir))
    target = panel.filter(F.col("sales").isNotNull()).select(
        *SALES_SERIES.index, "sales"
    )
    promotion_offsets = {"promo_lag_1": -1, "onpromotion": 0, "promo_lead_1": 1}
    promotions = _resolve_promotions(
        panel, read_table(spark, data_dir, "forecast_requests")
    )
    blocks = {
        "target": target,
        "lags": windows.build_offset_table(
            target, SALES_SERIES, "sales", {"lag_1": -1}
        ),
        "promotion": windows.build_offset_table(
            promotions, SALES_SERIES, "onpromotion", promotion_offsets
        ),
    }
    is_complete = F.forall(F.array("sales", "lag_1", *promotion_offsets), F.isnotnull)
    joined = concat_features(blocks, SALES_SERIES.index, get_task_count_for_rows(panel))
    features = materialize(joined.withColumn("is_training", is_complete))
    training = features.filter("is_training").drop("blocks", "is_training")
    OutputFolder(spark, output_dir).write_table("training", training)
    return features


def _resolve_promotions(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the reported `onpromotion` per series and day, falling back to the planned value."""
    planned = get_latest_per_key(
        repartition_by_input_size(requests, SALES_SERIES.keys), SALES_SERIES.index, "id"
    )
    planned, reported = (
        source.select(*SALES_SERIES.index, "onpromotion", F.lit(priority).alias("rank"))
        for priority, source in enumerate([planned, panel])
    )
    candidates = repartition_by_input_size(
        planned.union(reported).dropna(), SALES_SERIES.keys
    )
    return get_latest_per_key(candidates, SALES_SERIES.index, "rank")
