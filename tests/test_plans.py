"""Tests for physical plan structure, which determines the cost of a job on large tables."""

import re

import pytest
from fitloom.neighbors.cells import top_k_per_key
from fitloom.plans.census.records import census_feature_columns
from fitloom.plans.flu import analysis as flu
from fitloom.plans.sales import analysis, features, forecasts
from fitloom.plans.sales.panel import load_observed_sales
from fitloom.sources.tables import read_table
from tests.support import physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", physical_plan(df)))


@pytest.mark.parametrize(
    "job",
    [
        forecasts.linear_trend_forecast,
        forecasts.annual_seasonal_forecast,
        features.series_gap_fill,
        features.rolling_features,
        features.multistep_training_frame,
        features.exponential_moving_average,
        analysis.series_periodogram,
        analysis.series_autoregression,
        flu.lag_correlogram,
        flu.lag_lowess,
    ],
)
def test_series_jobs_shuffle_once_to_deduplicate_and_once_by_series(
    spark, tiny_dir, job
):
    assert count_shuffles(job(spark, tiny_dir)) == 2


def test_sales_are_pruned_at_scan_and_partially_aggregated_before_shuffle(
    spark, tiny_dir
):
    sales_df = load_observed_sales(spark, tiny_dir, start="2017").drop("onpromotion")
    pre_shuffle_plan = physical_plan(sales_df).split("Exchange ")[1]
    assert "partial_max_by" in pre_shuffle_plan
    assert "GreaterThanOrEqual(sale_date,2017-01-01)" in pre_shuffle_plan
    assert "onpromotion" not in pre_shuffle_plan and "loaded_at" not in pre_shuffle_plan


def test_top_k_limits_duplicate_points_before_shuffle(spark):
    points_df = spark.range(9).selectExpr("id", "array(id % 2) AS point")
    pre_shuffle_plan = physical_plan(
        top_k_per_key(points_df, "point", ["id"], 3)
    ).split("Exchange ")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
