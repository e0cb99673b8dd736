"""Test jobs on small synthetic tables against hand-computed values."""

import datetime as dt

import pytest

from fitloom.plans.flu.analysis import weekly_signal_filters
from fitloom.plans.sales.features import exponential_moving_average, sales_feature_table
from fitloom.plans.sales.hybrids import elastic_neighbor_hybrid_forecast
from fitloom.runtime import create_local_dataframe
from fitloom.sources.tables import SCHEMAS


def day(offset: int) -> dt.date:
    return dt.date(2017, 6, 25) + dt.timedelta(offset)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write the example tables and return their directory.

    The single sales series has values 8, 4, 12 and 30 on days 1, 2, 4 and 7. Day 2 has two records,
    and the later one is a correction.
    """
    sales = [
        (1, 8.0, 1),
        (2, 99.0, 9),
        (2, 4.0, 2),
        (3, None, 3),
        (4, 12.0, None),
        (7, 30.0, None),
    ]
    tables = {
        "store_sales": [
            (i, day(offset), 1, "TEA", *rest, None)
            for i, (offset, *rest) in enumerate(sales)
        ],
        "forecast_requests": [(0, day(8), 1, "TEA", 5)],
        "flu_weeks": [(1, day(1 + 7 * week), week**2, *[0] * 8) for week in range(15)],
    }
    path = tmp_path_factory.mktemp("examples")
    for name, rows in tables.items():
        create_local_dataframe(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_ewma_weights_decay_by_a_quarter_per_day(spark, folder):
    result = exponential_moving_average(spark, folder).orderBy("sale_date").collect()
    day_7_mean = (8 * 27 + 4 * 36 + 12 * 64) / (27 + 36 + 64)
    expected = [None, 8, 40 / 7, 40 / 7, day_7_mean]
    assert [row.weighted_mean for row in result] == pytest.approx(expected)


def test_signal_filters_on_quadratic_series(spark, folder):
    rows = weekly_signal_filters(spark, folder).toPandas().sort_values("week_start")
    result = rows.groupby("kernel").filtered.agg(list)
    assert result["difference"] == pytest.approx([2 * week + 1 for week in range(14)])
    assert result["average"] == pytest.approx(
        [midpoint**2 + 2 for midpoint in range(2, 13)]
    )
    assert result["spencer"] == pytest.approx([49])


def test_feature_table_keeps_dates_from_all_feature_blocks(spark, folder):
    result = sales_feature_table(spark, folder).orderBy("sale_date").collect()
    assert [row[2:8] for row in result] == [
        (day(0), None, None, None, None, 1),
        (day(1), 8, None, None, 1, 2),
        (day(2), 4, 8, 1, 2, 3),
        (day(3), None, 4, 2, 3, None),
        (day(4), 12, None, 3, None, None),
        (day(5), None, 12, None, None, None),
        (day(7), 30, None, None, None, 5),
        (day(8), None, 30, None, 5, None),
        (day(9), None, None, 5, None, None),
    ]
    assert [row.sale_date for row in result if row.is_training] == [day(2)]


def test_hybrid_equals_elastic_net_trend_when_neighbour_residuals_cancel(spark, folder):
    result = (
        elastic_neighbor_hybrid_forecast(spark, folder).orderBy("sale_date").collect()
    )
    covariance, variance = 8 / 3, 14 / 9
    slope = (covariance - 0.5) / (variance + 0.5)
    trend = [8 + slope * (offset - 7 / 3) for offset in (1, 2, 4, 7)]
    assert [row.split for row in result] == ["train"] * 3 + ["valid"]
    assert [row.trend for row in result] == pytest.approx(trend)
    assert [row.prediction for row in result] == pytest.approx(trend)
