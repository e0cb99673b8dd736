"""Deterministic calendar features, which can be computed for any future period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import literal
from fitloom.functions.dates import calendar_fourier, is_new_year, seasonal_indicators
from fitloom.operators.joins import lookup
from fitloom.timeseries.series import SeriesSpec


def design_matrix(
    series: SeriesSpec,
    weekdays: bool = False,
    monthly_order: int = 0,
    annual_order: int = 0,
    new_year: bool = False,
) -> Column:
    """Build a feature array with a linear trend and the selected seasonal terms.

    `monthly_order` and `annual_order` are the numbers of Fourier pairs for the calendar month and
    year. No intercept is included because the models fit their own.
    """
    time_col = series.time
    feature_blocks = [F.array(series.tick())]
    if weekdays:
        feature_blocks.append(seasonal_indicators(F.weekday(time_col), 7))
    if new_year:
        feature_blocks.append(F.array(is_new_year(time_col).cast("int")))
    if monthly_order:
        feature_blocks.append(calendar_fourier(time_col, "month", monthly_order))
    if annual_order:
        feature_blocks.append(calendar_fourier(time_col, "year", annual_order))
    return F.concat(*feature_blocks).cast("array<double>")


def with_holidays(
    df: DataFrame,
    series: SeriesSpec,
    calendar_df: DataFrame,
    date_col: str,
    name_col: str,
) -> DataFrame:
    """Add `holidays`, the sorted distinct holiday names in `calendar_df` for each row's date.

    The calendar is aggregated to one row per date first, so the join cannot duplicate rows.
    """
    daily_holidays_df = calendar_df.groupBy(F.col(date_col).alias(series.time)).agg(
        F.sort_array(F.collect_set(name_col)).alias("holidays")
    )
    joined_df = lookup(df, daily_holidays_df, [series.time], row_id=series.index)
    empty_array = literal([], "array<string>")
    return joined_df.select(
        *df.columns, F.coalesce("holidays", empty_array).alias("holidays")
    )


def holiday_indicators(names: Sequence[str]) -> Column:
    """Multi-hot encode the `holidays` column as an array with one indicator per name."""
    return F.transform(
        literal(list(names), "array<string>"),
        lambda name: F.array_contains("holidays", name).cast("double"),
    )
