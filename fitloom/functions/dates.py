"""Calendar, seasonality and trend features."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.categories import one_hot
from fitloom.functions.columns import ColumnOrName, column, bind_once

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def to_period(timestamp: ColumnOrName, freq: str) -> Column:
    """Truncate `timestamp` to the start date of its day, week (from Monday), month or year."""
    if freq not in ("day", "week", "month", "year"):
        raise ValueError(f"unknown frequency {freq!r}")
    day = column(timestamp).cast("date")
    return day if freq == "day" else F.trunc(day, freq)


def is_new_year(date: ColumnOrName) -> Column:
    """Return true if `date` is 1 January."""
    return F.dayofyear(column(date)) == 1


def calendar_fields(date: ColumnOrName) -> dict[str, Column]:
    """Return the calendar features of `date` for `withColumns`. Monday is `day_of_week` 0."""
    date = column(date)
    return {
        "day_of_week": F.weekday(date),
        "iso_week": F.weekofyear(date),
        "day_of_year": F.dayofyear(date),
        "day_of_month": F.dayofmonth(date),
        "month_of_year": F.month(date),
        "calendar_year": F.year(date),
        "is_new_year": is_new_year(date),
    }


def seasonal_indicators(time_step: ColumnOrName, period: int) -> Column:
    """Return seasonal dummies for phases 1 to `period - 1`. The intercept absorbs phase 0."""
    return one_hot(F.pmod(column(time_step), F.lit(period)), period - 1)


def fourier_features(
    time_step: ColumnOrName, period: float | Column, order: int
) -> Column:
    """Return (sine, cosine) terms for the first `order` harmonics of a cycle of `period` steps."""
    angle = column(time_step) * (2 * math.pi) / period
    harmonics = [angle * harmonic for harmonic in range(1, order + 1)]
    return F.array(
        *[trig_fn(harmonic) for harmonic in harmonics for trig_fn in (F.sin, F.cos)]
    )


def calendar_fourier(date: ColumnOrName, freq: str, order: int) -> Column:
    """Return Fourier terms whose phase is the elapsed fraction of the date's month or year."""
    date = column(date)
    if freq == "month":
        return fourier_features(
            F.dayofmonth(date) - 1, F.dayofmonth(F.last_day(date)), order
        )
    if freq == "year":
        year_end = F.make_date(F.year(date), F.lit(12), F.lit(31))
        return fourier_features(F.dayofyear(date) - 1, F.dayofyear(year_end), order)
    raise ValueError(f"calendar Fourier terms follow a month or a year, not {freq!r}")


def polynomial_terms(value: ColumnOrName, order: int) -> Column:
    """Return the polynomial trend terms `value`, `value ** 2`, ..., `value ** order`."""
    return bind_once(
        column(value).cast("double"),
        lambda base: F.array(
            *[F.pow(base, exponent) for exponent in range(1, order + 1)]
        ),
    )
