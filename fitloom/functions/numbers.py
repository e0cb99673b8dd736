"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column


def is_finite(value: ColumnOrName) -> Column:
    """Check that `value` is finite. Spark orders NaN above infinity, so two comparisons suffice."""
    value = column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(column(numerator), column(denominator)), F.lit(0.0))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0 or null."""
    return F.try_divide(column(part) * 100.0, column(total))


def clip(
    value: ColumnOrName, lower: float = -math.inf, upper: float = math.inf
) -> Column:
    """Clip `value` to [`lower`, `upper`], preserving null and NaN."""
    value = column(value)
    return (
        F.when(value < lower, lower)
        .when((value > upper) & ~F.isnan(value), upper)
        .otherwise(value)
    )


def binarize(
    value: ColumnOrName, above: float | None = None, equals: str | None = None
) -> Column:
    """Return 1 if `value` exceeds the threshold `above` or matches the string `equals`, else 0."""
    if (above is None) == (equals is None):
        raise ValueError("give exactly one of `above` and `equals`")
    value = column(value)
    matches = value == equals if above is None else (value > above) & ~F.isnan(value)
    return F.when(matches, 1).otherwise(0)


def abs_change(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the absolute difference between `start` and `end`."""
    return F.abs(column(end) - column(start))


def rescale(values: ColumnOrName, divisor: float) -> Column:
    """Divide every array element by `divisor`, e.g. to normalize pixels to [0, 1]."""
    return F.transform(column(values), lambda value: value / float(divisor))


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability. Extreme values saturate at 0 or 1."""
    return 1.0 / (1.0 + F.exp(-column(log_odds)))


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(column(values), F.lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two equal-length arrays."""
    return array_sum(F.zip_with(column(left), column(right), lambda a, b: a * b))


def argmax(values: ColumnOrName) -> Column:
    """Return the 0-based index of the first occurrence of an array's maximum."""
    values = column(values)
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
