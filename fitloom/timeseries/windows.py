"""Lags, leads and moving statistics.

Windows are measured in calendar steps rather than rows, so a gap in a series never pulls in a
value from outside the range. Columns used in the same `select` share a single shuffle and sort.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import to_numpy_vector
from fitloom.functions.columns import ColumnOrName, column, literal, bind_once
from fitloom.functions.numbers import dot, finite_or_null
from fitloom.runtime import repartition_by_input_size
from fitloom.timeseries.series import SeriesSpec, transform_series


def value_at_offset(
    series: SeriesSpec, value: ColumnOrName, offset: int, fill: float | None = None
) -> Column:
    """Return the value `offset` steps later (earlier if negative), or `fill` if it is missing."""
    value = column(value)
    shifted = (
        value if offset == 0 else F.first(value).over(series.frame(offset, offset))
    )
    return shifted if fill is None else F.coalesce(shifted, F.lit(fill))


def lags(
    series: SeriesSpec,
    value: ColumnOrName,
    n: int,
    lead_time: int = 1,
    fill: float | None = None,
) -> Column:
    """Return an array of `n` lagged values, most recent first, starting `lead_time` steps back."""
    return F.array(
        *[value_at_offset(series, value, -lead_time - lag, fill) for lag in range(n)]
    )


def lead_values(
    series: SeriesSpec, value: ColumnOrName, n: int, fill: float | None = None
) -> Column:
    """Return an array of `n` values in time order, starting at the current row."""
    return F.array(*[value_at_offset(series, value, lead, fill) for lead in range(n)])


def build_offset_table(
    df: DataFrame, series: SeriesSpec, value: str, offsets: Mapping[str, int]
) -> DataFrame:
    """Build a table with one column per named offset, equivalent to `value_at_offset`.

    Each input row is exploded to the periods that use it as a feature, so the result covers every
    period with a row at any of the offsets, including periods that are not in `df`.
    """
    partitioned_df = repartition_by_input_size(df, series.keys) if series.keys else df
    exploded_df = partitioned_df.withColumn(
        "_offset", F.explode(F.lit(sorted(set(offsets.values()))))
    )
    target_period = series.shifted(-F.col("_offset")).alias(series.time)
    return exploded_df.groupBy(*series.keys, target_period).agg(
        *[
            F.max(F.when(F.col("_offset") == offset, column(value))).alias(name)
            for name, offset in offsets.items()
        ]
    )


def complete_window_values(
    series: SeriesSpec, value: ColumnOrName, first: int, last: int
) -> Column:
    """Return the values at offsets `first` through `last`, or null if any is missing."""
    if series.ticks_per_step == 1:
        non_null_values = F.collect_list(column(value)).over(series.frame(first, last))
    else:
        # Dates may fall between the steps of such a series, and a range frame would include them.
        offset_values = [
            value_at_offset(series, value, offset) for offset in range(first, last + 1)
        ]
        non_null_values = F.array_compact(F.array(*offset_values))
    return bind_once(
        non_null_values,
        lambda values: F.when(F.size(values) == last - first + 1, values),
    )


def build_forecast_frame(
    df: DataFrame,
    series: SeriesSpec,
    value: str,
    n_lags: int,
    steps: int,
    lead_time: int = 1,
    fill: float | None = None,
) -> DataFrame:
    """Build a multistep training table with `lags` and `targets` arrays per forecast origin.

    Origins with a missing target are dropped, as are those with a missing lag unless `fill` is set.
    """
    if fill is None:
        lag_values = F.reverse(
            complete_window_values(
                series, value, *_window_bounds(n_lags, lead_time, center=False)
            )
        )
    else:
        lag_values = lags(series, value, n_lags, lead_time, fill)
    targets = complete_window_values(series, value, 0, steps - 1)
    non_null_df = df.where(column(value).isNotNull())
    training_df = non_null_df.select(
        *series.index, lag_values.alias("lags"), targets.alias("targets")
    )
    return training_df.dropna(subset=["lags", "targets"])


def rolling_aggregate(
    series: SeriesSpec,
    value: ColumnOrName,
    agg_func: Callable[[Column], Column],
    n: int,
    shift: int = 1,
    center: bool = False,
) -> Column:
    """Return an aggregate such as `F.avg` over `n` steps, or null if any value is missing.

    The window ends `shift` steps back, which by default prevents target leakage.
    A centred window suits covariates that are known in advance.
    """
    value = column(value)
    window = series.frame(*_window_bounds(n, shift, center))
    return F.when(F.count(value).over(window) == n, agg_func(value).over(window))


def rolling_median(
    series: SeriesSpec, value: ColumnOrName, n: int, shift: int = 1
) -> Column:
    """Return the median over `n` steps ending `shift` steps back, or null if any is missing."""
    values = complete_window_values(
        series, value, *_window_bounds(n, shift, center=False)
    )
    return bind_once(
        F.sort_array(values),
        lambda ordered: (ordered[(n - 1) // 2] + ordered[n // 2]) / 2,
    )


def moving_average(
    series: SeriesSpec, value: ColumnOrName, n: int, min_periods: int | None = None
) -> Column:
    """Return the centred mean over `n` steps, requiring `min_periods` values (by default all).

    Each window is summed independently, so extreme values outside it cannot cause precision loss.
    Only the counts, which are exact, come from running totals.
    """
    value = column(value)
    first, last = _window_bounds(n, shift=0, center=True)
    end_count, prior_count = (
        F.count(value).over(series.frame(last=end)) for end in (last, first - 1)
    )
    valid_count = bind_once(
        end_count - prior_count,
        lambda count: F.when(count >= (min_periods or n), count),
    )
    return F.sum(value).over(series.frame(first, last)) / valid_count


def apply_linear_filter(
    series: SeriesSpec, value: ColumnOrName, kernel: Sequence[float]
) -> Column:
    """Sum the current and following values weighted by `kernel`; return null if any is missing."""
    return dot(
        lead_values(series, value, len(kernel)), literal(list(kernel), "array<double>")
    )


def ewm_mean(
    df: DataFrame, series: SeriesSpec, value: str, alpha: float, name: str
) -> DataFrame:
    """Add the exponentially weighted mean of earlier values, weighting lag d by (1 - alpha) ** d."""

    def compute_ewm(rows):
        steps = to_numpy_vector(rows["_steps"], np.int64)
        dense_values = np.full(steps[-1] + 1, np.nan)
        dense_values[steps] = to_numpy_vector(rows[value])
        means = pd.Series(dense_values).ewm(alpha=alpha).mean().shift(1)
        return {name: means.to_numpy()[steps]}

    smoothed_df = transform_series(
        df, series, {"_steps": series.time_step()}, compute_ewm, f"{name} double"
    )
    return smoothed_df.withColumn(name, finite_or_null(name))


def _window_bounds(n: int, shift: int, center: bool) -> tuple[int, int]:
    """Return a window's first and last offset. An even centred window has one extra past step."""
    return (-(n // 2), (n - 1) // 2) if center else (1 - shift - n, -shift)
