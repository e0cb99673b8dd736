"""Seasonality and serial dependence: seasonal profiles, periodograms, correlograms and LOWESS."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import to_numpy_vector
from fitloom.functions.aggregates import deviation, pearson
from fitloom.functions.columns import literal
from fitloom.functions.numbers import dot
from fitloom.operators.reshape import unpivot
from fitloom.timeseries.series import SeriesSpec, transform_series, map_series
from fitloom.timeseries.windows import lags, value_at_offset

STEPS_PER_YEAR = {"day": 365.2425, "week": 365.2425 / 7, "month": 12.0, "year": 1.0}
# Two-sided 95% critical value of the standard normal distribution.
Z_SCORE_95 = 1.96

_LOWESS_BLOCK_SIZE = 256


def seasonal_profile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    seasons: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Compute the count `n` and `mean` of `value_col` per group, `season`, `cycle_no` and `day_no`.

    `seasons` maps each season name to its cycle and the position within that cycle, such as the
    year and the day of the year.
    """
    season_structs = {
        name: F.struct(cycle.alias("cycle_no"), position.alias("day_no"))
        for name, (cycle, position) in seasons.items()
    }
    return (
        unpivot(df, [*group_cols, value_col], season_structs, "season", "_place")
        .groupBy(*group_cols, "season", "_place.cycle_no", "_place.day_no")
        .agg(F.count(value_col).alias("n"), F.avg(value_col).alias("mean"))
    )


def periodogram(
    df: DataFrame, series: SeriesSpec, value_col: str, detrend: bool = True
) -> DataFrame:
    """Compute the `frequency` (cycles per year) and `power` per series and harmonic `k`.

    Missing periods are filled with 0. The powers of a series sum to its variance after removing
    the linear trend, or just the mean if `detrend` is False. Series spanning fewer than four
    periods are dropped.
    """
    steps_per_year = STEPS_PER_YEAR[series.freq]

    def compute_spectrum(table):
        steps = to_numpy_vector(table["_steps"], np.int64)
        n = int(steps[-1]) + 1
        if n < 4:
            return {}
        signal = np.zeros(n)
        signal[steps] = to_numpy_vector(table["_value"])
        signal -= signal.mean()
        if detrend:
            time = np.arange(n) - (n - 1) / 2
            signal -= time * (time @ signal) / (time @ time)
        k = np.arange(1, n // 2 + 1)
        one_sided_scale = np.where(2 * k == n, 1.0, 2.0)
        power = one_sided_scale * np.abs(np.fft.rfft(signal)[1:] / n) ** 2
        return {"k": k, "frequency": steps_per_year * k / n, "power": power}

    inputs = {"_steps": series.time_step(), "_value": F.coalesce(value_col, F.lit(0.0))}
    return map_series(
        df, series, inputs, compute_spectrum, "k int, frequency double, power double"
    )


def correlogram(
    df: DataFrame, series: SeriesSpec, value_col: str, max_lag: int
) -> DataFrame:
    """Compute autocorrelations per series and `lag` from 1 to `max_lag`, over `n` non-null values.

    `correlation` is the Pearson correlation of the `n_pairs` pairs at that lag.
    `partial_correlation` (PACF) controls for shorter lags, and `is_significant` indicates whether
    it falls outside the 95% confidence `band`.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    pairs_df = non_null_df.select(
        *series.keys,
        F.col(value_col).alias("_now"),
        F.avg(value_col).over(series.frame()).alias("_mean"),
        lags(series, value_col, max_lag).alias("_past"),
    ).select(
        *series.keys, "_now", "_mean", F.posexplode("_past").alias("_back", "_then")
    )

    cross_product_sum = F.sum(
        (F.col("_now") - F.col("_mean")) * (F.col("_then") - F.col("_mean"))
    )
    total_sum_squares = F.count("*") * F.pow(deviation("_now"), 2)
    per_lag_df = pairs_df.groupBy(*series.keys, (F.col("_back") + 1).alias("lag")).agg(
        F.count("*").alias("n"),
        F.count("_then").alias("n_pairs"),
        pearson("_now", "_then").alias("correlation"),
        F.try_divide(
            F.coalesce(cross_product_sum, F.lit(0.0)), total_sum_squares
        ).alias("_rho"),
    )
    per_series_df = per_lag_df.groupBy(*series.keys).agg(
        F.sort_array(
            F.collect_list(F.struct("lag", "n", "n_pairs", "correlation", "_rho"))
        ).alias("_lags")
    )
    band = Z_SCORE_95 / F.sqrt("n")
    pacf = F.element_at("_partials", F.col("lag"))
    return (
        per_series_df.withColumn("_partials", _durbin_levinson(F.col("_lags._rho")))
        .select(*series.keys, "_partials", F.inline("_lags"))
        .select(
            *series.keys,
            "lag",
            "n",
            "n_pairs",
            "correlation",
            pacf.alias("partial_correlation"),
            band.alias("band"),
            F.coalesce(F.abs(pacf) > band, F.lit(False)).alias("is_significant"),
        )
    )


def _durbin_levinson(acf: Column) -> Column:
    """Compute the PACF (each order's last Yule-Walker coefficient) from the ACF at lags 1, 2..."""

    def increment_order(state: Column, current_acf: Column) -> Column:
        weights = state["weights"]
        previous_acf = F.slice(acf, 1, F.size(weights))
        pacf = F.try_divide(
            current_acf - dot(weights, F.reverse(previous_acf)),
            1 - dot(weights, previous_acf),
        )
        updated_weights = F.zip_with(
            weights, F.reverse(weights), lambda w, w_reversed: w - pacf * w_reversed
        )
        return F.struct(
            F.array_append(updated_weights, pacf).alias("weights"),
            F.array_append(state["partials"], pacf).alias("partials"),
        )

    initial_state = literal(
        {"weights": [], "partials": []},
        "struct<weights: array<double>, partials: array<double>>",
    )
    return F.aggregate(
        acf, initial_state, increment_order, lambda state: state["partials"]
    )


def cross_correlation(
    df: DataFrame,
    series: SeriesSpec,
    target: str,
    indicator: str,
    offsets: Sequence[int],
    above: float | None = None,
    min_pairs: int = 2,
    min_deviation: float = 0.0,
) -> DataFrame:
    """Compute the `correlation` of `target` with the lagged `indicator`, per series and `lag`.

    Negative lags are leads. If `above` is set, only pairs whose indicator exceeds it are used.
    This filter is applied after shifting, so it creates no gaps that would affect the lags.
    """
    lagged_values = F.array(
        *[
            F.struct(
                F.lit(lag).alias("lag"),
                value_at_offset(series, indicator, -lag).alias("_signal"),
            )
            for lag in offsets
        ]
    )
    signal = F.col("_signal")
    if above is not None:
        signal = F.when(signal > above, signal)
    n_pairs = F.count_if(signal.isNotNull() & F.col(target).isNotNull())
    correlation = F.when(n_pairs >= min_pairs, pearson(target, signal, min_deviation))
    return (
        df.select(*series.keys, target, lagged_values.alias("_shifted"))
        .select(*series.keys, target, F.inline("_shifted"))
        .groupBy(*series.keys, "lag")
        .agg(n_pairs.alias("n_pairs"), correlation.alias("correlation"))
    )


def lowess(
    df: DataFrame,
    series: SeriesSpec,
    x: str,
    y: str,
    frac: float = 2 / 3,
    robust_iterations: int = 3,
    min_rows: int = 2,
) -> DataFrame:
    """Add `smoothed`, a robust local linear regression of `y` on `x` per series (Cleveland 1979).

    Each local fit uses the nearest `frac` of the series' rows. Up to `robust_iterations` extra
    passes downweight rows with large residuals in the previous pass.
    """

    def smooth(table):
        xs = to_numpy_vector(table[x])
        ys = to_numpy_vector(table[y])
        unique_xs, inverse = np.unique(xs, return_inverse=True)
        bandwidths = _kth_neighbor_distance(
            np.sort(xs), unique_xs, max(int(frac * len(xs) + 1e-9), 1)
        )
        robust_weights = np.ones(len(xs))
        for _ in range(robust_iterations + 1):
            point_weights = np.bincount(inverse, robust_weights)
            weighted_y_sums = np.bincount(inverse, robust_weights * ys)
            fitted = _fit_local_linear(
                unique_xs,
                bandwidths,
                point_weights,
                weighted_y_sums,
                fallback=np.median(ys),
            )[inverse]
            abs_residuals = np.abs(ys - fitted)
            cutoff = 6 * np.median(abs_residuals)
            if cutoff < 1e-9:
                break
            robust_weights = (1 - np.minimum(abs_residuals / cutoff, 1) ** 2) ** 2
        return {"smoothed": fitted}

    return transform_series(df, series, {}, smooth, "smoothed double", min_rows)


def _kth_neighbor_distance(
    sorted_values: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    """Return the distance from each point to its k-th nearest neighbor in `sorted_values`.

    The k nearest neighbors always form a contiguous window of the sorted array.
    """
    window_mins = sorted_values[: len(sorted_values) - k + 1]
    window_maxes = sorted_values[k - 1 :]
    insertion_indices = np.searchsorted((window_mins + window_maxes) / 2, points)
    candidates = np.clip(
        [insertion_indices - 1, insertion_indices], 0, len(window_mins) - 1
    )
    return np.maximum(
        points - window_mins[candidates], window_maxes[candidates] - points
    ).min(axis=0)


def _fit_local_linear(
    points: np.ndarray,
    bandwidths: np.ndarray,
    point_weights: np.ndarray,
    weighted_y_sums: np.ndarray,
    fallback: float,
) -> np.ndarray:
    """Return the fitted value of a tricube-weighted local linear regression at each point."""
    fitted = np.empty(len(points))
    for start in range(0, len(points), _LOWESS_BLOCK_SIZE):
        block = slice(start, start + _LOWESS_BLOCK_SIZE)
        offsets = points - points[block, None]
        distances = np.minimum(
            np.abs(offsets) / np.maximum(bandwidths[block, None], 1e-12), 1
        )
        weights = 1 - distances * distances * distances
        weights *= weights * weights
        with np.errstate(divide="ignore", invalid="ignore"):
            total_weight = weights @ point_weights
            y_mean, offset_mean = (
                weights @ weighted_y_sums / total_weight,
                (weights * offsets) @ point_weights / total_weight,
            )
            offsets -= offset_mean[:, None]
            weights *= offsets
            x_sum_squares = (weights * offsets) @ point_weights
            has_x_variance = (
                x_sum_squares > 1e-18 * total_weight * bandwidths[block] ** 2
            )
            slope = np.where(
                has_x_variance, weights @ weighted_y_sums / x_sum_squares, 0.0
            )
        fitted[block] = np.where(
            total_weight > 0, y_mean - slope * offset_mean, fallback
        )
    return fitted
