"""Linear, polynomial and piecewise-linear trends."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import to_numpy_vector
from fitloom.functions.dates import polynomial_terms
from fitloom.timeseries.regression import fit_series, least_squares, predict
from fitloom.timeseries.series import (
    SeriesSpec,
    transform_series,
    expand_future_periods,
)

# Degrees of freedom charged for choosing a knot, on top of its coefficient (Friedman 1991).
KNOT_PENALTY = 2.0


def linear_trend(
    df: DataFrame, series: SeriesSpec, value: str, horizon: int
) -> DataFrame:
    """Return each series' `intercept`, per-step `slope` and `forecast` for `horizon` future steps.

    The time index is 1 on a series' first row. The fit is a single aggregation, so no series is
    collected into memory.
    """
    step = series.steps_since(F.lit("0001-01-01").cast("date"))
    slope = F.regr_slope(F.col(value), step)
    models = df.groupBy(*series.keys).agg(
        F.min(series.time).alias("_first"),
        F.max(series.time).alias("_last"),
        (F.avg(value) - slope * (F.avg(step) - F.min(step) + 1)).alias("intercept"),
        slope.alias("slope"),
    )
    origins = models.filter(F.col("_first") < F.col("_last")).withColumnRenamed(
        "_last", series.time
    )
    forecast = F.col("intercept") + F.col("slope") * (series.steps_since("_first") + 1)
    return expand_future_periods(origins, series, horizon).select(
        *series.index, "intercept", "slope", forecast.alias("forecast")
    )


def polynomial_trend(
    df: DataFrame,
    series: SeriesSpec,
    value: str,
    degree: int,
    horizon: int,
    min_rows: int = 2,
) -> DataFrame:
    """Return each series' polynomial `forecast` for `horizon` future steps and its `train_rmse`.

    Time is scaled to [-1, 1] per series, which keeps even a degree-11 fit numerically stable.
    """
    tick = series.tick()
    series_window = series.frame()
    bounds = {
        "_first": F.min(tick).over(series_window),
        "_last": F.max(tick).over(series_window),
    }

    def scale_time(first, last):
        return (2.0 * tick - first - last) / F.greatest(last - first, F.lit(1))

    def build_basis(time: np.ndarray) -> np.ndarray:
        return np.vander(time[:, 0], degree + 1, increasing=True)[:, 1:]

    models = fit_series(
        df, series, value, scale_time(*bounds.values()), min_rows, bounds, build_basis
    )
    forecast = predict(polynomial_terms(scale_time(*map(F.col, bounds)), degree))
    return expand_future_periods(models, series, horizon).select(
        *series.index, forecast.alias("forecast"), "train_rmse"
    )


def spline_trend(
    df: DataFrame,
    series: SeriesSpec,
    value: str,
    max_knots: int = 20,
    min_rows: int = 3,
) -> DataFrame:
    """Add a continuous piecewise-linear `trend` per series and an `is_knot` flag at its knots.

    Knots are added greedily and then pruned by generalised cross-validation, as in Friedman's
    adaptive regression splines, so each series keeps only the knots that its data support.
    """

    def fit_spline(rows):
        ticks = to_numpy_vector(rows["_tick"])
        y = to_numpy_vector(rows[value])
        time = (ticks - ticks[-1]) / (ticks[-1] - ticks[0])
        knots = _prune_knots(time, y, _select_knots(time, y, max_knots))
        basis = _spline_basis(time, knots)
        intercept, weights = least_squares(basis, y[:, None])
        return {
            "trend": (intercept + basis @ weights)[:, 0],
            "is_knot": np.isin(np.arange(len(y)), knots),
        }

    added_schema = "trend double, is_knot boolean"
    return transform_series(
        df, series, {"_tick": series.tick()}, fit_spline, added_schema, max(min_rows, 3)
    )


def _spline_basis(time: np.ndarray, knots: list[int]) -> np.ndarray:
    hinges = np.maximum(time[:, None] - time[knots], 0.0)
    return np.column_stack([np.ones_like(time), time, hinges])


def _select_knots(time: np.ndarray, y: np.ndarray, max_knots: int) -> list[int]:
    """Greedily select the knots that most reduce squared error and return their row indices.

    A hinge function's dot product with any vector can be computed from suffix sums, so all
    candidate rows are scored in linear time.
    """

    def suffix_sums(values):
        return np.cumsum(values[::-1])[::-1]

    def hinge_products(values):
        return suffix_sums(time * values) - time * suffix_sums(values)

    ortho_basis = np.linalg.qr(_spline_basis(time, []))[0]
    residual = y - ortho_basis @ (ortho_basis.T @ y)
    sq_norms = hinge_products(time) - time * hinge_products(np.ones_like(time))
    ortho_sq_norms = sq_norms - sum(
        hinge_products(vector) ** 2 for vector in ortho_basis.T
    )
    # Values may have been stored in single precision; rounding error must not introduce a knot.
    tolerance = np.finfo(np.float32).eps ** 2 * (y @ y)
    knots = []
    while len(knots) < min(max_knots, len(y) - 2):
        is_candidate = ortho_sq_norms > 1e-11 * sq_norms + 1e-14
        gains = hinge_products(residual) ** 2 / np.where(
            is_candidate, ortho_sq_norms, np.inf
        )
        best_index = int(gains.argmax())
        if gains[best_index] <= tolerance:
            break
        knots.append(best_index)
        direction = np.maximum(time - time[best_index], 0.0)
        for _ in range(2):
            direction -= ortho_basis @ (ortho_basis.T @ direction)
        direction /= np.linalg.norm(direction)
        ortho_basis = np.column_stack([ortho_basis, direction])
        residual -= direction * (direction @ residual)
        ortho_sq_norms -= hinge_products(direction) ** 2
        ortho_sq_norms[best_index] = 0.0
    return knots


def _prune_knots(time: np.ndarray, y: np.ndarray, knots: list[int]) -> list[int]:
    """Prune knots by backward elimination and return the subset with the lowest GCV score."""
    r_factor = np.linalg.qr(np.column_stack([_spline_basis(time, knots), y]), mode="r")
    tolerance = np.finfo(np.float32).eps ** 2 * (y @ y)
    knots = list(knots)
    best_knots = []
    best_score = np.inf
    while True:
        n_terms = len(knots) + 2
        rss = max(np.sum(r_factor[n_terms:, -1] ** 2), tolerance)
        dof = len(y) - n_terms - KNOT_PENALTY * len(knots)
        if dof > 0 and rss / dof**2 <= best_score:
            best_knots, best_score = list(knots), rss / dof**2
        if not knots:
            return best_knots
        r_inverse = np.linalg.inv(r_factor[:n_terms, :n_terms])
        rss_increases = (r_inverse @ r_factor[:n_terms, -1]) ** 2 / np.sum(
            r_inverse**2, axis=1
        )
        drop_index = int(rss_increases[2:].argmin())
        del knots[drop_index]
        r_factor = np.linalg.qr(np.delete(r_factor, drop_index + 2, axis=1), mode="r")
