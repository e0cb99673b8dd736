"""Test the weekly flu jobs against per-region NumPy references and holdout accuracy thresholds."""

import math

import numpy as np
import pandas as pd
import pytest

from fitloom.plans.flu import analysis, forecasts
from fitloom.plans.flu.panel import SEARCH_TERMS
from tests.support import assert_same_rows, fit_and_predict, rms

WEEK = pd.Timedelta(days=7)


@pytest.fixture(scope="module")
def runs(start_jobs, odd_dir):
    return start_jobs(
        odd_dir,
        analysis.lag_correlogram,
        analysis.lag_lowess,
        forecasts.flu_indicator_forecast,
        forecasts.flu_multioutput_forecast,
        forecasts.recursive_forecast,
    )


@pytest.fixture(scope="module")
def learned(start_jobs, learning_dir):
    jobs = forecasts.flu_direct_forecast, forecasts.monthly_hybrid_forecast
    return start_jobs(learning_dir, *jobs)


def weeks_by_region(runs):
    weeks = runs.table("flu_weeks").drop_duplicates().sort_values("week_start")
    return weeks.set_index("week_start").groupby("region_id")


def shifted(values: pd.Series, lag_weeks) -> pd.DataFrame:
    return pd.DataFrame(
        {k: values.shift(k, freq=WEEK).reindex(values.index) for k in lag_weeks}
    )


def expected_linear_paths(runs) -> pd.DataFrame:
    """Return eight-step linear forecasts per origin, with the training mean as a baseline."""
    paths = []
    for region, rows in weeks_by_region(runs):
        targets = shifted(rows.flu_visits, range(0, -8, -1)).dropna()
        x = shifted(rows.flu_visits, range(1, 5)).fillna(0).loc[targets.index]
        n_train = len(x) - math.ceil(len(x) / 4)
        for offset, (_, actual) in enumerate(targets.items() if len(x) >= 40 else []):
            path = {
                "region_id": region,
                "split": np.where(np.arange(len(x)) < n_train, "train", "test"),
                "origin": x.index,
                "step": offset + 1,
                "target_week": x.index + offset * WEEK,
                "actual": actual,
                "forecast": fit_and_predict(x[:n_train], actual[:n_train], x),
                "usual": targets[0][:n_train].mean(),
            }
            paths.append(pd.DataFrame(path))
    return pd.concat(paths, ignore_index=True)


def test_correlogram_matches_yule_walker_solution(runs):
    expected = []
    for region, rows in weeks_by_region(runs):
        visits = rows.flu_visits.dropna()
        lagged = shifted(visits - visits.mean(), range(13))
        covariances = lagged.mul(lagged[0], axis=0).sum().to_numpy()
        for lag in range(1, 13) if len(visits) >= 26 else ():
            toeplitz = covariances[np.abs(np.subtract.outer(range(lag), range(lag)))]
            has_variance = visits.nunique() > 1
            pacf = (
                np.linalg.solve(toeplitz, covariances[1 : lag + 1])[-1]
                if has_variance
                else np.nan
            )
            confidence_bound = 1.96 / math.sqrt(len(visits))
            stats = (
                lagged[lag].count(),
                lagged[0].corr(lagged[lag]) if has_variance else np.nan,
                pacf,
            )
            expected.append(
                (region, lag, *stats, confidence_bound, abs(pacf) > confidence_bound)
            )
    result = runs[analysis.lag_correlogram]
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_lowess_matches_pointwise_weighted_regression(runs):
    result, expected = runs[analysis.lag_lowess], []
    for region, rows in weeks_by_region(runs):
        pairs = shifted(rows.flu_visits, (0, 1)).dropna()
        y, x = pairs.to_numpy(float).T
        if len(x) < 30 or y.min() == y.max():
            continue
        distances = np.abs(x - x[:, None])
        bandwidth = np.sort(distances)[:, [2 * len(x) // 3 - 1]]
        tricube_weights = (1 - np.minimum(distances / bandwidth, 1) ** 3) ** 3
        robust_weights = 1.0
        for _ in range(4):
            weights = np.sqrt(tricube_weights * robust_weights)
            fitted = np.array(
                [np.polyfit(x - x[i], y, 1, w=weights[i])[1] for i in range(len(x))]
            )
            errors = np.abs(y - fitted)
            robust_weights = (
                1 - np.minimum(errors / (6 * np.median(errors)), 1) ** 2
            ) ** 2
        smoothed = {
            "week_start": pairs.index,
            "flu_visits": y,
            "lag_1": x,
            "smoothed": fitted,
        }
        expected.append(pd.DataFrame({"region_id": region, **smoothed}))
    expected = pd.concat(expected)
    assert np.isfinite(result.smoothed).all()
    assert_same_rows(result[result.region_id.isin(expected.region_id)], expected)


def test_indicator_forecast_adds_search_term_lags_to_autoregression(runs):
    expected = []
    for _, rows in weeks_by_region(runs):
        has_visits = rows.flu_visits.notna()
        visit_lags = shifted(rows.flu_visits, range(1, 5))
        all_lags = pd.concat(
            [visit_lags, *(shifted(rows[term], (1, 2, 3)) for term in SEARCH_TERMS)],
            axis=1,
        )
        if has_visits.sum() >= 160:
            holdout = rows.loc[has_visits, ["region_id", "flu_visits"]][
                -60:
            ].reset_index()
            for name, x in (
                ("lag_forecast", visit_lags),
                ("indicator_forecast", all_lags),
            ):
                x = x[has_visits].fillna(0)
                holdout[name] = fit_and_predict(
                    x[:-60], rows.flu_visits[has_visits][:-60], x[-60:]
                )
            expected.append(holdout)
    assert_same_rows(runs[forecasts.flu_indicator_forecast], pd.concat(expected))


def test_multioutput_forecasts_and_rmse_match_reference(runs):
    job = forecasts.flu_multioutput_forecast
    paths = expected_linear_paths(runs)
    assert_same_rows(
        runs[job], paths[paths.split == "test"].drop(columns=["split", "usual"])
    )
    residuals = (paths.actual - paths.forecast).groupby(
        [paths.region_id, paths.split, paths.step]
    )
    errors = (
        residuals.agg(rms)
        .groupby(["region_id", "split"])
        .mean()
        .reset_index(name="rmse")
    )
    assert_same_rows(runs.published(job, "errors"), errors)


def test_recursive_forecast_uses_predictions_as_lags(runs):
    expected = []
    for region, rows in weeks_by_region(runs):
        visits = rows.flu_visits.dropna()
        x, history = shifted(visits, range(1, 5)).fillna(0), visits.to_dict()
        for step in range(1, 9) if len(visits) >= 40 else ():
            week = visits.index[-1] + step * WEEK
            lag_values = [history.get(week - lag * WEEK, 0) for lag in range(1, 5)]
            history[week] = fit_and_predict(x, visits, [lag_values])[0]
            expected.append((region, step, week, history[week]))
    result = runs[forecasts.recursive_forecast]
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_direct_forecast_outperforms_regional_mean(learned):
    result = learned[forecasts.flu_direct_forecast]
    paths = expected_linear_paths(learned).query("split == 'test'")
    assert_same_rows(result, paths.drop(columns=["split", "usual", "forecast"]))
    errors = (result.actual - result.forecast).abs()
    assert errors.mean() <= 0.75 * (paths.actual - paths.usual).abs().mean()
    assert errors[result.step == 1].mean() < errors[result.step == 8].mean()


def test_monthly_hybrid_improves_on_quadratic_trend(learned):
    result = learned[forecasts.monthly_hybrid_forecast]
    expected = []
    for region, rows in weeks_by_region(learned):
        means = rows.flu_visits.resample("MS").mean().dropna()
        months = (means.index.year - 2010) * 12 + means.index.month
        x = np.column_stack([months, months**2])
        if len(means) >= 72:
            trend = fit_and_predict(x[:-48], means[:-48], x)
            monthly = {"month_start": means.index, "mean_visits": means, "trend": trend}
            expected.append(pd.DataFrame({"region_id": region, **monthly}))
    assert_same_rows(result, pd.concat(expected))
    train = result[result.split == "train"]
    assert len(result) - len(train) == 48 * len(expected)
    assert rms(train.mean_visits - train.prediction) <= 0.95 * rms(
        train.mean_visits - train.trend
    )
