"""Test the sales jobs against per-series NumPy references and holdout accuracy thresholds."""

import numpy as np
import pandas as pd
import pytest

from fitloom.plans.sales import analysis, features, forecasts, hybrids
from fitloom.sources.outputs import OutputFolder
from tests.support import assert_same_rows, fit_and_predict, rms

SERIES_KEYS = ["store_nbr", "family"]


@pytest.fixture(scope="module")
def runs(start_jobs, odd_dir):
    return start_jobs(
        odd_dir,
        forecasts.store_forecast_submission,
        forecasts.store_forecast_backtest,
        features.sales_feature_table,
        forecasts.polynomial_trend_forecast,
        forecasts.annual_seasonal_forecast,
        forecasts.promotion_lag_forecast,
        analysis.holiday_deseasonalize,
        analysis.promotion_cross_correlation,
        analysis.series_periodogram,
        analysis.deseasonalized_periodogram,
        analysis.family_cycle_correlogram,
        analysis.spline_detrend,
        analysis.approximate_sales_profile,
        features.family_sales_wide,
    )


@pytest.fixture(scope="module")
def learned(start_jobs, learning_dir):
    return start_jobs(
        learning_dir,
        hybrids.boosted_hybrid_forecast,
        hybrids.stacked_hybrid_forecast,
        hybrids.chained_multistep_forecast,
    )


def corrected(runs) -> pd.DataFrame:
    raw_sales = runs.table("store_sales").sort_values("id")
    return raw_sales.drop_duplicates(
        [*SERIES_KEYS, "sale_date"], keep="last"
    ).sort_values("sale_date")


def iter_series(runs, min_days: int, year: int | None = None):
    """Yield the key and date-indexed rows of each series with at least `min_days` non-null sales."""
    daily_sales = corrected(runs).dropna(subset="sales")
    if year:
        daily_sales = daily_sales[daily_sales.sale_date.dt.year == year]
    for key, rows in daily_sales.groupby(SERIES_KEYS):
        if len(rows) >= min_days:
            yield dict(zip(SERIES_KEYS, key, strict=True)), rows.set_index("sale_date")


def day_numbers(dates) -> np.ndarray:
    return (pd.DatetimeIndex(dates) - pd.Timestamp("2017-01-01")).days.to_numpy(float)


def seasonal_terms(dates, annual: bool = False, new_year: bool = False) -> np.ndarray:
    dates = pd.DatetimeIndex(dates)
    phase = (dates.day - 1) / dates.days_in_month
    if annual:
        phase = (dates.dayofyear - 1) / (365 + dates.is_leap_year)
    angles = 2 * np.pi * np.outer(phase, np.arange(1, 11 if annual else 5))
    flags = np.eye(7)[dates.dayofweek][:, 1:], (dates.dayofyear == 1) * new_year
    return np.column_stack([day_numbers(dates), *flags, np.sin(angles), np.cos(angles)])


def future_dates(rows: pd.DataFrame, n: int) -> pd.DatetimeIndex:
    return pd.date_range(rows.index[-1], periods=n + 1)[1:]


def lag_by_days(values: pd.Series, n: int) -> pd.Series:
    return values.shift(n, freq="D").reindex(values.index)


def test_submission_has_one_row_per_request(runs):
    requests = runs.table("forecast_requests").assign(sales=np.nan)
    in_horizon = requests.sale_date.between("2017-08-16", "2017-08-31")
    for key, rows in iter_series(runs, 60, 2017):
        series_mask = in_horizon & (requests[SERIES_KEYS] == pd.Series(key)).all(axis=1)
        x_train = seasonal_terms(rows.index, new_year=True)
        x_future = seasonal_terms(requests.sale_date[series_mask], new_year=True)
        requests.loc[series_mask, "sales"] = fit_and_predict(
            x_train, rows.sales, x_future
        )
    job = forecasts.store_forecast_submission
    assert_same_rows(runs[job], requests[["id", "sales"]])
    assert_same_rows(runs.published(job, "submission"), requests[["id", "sales"]])


def test_polynomial_trends_match_chebyshev_fits(runs):
    expected = []
    for key, rows in iter_series(runs, 365):
        for degree in (3, 11):
            curve = np.polynomial.Chebyshev.fit(
                day_numbers(rows.index), rows.sales, degree
            )
            future = pd.DataFrame(
                {**key, "degree": degree, "sale_date": future_dates(rows, 90)}
            )
            future["forecast"] = curve(day_numbers(future.sale_date))
            future["train_rmse"] = rms(rows.sales - curve(day_numbers(rows.index)))
            expected.append(future)
    assert_same_rows(runs[forecasts.polynomial_trend_forecast], pd.concat(expected))


def test_annual_seasonal_forecast_matches_reference(runs):
    expected = []
    for key, rows in iter_series(runs, 400):
        future = pd.DataFrame({**key, "sale_date": future_dates(rows, 90)})
        x, x_future = (
            seasonal_terms(dates, annual=True)
            for dates in (rows.index, future.sale_date)
        )
        future["forecast"] = fit_and_predict(x, rows.sales, x_future)
        future["train_rmse"] = rms(rows.sales - fit_and_predict(x, rows.sales, x))
        expected.append(future)
    assert_same_rows(runs[forecasts.annual_seasonal_forecast], pd.concat(expected))


def test_holiday_fit_adds_indicators_to_seasonal_terms(runs):
    events = runs.table("holiday_events").query("locale in ('National', 'Regional')")
    calendar = pd.crosstab(events.holiday_date, events.description).clip(upper=1)
    expected = []
    for _, rows in iter_series(runs, 60, 2017):
        x = seasonal_terms(rows.index)
        flags = calendar.reindex(rows.index, fill_value=0)
        x_with_holidays = np.column_stack([x, flags])
        rows = rows[[*SERIES_KEYS, "sales"]].assign(
            seasonal_fit=fit_and_predict(x, rows.sales, x),
            deseasoned=lambda fitted: fitted.sales - fitted.seasonal_fit,
            holiday_fit=fit_and_predict(x_with_holidays, rows.sales, x_with_holidays),
            is_holiday=flags.any(axis=1),
        )
        expected.append(rows.reset_index())
    assert_same_rows(runs[analysis.holiday_deseasonalize], pd.concat(expected))


def test_promotion_model_is_validated_on_last_30_days(runs):
    expected = []
    for key, rows in iter_series(runs, 90, 2017):
        terms = seasonal_terms(rows.index, new_year=True)
        deseasoned = rows.sales - fit_and_predict(terms, rows.sales, terms)
        promotions = [lag_by_days(rows.onpromotion, lag) for lag in (1, 0, -1)]
        x = np.column_stack([terms, lag_by_days(deseasoned, 1), *promotions])
        is_complete = ~np.isnan(x).any(axis=1)
        x = x[is_complete]
        y = rows.sales.to_numpy()[is_complete]
        if len(y) >= 90:
            log_errors = np.log1p(y.clip(0)) - np.log1p(
                fit_and_predict(x[:-30], y[:-30], x).clip(0)
            )
            metrics = {
                "rmsle_train": rms(log_errors[:-30]),
                "rmsle_valid": rms(log_errors[-30:]),
            }
            expected.append({**key, "n_train": len(y) - 30, **metrics})
    assert_same_rows(runs[forecasts.promotion_lag_forecast], pd.DataFrame(expected))
    predictions = runs.published(forecasts.promotion_lag_forecast, "predictions")
    assert (predictions.split == "valid").sum() == 30 * len(expected)
    assert (predictions.prediction >= 0).all()


def test_promotions_are_filtered_after_shifting(runs):
    expected = []
    for key, rows in iter_series(runs, 60, 2017):
        terms = seasonal_terms(rows.index, new_year=True)
        deseasoned = rows.sales - fit_and_predict(terms, rows.sales, terms)
        for lag in range(-3, 4):
            promotions = lag_by_days(rows.onpromotion, lag)
            x = promotions[promotions > 1]
            y = deseasoned[promotions > 1]
            is_defined = len(x) >= 3 and min(x.std(ddof=0), y.std(ddof=0)) >= 1e-6
            correlation = x.corr(y) if is_defined else np.nan
            expected.append(
                {**key, "lag_days": lag, "n_pairs": len(x), "correlation": correlation}
            )
    assert_same_rows(runs[analysis.promotion_cross_correlation], pd.DataFrame(expected))


def test_periodogram_matches_direct_fourier_transform(runs):
    expected = []
    for (store, family), rows in corrected(runs).groupby(SERIES_KEYS):
        sales = rows.set_index("sale_date").sales.asfreq("D").fillna(0).to_numpy()
        n, time = len(sales), np.arange(len(sales))
        if n >= 4:
            k = np.arange(1, n // 2 + 1)
            detrended = sales - fit_and_predict(time, sales, time)
            power = (
                2
                * np.abs(np.exp(-2j * np.pi * np.outer(k, time) / n) @ detrended / n)
                ** 2
            )
            spectrum = {
                "k": k,
                "frequency": 365.2425 * k / n,
                "power": power / (1 + (2 * k == n)),
            }
            expected.append(
                pd.DataFrame({"store_nbr": store, "family": family, **spectrum})
            )
    assert_same_rows(runs[analysis.series_periodogram], pd.concat(expected))


def test_family_periodogram_and_correlogram_use_deseasoned_sales(runs):
    spectra = runs[analysis.deseasonalized_periodogram].groupby("family")
    correlations = (
        runs[analysis.family_cycle_correlogram]
        .set_index(["family", "lag_days"])
        .correlation
    )
    daily_sales = (
        corrected(runs).dropna(subset="sales").query("sale_date.dt.year == 2017")
    )
    for family, rows in daily_sales.groupby("family"):
        sales = rows.groupby("sale_date").sales.mean()
        assert (
            (family in spectra.groups)
            == ((family, 8) in correlations)
            == (len(sales) >= 60)
        )
        terms = seasonal_terms(sales.index, new_year=True)
        deseasoned = sales - fit_and_predict(terms, sales, terms)
        if len(sales) < 60 or deseasoned.std() < 1e-6:
            continue
        assert correlations[family, 2] == pytest.approx(
            deseasoned.corr(lag_by_days(deseasoned, 2))
        )
        for name, values in (("power", sales), ("deseasoned_power", deseasoned)):
            dense = values.asfreq("D", fill_value=0)
            time = day_numbers(dense.index)
            variance = np.var(dense - fit_and_predict(time, dense, time))
            assert spectra.get_group(family)[name].sum() == pytest.approx(variance)


def test_spline_matches_least_squares_and_outperforms_fixed_knots(runs):
    def fit_spline(rows, knots):
        days = day_numbers(rows.sale_date)
        basis = np.column_stack([days, np.maximum(days[:, None] - knots, 0)])
        return fit_and_predict(basis, rows.sales, basis)

    result = runs[analysis.spline_detrend]
    fixed_knot_rss = 0.0
    assert len(result) == sum(len(rows) for _, rows in iter_series(runs, 60))
    for _, rows in result.groupby(SERIES_KEYS):
        days = day_numbers(rows.sale_date)
        is_linear = np.allclose(rows.sales, fit_spline(rows, []))
        assert rows.is_knot.sum() <= (0 if is_linear else 20)
        np.testing.assert_allclose(
            rows.trend, fit_spline(rows, days[rows.is_knot]), rtol=1e-6, atol=1e-6
        )
        fixed_knots = np.linspace(days.min(), days.max(), 4)[1:3]
        fixed_knot_rss += np.sum((rows.sales - fit_spline(rows, fixed_knots)) ** 2)
    assert np.sum(result.detrended**2) <= fixed_knot_rss


def test_approximate_profile_is_within_error_bounds(runs):
    families = runs.table("store_sales").groupby("family")
    profile = runs[analysis.approximate_sales_profile].set_index("family")
    assert len(profile) == families.ngroups
    for family, rows in families:
        stats = profile.loc[family]
        sales = rows.sales.dropna()
        assert (stats.n, stats.n_missing) == (len(sales), len(rows) - len(sales))
        np.testing.assert_equal(
            [stats.min_value, stats.max_value], [sales.min(), sales.max()]
        )
        assert stats.n_stores == pytest.approx(
            rows.store_nbr.nunique(), rel=0.03, abs=1
        )
        assert stats.n_values == pytest.approx(sales.nunique(), rel=0.03, abs=1)
        for probability, quartile in (
            (0.25, stats.q25),
            (0.5, stats.q50),
            (0.75, stats.q75),
        ):
            assert (sales < quartile).sum() <= (probability + 0.002) * len(sales) + 1
            assert (sales <= quartile).sum() >= (probability - 0.002) * len(sales) - 1


def test_wide_table_has_one_column_per_measure_and_family(runs):
    wide = runs.published(features.family_sales_wide, "family_sales").set_index(
        "sale_date"
    )
    panel = corrected(runs)
    assert wide.shape == (panel.sale_date.nunique(), 2 * panel.family.nunique())
    staples = panel[panel.family == "STAPLES"].groupby("sale_date").sales.mean()
    assert wide["mean_sales_STAPLES"].sum() == pytest.approx(staples.sum())


def test_wide_table_is_split_when_families_exceed_limit(spark, runs, tmp_path):
    n_families = corrected(runs).family.nunique()
    features.family_sales_wide(spark, runs.data_dir, str(tmp_path), n_families - 1)
    output = OutputFolder(spark, str(tmp_path))
    column_counts = [
        len(output.read_table(name).columns)
        for name in ("family_sales", "family_sales_2")
    ]
    assert column_counts == [2 * n_families - 1, 3]


def test_training_table_contains_only_complete_feature_rows(runs):
    complete = (
        runs[features.sales_feature_table]
        .dropna()
        .drop(columns=["blocks", "is_training"])
    )
    published = runs.published(features.sales_feature_table, "training")
    assert published.shape == complete.shape and published.notna().all(axis=None)


def test_backtest_refits_before_every_origin(runs):
    def build_design_matrix(dates) -> np.ndarray:
        angles = (
            2 * np.pi * np.outer((dates.day - 1) / dates.days_in_month, range(1, 5))
        )
        flags = [dates.weekday == day for day in range(6)] + [dates.dayofyear == 1]
        return np.column_stack(
            [day_numbers(dates), *flags, np.sin(angles), np.cos(angles)]
        )

    expected = []
    for key, rows in iter_series(runs, 61, 2017):
        for origin in pd.date_range("2017-04-01", "2017-12-31", freq="16D"):
            train = rows[rows.index < origin]
            holdout = rows.loc[origin : origin + pd.Timedelta(days=15)]
            if len(train) >= 60 and len(holdout):
                forecast = fit_and_predict(
                    build_design_matrix(train.index),
                    train.sales,
                    build_design_matrix(holdout.index),
                )
                metrics = {
                    name: rms(
                        np.log1p(holdout.sales.clip(0))
                        - np.log1p(np.maximum(prediction, 0))
                    )
                    for name, prediction in (
                        ("rmsle", forecast),
                        ("naive_rmsle", train.sales.iloc[-1]),
                    )
                }
                fold_info = {
                    "origin": origin,
                    "n_train": len(train),
                    "n_scored": len(holdout),
                }
                expected.append(key | fold_info | metrics)
    job = forecasts.store_forecast_backtest
    assert_same_rows(runs[job], pd.DataFrame(expected))
    assert len(runs.published(job, "forecasts")) == runs[job].n_scored.sum()


def expected_training_trends(runs) -> pd.DataFrame:
    trends = []
    for _, rows in iter_series(runs, 30, 2017):
        train = rows.loc[:"2017-07-01"]
        if len(train) >= 30:
            trend = fit_and_predict(
                day_numbers(train.index), train.sales, day_numbers(rows.index)
            )
            trends.append(
                rows[[*SERIES_KEYS, "sales"]].assign(trend=trend).reset_index()
            )
    return pd.concat(trends)


def test_boosted_hybrid_improves_on_linear_trend(learned):
    result = learned[hybrids.boosted_hybrid_forecast]
    assert_same_rows(result, expected_training_trends(learned))
    np.testing.assert_allclose(
        result.prediction, (result.trend + result.residual).clip(lower=0)
    )
    for split, max_rmse_ratio in (("train", 0.97), ("valid", 1.25)):
        rows = result[result.split == split]
        assert rms(rows.sales - rows.prediction) <= max_rmse_ratio * rms(
            rows.sales - rows.trend
        )


def test_stacked_hybrid_outperforms_global_mean(learned):
    result = learned[hybrids.stacked_hybrid_forecast]
    trends = expected_training_trends(learned)
    is_holdout = trends.sale_date > "2017-07-01"
    assert_same_rows(result, trends[is_holdout])
    baseline_mae = (result.sales - trends.sales[~is_holdout].mean()).abs().mean()
    assert (result.sales - result.prediction).abs().mean() <= 0.65 * baseline_mae


def test_chained_forecast_covers_full_horizon_every_16_days(learned):
    result = learned[hybrids.chained_multistep_forecast]
    assert set((result.origin - pd.Timestamp("2017-04-01")).dt.days) == set(
        range(0, 122, 16)
    )
    assert (result.groupby([*SERIES_KEYS, "origin"]).size() == 16).all()
    assert ((result.target_date - result.origin).dt.days == result.step - 1).all()
    joined = result.merge(
        corrected(learned).rename(columns={"sale_date": "target_date"})
    )
    assert len(joined) == len(result) and (joined.actual == joined.sales).all()
    baseline_mae = (result.actual - result.actual.mean()).abs().mean()
    assert (result.actual - result.forecast).abs().mean() <= 0.6 * baseline_mae
    assert (result.forecast >= 0).all()
