"""Tests for column expressions, using hand-checked expected values."""

import datetime as dt
import math

import pytest

from fitloom.functions import aggregates, categories, dates, numbers
from fitloom.functions.draws import uniform_draw
from fitloom.runtime import create_local_dataframe


@pytest.fixture
def on(spark):
    """Return a function that evaluates expressions on column `x`, giving one list per expression."""

    def evaluate(values, data_type, *expressions):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [
            list(column)
            for column in zip(*df.select(*expressions).collect(), strict=True)
        ]

    return evaluate


def test_numeric_functions_handle_null_and_non_finite_values(on):
    finite, clipped, binarized = on(
        [-1.0, 0.5, 3.0, math.inf, math.nan, None],
        "double",
        numbers.finite_or_null("x"),
        numbers.clip("x", 0.0, 2.0),
        numbers.binarize("x", above=0.5),
    )
    assert finite == [-1.0, 0.5, 3.0, None, None, None]
    assert clipped == pytest.approx([0.0, 0.5, 2.0, 2.0, math.nan, None], nan_ok=True)
    assert binarized == [0, 0, 1, 1, 0, 0]


def test_sigmoid_does_not_overflow(on):
    assert on([-1e6, 0.0, 1e6], "double", numbers.sigmoid("x")) == [[0.0, 0.5, 1.0]]


def test_argmax_returns_first_index_on_ties(on):
    assert on([[0.2, 0.4, 0.4]], "array<double>", numbers.argmax("x")) == [[1]]


def test_uniform_draw_is_deterministic_given_seed_and_id(on):
    (default_draw,), (reseeded_draw,) = on(
        [42], "bigint", uniform_draw("x"), uniform_draw("x", seed=1)
    )
    assert default_draw == 0.6626174640841782 != reseeded_draw


def test_category_encoding_requires_exact_match(on):
    one_hot, empty_encoding, mapped = on(
        ["b", "a", "A", None],
        "string",
        categories.vocabulary_encode("x", ["b", "a"]),
        categories.vocabulary_encode("x", []),
        categories.map_values("x", {"a": 1, "b": 2}, to="int"),
    )
    assert one_hot == [[1, 0], [0, 1], [0, 0], [0, 0]]
    assert empty_encoding == [[]] * 4 and mapped == [2, 1, None, None]


def test_buckets_are_closed_on_the_left(on):
    values = [17.9, 18.0, 25.0, 99.0, math.nan, None]
    assert on(values, "double", categories.bucketize("x", [18, 25])) == [
        [0, 1, 2, 2, None, None]
    ]
    assert categories.equal_width_boundaries(-1.9, 1.9, 0.5) == [-1.0, -0.5, 0.0, 0.5]
    assert categories.equal_width_boundaries(-0.9, 0.9, 0.5) == []


def test_periods_and_fourier_terms_handle_leap_years(on):
    week, month, annual, monthly = on(
        [dt.date(2016, 7, 2), dt.date(2015, 2, 8)],
        "date",
        dates.to_period("x", "week"),
        dates.to_period("x", "month"),
        dates.calendar_fourier("x", "year", 1),
        dates.calendar_fourier("x", "month", 2),
    )
    assert week == [dt.date(2016, 6, 27), dt.date(2015, 2, 2)]
    assert month == [dt.date(2016, 7, 1), dt.date(2015, 2, 1)]
    assert annual[0] == pytest.approx([0, -1]) and monthly[1] == pytest.approx(
        [1, 0, 0, -1]
    )


def test_seasonal_indicators_drop_first_level(on):
    (indicators,) = on([0, 1, 2, 3], "int", dates.seasonal_indicators("x", 3))
    assert indicators == [[0, 0], [1, 0], [0, 1], [0, 0]]


def test_evaluation_metrics(spark):
    rows = [(0.0, -2.0, 0.1), (math.e - 1, 0.0, 0.1), (3.0, 3.0, 0.1)]
    metrics_df = create_local_dataframe(
        spark, rows, "y double, p double, flat double"
    ).agg(
        aggregates.mae("y", "p"),
        aggregates.rmsle("y", "p"),
        aggregates.accuracy("y", "p"),
        aggregates.r_squared("y", "y"),
        aggregates.r_squared("flat", "p"),
        aggregates.pearson("y", "flat"),
    )
    expected = [(math.e + 1) / 3, math.sqrt(1 / 3), 1 / 3, 1.0, None, None]
    assert list(metrics_df.first()) == pytest.approx(expected)
