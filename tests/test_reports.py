"""Tests for reports, using tables small enough to verify by hand."""

import math

import pytest
from pyspark.sql import functions as F
from fitloom.models.bayes import fit_gaussian_nb
from fitloom.operators import profile
from fitloom.operators.reshape import pivot_to_arrays
from fitloom.runtime import create_local_dataframe
from fitloom.timeseries.dependence import seasonal_profile


@pytest.fixture(scope="module")
def rows(spark):
    values = [
        (1, "a", "train", 0, 0, 0.1, 1.0, 2.0),
        (2, "a", "train", 0, 1, 0.5, 3.0, 1.0),
        (3, "b", "train", 1, 1, 0.7, 5.0, 4.0),
        (4, "a", "test", 1, 1, 0.9, 7.0, 3.0),
    ]
    schema = """id int, kind string, split string, y int, guess int, score double, x double,
        z double"""
    return create_local_dataframe(spark, values, schema)


def collect_by_key(df, n_keys: int = 1) -> dict:
    return {
        row[0] if n_keys == 1 else row[:n_keys]: row[n_keys:] for row in df.collect()
    }


def test_naive_bayes_posterior(rows):
    # Both classes have variance 1, with means 2 and 6, so the log-odds at x = 3 are (9 - 1) / 2.
    result = fit_gaussian_nb(rows, ["x"], "y").transform(rows).filter("x = 3").first()
    assert (result.predicted, result.probability) == (
        "0",
        pytest.approx(1 / (1 + math.exp(-4))),
    )


def test_correlation_matrix(rows):
    matrix = collect_by_key(profile.compute_correlation_matrix(rows, ["x", "z"]), 2)
    assert matrix["x", "z"] == matrix["z", "x"] == pytest.approx((4, 0.6))
    assert matrix["x", "x"] == pytest.approx((4, 1))


def test_target_rates(rows):
    rates = collect_by_key(profile.compute_target_rates(rows, ["kind"], "y"), 2)
    assert rates == {("kind", "a"): (3, 1, 1 / 3), ("kind", "b"): (1, 1, 1.0)}


def test_class_distribution_flags_majority_training_class(rows):
    distribution_df = profile.compute_class_distribution(
        rows.withColumn("all", F.lit(1)), "y", "split", ["all"]
    )
    assert collect_by_key(distribution_df.drop("all", "n_classes"), 2) == {
        ("train", 0): (2, 2 / 3, True),
        ("train", 1): (1, 1 / 3, False),
        ("test", 0): (0, 0.0, True),
        ("test", 1): (1, 1.0, False),
    }


def test_seasonal_profile(rows):
    seasons = {"pair": (F.lit(2017), F.col("id") % 2)}
    actual = collect_by_key(seasonal_profile(rows, [], "x", seasons), 3)
    assert actual == {("pair", 2017, 0): (2, 5.0), ("pair", 2017, 1): (2, 3.0)}


def test_pivot_to_arrays_supports_more_than_max_levels(spark):
    n_levels = profile.MAX_LEVELS + 1
    long_df = spark.range(n_levels).selectExpr(
        "id % 2 AS day", "lpad(id, 6) AS level", "id AS value"
    )
    odd_day_row = (
        pivot_to_arrays(long_df, ["day"], "level", ["value"]).filter("day = 1").first()
    )
    assert len(odd_day_row.level) == n_levels and odd_day_row.value[:4] == [
        None,
        1,
        None,
        3,
    ]
