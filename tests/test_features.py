"""Tests for feature preprocessing: categorical encoding and sparse vector assembly."""

import math

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from fitloom.features.encoding import Codebook, OneHotEncode
from fitloom.features.steps import build_sparse_features
from fitloom.runtime import create_local_dataframe

SCHEMA = "`lot.area` double, flat double, void double, roof string"


@pytest.fixture
def train(spark):
    rows = [
        (1.0, 0.1, None, "tile"),
        (7.0, 0.1, None, "slate"),
        (math.inf, 0.1, None, None),
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


def test_one_hot_rejects_too_many_levels(train):
    with pytest.raises(ValueError, match="at most 1 levels"):
        OneHotEncode(["roof"], max_levels=1).fit(train)


def test_codebook_handles_null_and_unseen_levels(spark, train):
    test_df = create_local_dataframe(
        spark, enumerate(["tile", "slate", "Tile", None]), "id int, roof string"
    )
    encoded_df = Codebook.sorted(train, ["roof"]).encode(test_df, ["id"]).orderBy("id")
    assert [row.roof_code for row in encoded_df.collect()] == [1, 0, None, -1]


def test_codes_are_contiguous_across_partitions(spark, many_partitions):
    df = spark.range(500).selectExpr("string(id) AS builder", "string(id % 7) AS roof")
    codes = Codebook.sorted(df, df.columns).codes.table.collect()
    assert sorted(codes) == [
        (name, level, code)
        for name, n_levels in (("builder", 500), ("roof", 7))
        for code, level in enumerate(sorted(map(str, range(n_levels))))
    ]


def test_sparse_vectors_preserve_indices(spark):
    df = create_local_dataframe(
        spark, [(1, [0, 4], [2.0, 3.0])], "id int, i array<int>, v array<double>"
    )
    actual = build_sparse_features(df, ["id"], F.col("i"), F.col("v"), size=6).first()
    assert actual == (1, SparseVector(6, [0, 4], [2.0, 3.0]))
