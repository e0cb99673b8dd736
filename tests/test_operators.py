"""Tests that compare DataFrame operators with pandas on skewed, multi-partition data."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from fitloom.operators import (
    frames,
    joins,
    profile,
    ranking,
    reshape,
    splits,
    validation,
)
from fitloom.runtime import collect_at_most, create_local_dataframe
from tests.support import assert_same_rows, physical_plan, stratified_holdout


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a DataFrame where a third of the rows share one key and value, and some keys are null."""
    return spark.range(0, 1000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 4) END AS kind",
        "CASE WHEN id % 3 = 0 THEN 5D WHEN id % 11 > 0 THEN sin(id) * 10 END AS x",
    )


def test_positions_are_exact_across_range_partitions(skewed):
    sorted_pdf = skewed.toPandas().sort_values(["x", "id"], na_position="first")
    groups = sorted_pdf.groupby("kind", dropna=False)
    expected = sorted_pdf.assign(
        position=groups.cumcount(), group_size=groups.id.transform("size")
    )
    assert_same_rows(
        ranking.with_position(skewed, ["x", "id"], ["kind"]).toArrow(), expected
    )
    assert_same_rows(
        ranking.slice_rows(skewed, ["x", "id"], 990, 50).toArrow(), sorted_pdf[990:]
    )


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_quantiles_are_exact_across_range_partitions(skewed, interpolate, method):
    expected = [
        (
            kind if isinstance(kind, str) else None,
            i,
            np.quantile(x, i / 8, method=method),
        )
        for kind, x in skewed.toPandas()
        .dropna(subset="x")
        .groupby("kind", dropna=False)
        .x
        for i in range(9)
    ]
    quantiles_df = ranking.compute_exact_quantiles(
        skewed, "x", 8, ["kind"], interpolate
    )
    assert_same_rows(
        quantiles_df.toArrow(), pd.DataFrame(expected, columns=quantiles_df.columns)
    )


def test_large_lookup_is_not_broadcast_and_salts_hot_key(spark, skewed):
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("2", 2), ("unused", 3)], "kind string, code int"
    )
    broadcast_lookup = joins.LookupTable(lookup_df, ["kind"])
    salted_lookup = joins.LookupTable(
        lookup_df, ["kind"], broadcast_bytes=10, rows_per_salt=20
    )
    assert broadcast_lookup.is_broadcast and not salted_lookup.is_broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted_pdf = (
            salted_lookup.attach(skewed, ["id"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert_same_rows(
        broadcast_lookup.attach(skewed, ["id"]).toArrow(),
        salted_pdf.drop(columns="task"),
    )
    assert (
        salted_pdf.task[salted_pdf.kind == "hot"].value_counts(normalize=True).max()
        < 0.5
    )


def test_feature_blocks_are_joined_by_key(spark):
    left_df = create_local_dataframe(spark, [(1, "a"), (2, "b")], "id int, x string")
    right_df = create_local_dataframe(spark, [(2, 0.5), (3, 1.5)], "id int, y double")
    outer_join_rows = [(1, "a", None), (2, "b", 0.5), (3, None, 1.5)]
    concatenated = sorted(
        joins.concat_features({"l": left_df, "r": right_df}, ["id"]).collect()
    )
    assert [row[:3] for row in concatenated] == outer_join_rows
    assert [row.blocks for row in concatenated] == [["l"], ["l", "r"], ["r"]]
    assert (
        joins.join_features_to_target(left_df, right_df, ["id"]).collect()
        == outer_join_rows[1:2]
    )
    assert joins.filter_by_keys(
        left_df, right_df.union(right_df), ["id"]
    ).collect() == [(2, "b")]


def test_splits_are_independent_of_partitioning_and_have_exact_sizes(skewed):
    pdf = skewed.toPandas().dropna(subset="kind")
    is_held_out = stratified_holdout(pdf, "id", "kind", percent=7)
    expected = pdf.assign(split=np.where(is_held_out, "valid", "train"))
    stratified_df = splits.split_stratified(
        skewed.repartition(3), "id", "kind", holdout=0.07
    )
    assert_same_rows(stratified_df.toArrow(), expected)

    group_split_pdf = splits.split_grouped(skewed, "kind", holdout=0.5).toPandas()
    assert (group_split_pdf.groupby("kind").split.nunique() == 1).all()
    folds = splits.assign_folds(skewed, ["id"], 7).toPandas().sort_values("id").fold
    assert folds.tolist() == np.repeat(range(7), [143] * 6 + [142]).tolist()


def test_more_folds_than_rows(spark):
    assert sorted(splits.assign_folds(spark.range(2), ["id"], 3).collect()) == [
        (0, 0),
        (1, 1),
    ]


def test_profiling_handles_special_characters_in_column_names(spark):
    columns = ["Ball %", "km.h", "a `b`"]
    rows = [(1.0, 0.0, "x"), (3.0, -0.0, "X"), (math.nan, 0.0, None)]
    df = create_local_dataframe(spark, rows, "a double, b double, c string").toDF(
        *columns
    )
    summary_pdf = (
        profile.describe_columns(df, columns[:2]).toPandas().set_index("column_name")
    )
    assert summary_pdf.loc["Ball %", ["n", "mean", "q25"]].tolist() == [2, 2.0, 1.5]
    assert dict(profile.compute_cardinality(df, columns).collect()) == {
        "Ball %": 2,
        "km.h": 1,
        "a `b`": 2,
    }
    assert profile.get_complete_columns(df, columns) == ["km.h"]
    assert profile.get_low_cardinality_columns(df, columns, below=2) == columns[:2]
    assert frames.get_columns_by_type(df, exclude=NumericType) == columns[2:]
    assert frames.drop_null_rows(df).count() == 2


def test_columns_are_aligned_to_training_schema(spark):
    df = create_local_dataframe(spark, [(1, 2)], "extra int, b int")
    aligned_df = frames.align_columns(
        df, StructType.fromDDL("a double, b bigint"), fill=0
    )
    assert aligned_df.dtypes == [
        ("a", "double"),
        ("b", "bigint"),
    ] and aligned_df.first() == (0.0, 2)


def test_partial_date_filter_covers_full_period_and_is_pushed_down(spark, tmp_path):
    days = [
        dt.date(2015, 12, 31),
        dt.date(2016, 1, 1),
        dt.date(2016, 2, 29),
        dt.date(2016, 3, 1),
    ]
    create_local_dataframe(spark, zip(days), "day date").write.parquet(
        str(tmp_path / "days")
    )
    filtered_df = frames.filter_date_range(
        spark.read.parquet(str(tmp_path / "days")), "day", "2016", "2016-02"
    )
    assert sorted(row.day for row in filtered_df.collect()) == days[1:3]
    assert "LessThan(day,2016-03-01)" in physical_plan(filtered_df)


def test_pivot_and_unpivot_round_trip(spark):
    rows = [(1, "a", 1.0), (1, "A", 2.0), (2, "a", 3.0)]
    long_df = create_local_dataframe(spark, rows, "day int, kind string, v double")
    wide_df = reshape.to_wide(long_df, ["day"], "kind", ["A", "a"], ["v"])
    assert wide_df.columns == ["day", "v_A", "v_a_"]
    unpivoted_df = reshape.to_long(wide_df, ["day"], wide_df.columns[1:], "kind", "v")
    assert sorted(
        (day, kind[2], v) for day, kind, v in unpivoted_df.collect()
    ) == sorted(rows)


def test_validation_reports_every_failed_rule(spark):
    df = create_local_dataframe(spark, [(1, "x"), (9, None)], "whole int, text string")
    expectations = dict.fromkeys(
        ["whole", "text", "absent"], validation.ColumnExpectation(0, 5)
    )
    report_df = validation.validate_schema(df, expectations).unionByName(
        validation.validate_shape(df, n_rows=5, n_columns=2)
    )
    assert {row[:3] for row in report_df.where("not passed").collect()} == {
        ("type", "whole", 2),
        ("range", "whole", 1),
        ("type", "text", 1),
        ("type", "absent", 2),
        ("not_null", "text", 1),
        ("row_count", "*", 3),
    }
    assert validation.verdict(report_df).first() == (False, 10, 6)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
