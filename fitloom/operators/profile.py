"""Data profiling ahead of modelling. Each report covers all its columns in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fitloom.functions.aggregates import mae, pearson
from fitloom.functions.columns import column, literal, quoted
from fitloom.functions.numbers import finite_or_null, ratio_or_zero
from fitloom.operators.frames import (
    FLOATING_POINT_TYPES,
    get_columns_by_type,
    nullify_non_finite,
)
from fitloom.operators.ranking import compute_exact_quantiles
from fitloom.operators.reshape import unpivot_and_cast
from fitloom.runtime import collect_at_most, create_local_dataframe

MAX_LEVELS = 100_000
# Approximate quartiles have a rank error of at most 1/2000; distinct counts are off by about 0.8%.
SKETCH_ACCURACY = 2000
SKETCH_LOG_SIZE = 14

_QUARTILES = {"q25": 1, "q50": 2, "q75": 3}


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute n_rows, n, mean, sample std, min, max and exact quartiles per group and column.

    Group by a split column to compare the training and validation distributions.
    """
    keys = [*by, "column_name"]
    long_df = unpivot_and_cast(
        nullify_non_finite(df, columns), columns, "double", keep=by
    )
    stats_df = long_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    if not by:
        stats_df = _include_all_columns(stats_df, columns).fillna(0, ["n_rows", "n"])
    quantiles_df = compute_exact_quantiles(long_df, "value", 4, keys)
    agg_exprs = [
        F.max(name).alias(name) for name in ("n_rows", "n", "mean", "std", "min_value")
    ]
    agg_exprs += [
        F.max(F.when(F.col("cut") == quartile, F.col("quantile"))).alias(name)
        for name, quartile in _QUARTILES.items()
    ]
    return (
        stats_df.unionByName(quantiles_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*agg_exprs, F.max("max_value").alias("max_value"))
    )


def approximate_profile(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    also_count: dict[str, str] | None = None,
) -> DataFrame:
    """Profile `value_col` in one pass using fixed-size sketches, for data too large to sort.

    Counts, min and max are exact; q25, q50, q75 and the distinct count `n_values` are approximate.
    `also_count` maps extra output names to columns that also get an approximate distinct count.
    """
    finite_value = finite_or_null(column(value_col).cast("double"))
    quartiles = F.percentile_approx(finite_value, [0.25, 0.5, 0.75], SKETCH_ACCURACY)
    extra_cols = {name: column(source) for name, source in (also_count or {}).items()}
    distinct_counts = [
        F.hll_sketch_estimate(
            F.hll_sketch_agg(
                F.when(source.isNotNull(), F.xxhash64(source)), SKETCH_LOG_SIZE
            )
        ).alias(name)
        for name, source in {**extra_cols, "n_values": finite_value}.items()
    ]
    return df.groupBy(*by).agg(
        F.count(finite_value).alias("n"),
        F.count_if(finite_value.isNull()).alias("n_missing"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        *[quartiles[quartile - 1].alias(name) for name, quartile in _QUARTILES.items()],
        *distinct_counts,
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, NaN and infinite values per column, as (`column_name`, `n_null`) rows."""
    counts_sql = ", ".join(f"count(*) - count({quoted(name)})" for name in columns)
    counts_map = F.map_from_arrays(
        literal(list(columns), "array<string>"), F.expr(f"array({counts_sql})")
    )
    totals_df = nullify_non_finite(df, columns).agg(counts_map.alias("nulls"))
    return totals_df.select(F.explode("nulls").alias("column_name", "n_null"))


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null (`column_name`, `value`) pairs, with values cast to string."""
    return (
        _unpivot_as_strings(df, columns).filter(F.col("value").isNotNull()).distinct()
    )


def levels(df: DataFrame, col_name: str, limit: int = MAX_LEVELS) -> list:
    """Collect a column's sorted distinct non-null values, e.g. for pivot columns or classes."""
    distinct_df = (
        df.select(column(col_name)).filter(column(col_name).isNotNull()).distinct()
    )
    return sorted(
        row[0]
        for row in collect_at_most(distinct_df, limit, f"distinct values of {col_name}")
    )


def compute_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_distinct`, the exact number of distinct non-null values, per column."""
    counts_df = get_distinct_values(df, columns).groupBy("column_name").count()
    return (
        _include_all_columns(counts_df, columns)
        .fillna(0)
        .withColumnRenamed("count", "n_distinct")
    )


def profile_columns(
    train_df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count null, distinct and unseen values per column.

    `n_null` and `n_distinct` describe `train_df`. `n_unseen` is the number of distinct values that
    appear only in `other_df`.
    """
    long_dfs = [
        _unpivot_as_strings(df, columns).withColumn("trains", F.lit(df is train_df))
        for df in (train_df, other_df)
    ]
    grouped = long_dfs[0].union(long_dfs[1]).groupBy("column_name", "value")
    n_train = F.col("n_train")
    is_not_null = F.col("value").isNotNull()
    counts_df = (
        grouped.agg(F.count_if("trains").alias("n_train"))
        .groupBy("column_name")
        .agg(
            F.sum(F.when(~is_not_null, n_train)).alias("n_null"),
            F.count_if(is_not_null & (n_train > 0)).alias("n_distinct"),
            F.count_if(is_not_null & (n_train == 0)).alias("n_unseen"),
        )
    )
    return _include_all_columns(counts_df, columns).fillna(0)


def get_complete_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of `columns` with no missing values."""
    if not columns:
        return []
    return _get_reported_columns(count_nulls(df, columns).filter("n_null = 0"), columns)


def get_low_cardinality_columns(
    df: DataFrame, columns: Sequence[str], below: int = 10
) -> list[str]:
    """Return the `columns` that are numeric or have fewer than `below` distinct values."""
    categorical_cols = _get_non_numeric_columns(df, columns)
    high_cardinality_cols = categorical_cols and _get_reported_columns(
        compute_cardinality(df, categorical_cols).filter(F.col("n_distinct") >= below),
        categorical_cols,
    )
    return [name for name in columns if name not in high_cardinality_cols]


def get_columns_without_unseen_levels(
    train_df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Return the `columns` that are numeric or whose `other_df` levels all occur in `train_df`."""
    categorical_cols = _get_non_numeric_columns(train_df, columns)
    cols_with_unseen = categorical_cols and _get_reported_columns(
        profile_columns(train_df, other_df, categorical_cols).filter("n_unseen > 0"),
        categorical_cols,
    )
    return [name for name in columns if name not in cols_with_unseen]


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation per ordered column pair over the `n` rows with both values."""
    upper_triangle = [
        (a, b) for a in range(len(columns)) for b in range(a, len(columns))
    ]
    values = F.array(*[column(name).cast("double") for name in columns])
    index_pairs = literal(
        [{"a": a, "b": b} for a, b in upper_triangle], "array<struct<a: int, b: int>>"
    )
    correlations_df = (
        nullify_non_finite(df, columns)
        .select(values.alias("values"))
        .select("values", F.inline(index_pairs))
        .selectExpr("a", "b", "values[a] AS x", "values[b] AS y")
        .dropna()
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), pearson("x", "y").alias("correlation"))
    )
    pairs_df = create_local_dataframe(
        df.sparkSession,
        [
            (col_a, col_b, min(a, b), max(a, b))
            for a, col_a in enumerate(columns)
            for b, col_b in enumerate(columns)
        ],
        "column_a string, column_b string, a int, b int",
    )
    return (
        pairs_df.join(correlations_df, ["a", "b"], "left").drop("a", "b").fillna(0, "n")
    )


def compute_target_rates(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the label count `n`, `label_sum` and mean `rate` per feature and non-null category."""
    long_df = unpivot_and_cast(df, features, "string", keep=[label]).filter(
        F.col("value").isNotNull()
    )
    return long_df.groupBy(
        F.col("column_name").alias("feature"), F.col("value").alias("category")
    ).agg(
        F.count(column(label)).alias("n"),
        F.sum(column(label)).alias("label_sum"),
        F.avg(column(label)).alias("rate"),
    )


def compute_class_distribution(
    df: DataFrame,
    label: str,
    split: str,
    by: Sequence[str],
    baseline_split: str = "train",
) -> DataFrame:
    """Compute each class's count `n` and `share` per split and `by` group, including zero counts.

    `is_baseline` flags the majority class of `baseline_split` (the lowest label on ties), so its
    share is the accuracy of a majority-class baseline. `by` must contain at least one column.
    """
    counts_df = df.groupBy(*by, split, label).agg(F.count("*").alias("n"))
    baseline_count = F.sum(F.when(F.col(split) == baseline_split, F.col("n")))
    classes_df = counts_df.groupBy(*by, label).agg(baseline_count.alias("_trained"))
    majority_sort_key = F.when(
        F.col("_trained") > 0, F.struct(-F.col("_trained"), label)
    )
    groups_df = classes_df.groupBy(*by).agg(
        F.count("*").cast("int").alias("n_classes"),
        F.min(majority_sort_key)[label].alias("_baseline"),
    )
    splits_df = (
        counts_df.groupBy(*by, split)
        .agg(F.sum("n").alias("_total"))
        .join(groups_df, list(by))
    )
    return (
        classes_df.join(splits_df, list(by))
        .join(counts_df, [*by, split, label], "left")
        .fillna(0, "n")
        .select(
            *by,
            split,
            label,
            "n",
            ratio_or_zero("n", "_total").alias("share"),
            "n_classes",
            F.col(label).eqNullSafe(F.col("_baseline")).alias("is_baseline"),
        )
    )


def evaluate_mean_baseline(
    train_df: DataFrame, valid_df: DataFrame, label: str
) -> DataFrame:
    """Evaluate a regression baseline that always predicts the mean training label.

    Returns one row: `n_train`, `n_valid`, training `baseline_mse` and validation `baseline_mae`.
    """
    target = column(label)
    n_train, mean, variance = train_df.agg(
        F.count("*"), F.avg(target), F.var_pop(target)
    ).first()
    return valid_df.agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count("*").alias("n_valid"),
        F.lit(variance).cast("double").alias("baseline_mse"),
        mae(target, F.lit(mean).cast("double")).alias("baseline_mae"),
    )


def _include_all_columns(report_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    names_df = create_local_dataframe(
        report_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(report_df, "column_name", "left")


def _unpivot_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    float_cols = set(get_columns_by_type(df, FLOATING_POINT_TYPES)) & set(columns)
    # Add zero to normalize -0.0 to 0.0, since the two would cast to different strings.
    normalized_df = df.withColumns(
        {name: finite_or_null(name) + 0.0 for name in float_cols}
    )
    return unpivot_and_cast(normalized_df, columns, "string")


def _get_reported_columns(report_df: DataFrame, columns: Sequence[str]) -> list[str]:
    reported_cols = {
        row.column_name for row in collect_at_most(report_df, len(columns), "columns")
    }
    return [name for name in columns if name in reported_cols]


def _get_non_numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    numeric_cols = set(get_columns_by_type(df, NumericType))
    return [name for name in columns if name not in numeric_cols]
