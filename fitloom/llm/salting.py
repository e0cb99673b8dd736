"""Salted joins that attach per-key values to rows when the keys are heavily skewed.

The salt is derived from `spread_by`, a column that varies among rows with the same key. Each value
is replicated only for the salts that its key actually uses, so rare keys add no overhead and a hot
key's rows are joined across all tasks. Keys must not be null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.runtime import get_task_count

SALTS_PER_TASK = 4


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates like a window function, without moving a key to a single partition."""
    salted_df = _add_salt(df, spread_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated_df = salted_df.groupBy(key).agg(
        F.collect_set("_salt").alias("_salt"), *agg_exprs
    )
    replicated_df = aggregated_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Column | str
) -> DataFrame:
    """Left join `lookup_df`, which may be of any size but must have at most one row per key."""
    salted_df = _add_salt(df, spread_by)
    key_salts_df = salted_df.groupBy(key).agg(F.collect_set("_salt").alias("_salt"))
    replicated_df = lookup_df.join(key_salts_df, key).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def _add_salt(df: DataFrame, spread_by: Column | str) -> DataFrame:
    n_salts = SALTS_PER_TASK * get_task_count(df.sparkSession)
    return df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(n_salts)))
