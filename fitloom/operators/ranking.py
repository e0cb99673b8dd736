"""Exact ranks and quantiles without shuffling a whole table or group into a single partition.

Rows are range-partitioned and sorted. A row's rank is the total size of the preceding ranges plus
its local position within its range. Spark resamples the range boundaries on every evaluation, so
the sorted rows are checkpointed before the range sizes are computed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column
from fitloom.operators.joins import lookup
from fitloom.runtime import materialize


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add each row's 0-based `position` within its `by` group, and the group's `group_size`.

    `order_by` should be unique within a group to keep partitions balanced and the result
    deterministic. Set `few_groups` only if the number of groups does not depend on the data. The
    offsets (at most one per group plus one per partition) are then broadcast without being
    materialized.
    """
    sorted_df = _range_partition_and_sort(df, order_by, by)
    sizes_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_size"), F.min("_row").alias("_first")
    )
    offsets_df = _with_offsets(sizes_df, by).select(
        "_range", (F.col("_offset") - F.col("_first")).alias("_shift"), "group_size"
    )
    if few_groups:
        joined_df = sorted_df.join(F.broadcast(offsets_df), "_range")
    else:
        joined_df = lookup(
            sorted_df, offsets_df, ["_range"], row_id=["_row"], how="inner"
        )
    return joined_df.select(
        *map(column, df.columns),
        (F.col("_row") + F.col("_shift")).alias("position"),
        "group_size",
    )


def slice_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], start: int, n: int
) -> DataFrame:
    """Return `n` rows from the 0-based position `start`. Scales to any offset and row count."""
    ranked_df = with_position(df, order_by)
    sliced_df = ranked_df.filter(F.col("position").between(start, start + n - 1))
    return sliced_df.drop("position", "group_size")


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    n_bins: int,
    by: Sequence[str] = (),
    interpolate: bool = True,
) -> DataFrame:
    """Compute the exact quantiles 0, 1/n_bins, ..., 1 of the non-null values.

    Returns the `by` columns, `cut` and `quantile`. For n values, cut i is linearly interpolated at
    position (n - 1) * i / n_bins. Without `interpolate` it is the ceil(n * i / n_bins)-th smallest
    value. Duplicate values are aggregated before the sort, and only the ranges that contain a
    target position are processed further.
    """
    counts_df = (
        df.filter(column(value_col).isNotNull())
        .groupBy(*map(column, by), column(value_col).alias("_value"))
        .agg(F.count("*").alias("_count"))
    )
    sorted_df = _range_partition_and_sort(counts_df, ["_value"], by)
    offsets_df = _with_offsets(
        sorted_df.groupBy("_range").agg(F.sum("_count").alias("_size")), by
    )

    def in_range(start: Column, size_col: str, position_col: str) -> Column:
        return (F.col(position_col) >= start) & (
            F.col(position_col) < start + F.col(size_col)
        )

    target_ranges_df = (
        offsets_df.withColumn("cut", F.explode(F.sequence(F.lit(0), F.lit(n_bins))))
        .withColumns(_get_quantile_positions(n_bins, interpolate))
        .filter(
            in_range(F.col("_offset"), "_size", "_low")
            | in_range(F.col("_offset"), "_size", "_high")
        )
        .groupBy("_range", "_offset")
        .agg(
            F.collect_list(F.struct("cut", "_low", "_high", "_fraction")).alias("_cuts")
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_position = (
        F.col("_offset") + F.sum("_count").over(running_window) - F.col("_count")
    )
    is_low, is_high = (
        in_range(F.col("_first"), "_count", bound) for bound in ("_low", "_high")
    )
    low, high = F.min("_value"), F.max("_value")
    quantile = low + (high - low) * F.max("_fraction") if interpolate else low
    return (
        lookup(sorted_df, target_ranges_df, ["_range"], row_id=["_row"], how="inner")
        .withColumn("_first", first_position)
        .select(*map(column, by), "_value", "_count", "_first", F.inline("_cuts"))
        .filter(is_low | is_high)
        .groupBy(*map(column, by), "cut")
        .agg(quantile.alias("quantile"))
    )


def _get_quantile_positions(n_bins: int, interpolate: bool) -> dict[str, Column]:
    """Return the 0-based positions on either side of a cut point, using integer arithmetic."""
    if not interpolate:
        rank = F.expr(
            f"greatest((group_size * cut + {n_bins - 1}) div {n_bins} - 1, 0)"
        )
        return {"_low": rank, "_high": rank, "_fraction": F.lit(0.0)}
    numerator = "((group_size - 1) * cut)"
    return {
        "_low": F.expr(f"{numerator} div {n_bins}"),
        "_high": F.expr(f"({numerator} + {n_bins - 1}) div {n_bins}"),
        "_fraction": F.expr(f"{numerator} % {n_bins} / {n_bins}"),
    }


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Range-partition, sort and materialize `df`, adding `_range` and `_row`.

    `_range` identifies a (group, partition) pair, and `_row` is consecutive within each range.
    """
    sort_keys = [column(key) for key in (*by, *order_by)]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.withColumns(
            {
                "_range": F.struct(
                    *map(column, by), F.spark_partition_id().alias("_partition")
                ),
                "_row": F.monotonically_increasing_id(),
            }
        )
    )


def _with_offsets(sizes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each range's starting `_offset` within its group, and the `group_size`.

    The windows stay small because a group has at most one row per sorted partition.
    """
    group_window = Window.partitionBy(*[F.col("_range")[name] for name in by])
    running_window = group_window.orderBy("_range._partition").rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sizes_df.withColumns(
        {
            "_offset": F.sum("_size").over(running_window) - F.col("_size"),
            "group_size": F.sum("_size").over(full_window),
        }
    )
