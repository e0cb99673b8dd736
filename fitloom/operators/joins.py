"""Joins for features, targets and lookup tables, with skew handling for hot keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column
from fitloom.functions.draws import random_block
from fitloom.runtime import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000
_ROW_OVERHEAD_BYTES = 48


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id: Sequence[ColumnOrName],
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per join key. See `LookupTable`."""
    return LookupTable(lookup_df, on).attach(df, row_id, how)


class LookupTable:
    """A lookup table with one row per join key, materialized and sized once for reuse in joins.

    It is broadcast if its estimated size is at most `broadcast_bytes`. Otherwise both sides are
    shuffled, and hot keys with more than `rows_per_salt` rows are salted across multiple tasks.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        on: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
        rows_per_salt: int = ROWS_PER_SALT,
    ):
        self.table = materialize(lookup_df)
        self.on = list(on)
        self.rows_per_salt = rows_per_salt
        row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        self.size, n_bytes = self.table.agg(F.count("*"), F.sum(row_bytes)).first()
        self.is_broadcast = (n_bytes or 0) <= broadcast_bytes

    def attach(
        self, df: DataFrame, row_id: Sequence[ColumnOrName], how: str = "left"
    ) -> DataFrame:
        """Left- or inner-join `df` to the lookup table.

        `row_id` distinguishes rows that share a join key and determines their salt.
        """
        if how not in ("left", "inner"):
            raise ValueError(f"a lookup is a left or an inner join, not {how!r}")
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), self.on, how)

        hot_keys_df = F.broadcast(self._hot_keys(df))
        n_salts = F.coalesce("_salts", F.lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            keyed_df = side_df.withColumn("_key", F.struct(*self.on)).join(
                hot_keys_df, "_key", "left"
            )
            return keyed_df.withColumn("_salt", salt).drop("_key", "_salts")

        salted_df = add_salt(df, random_block(*row_id, blocks=n_salts))
        replicated_df = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.on, "_salt"], how).drop("_salt")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the join keys that need salting, including null keys, with their salt counts.

        Each must account for more than 1/100,000 of the rows, which keeps the result small.
        """
        counts_df = df.groupBy(F.struct(*self.on).alias("_key")).agg(
            F.count("*").alias("_rows")
        )
        total_rows = counts_df.agg(F.sum("_rows")).scalar()
        is_hot = F.col("_rows") > F.greatest(
            F.lit(self.rows_per_salt), total_rows / 100_000
        )
        n_salts = F.ceil(F.col("_rows") / self.rows_per_salt).cast("int")
        return materialize(
            counts_df.filter(is_hot).select("_key", n_salts.alias("_salts"))
        )


def join_features_to_target(
    features_df: DataFrame, target_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join features to their target on the given keys."""
    return features_df.join(target_df, list(on), "inner")


def concat_features(
    feature_blocks: Mapping[str, DataFrame],
    on: Sequence[str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Combine named feature blocks with a full outer join on the given keys.

    The last column, `blocks`, lists the blocks that contain the row's key. The joins use
    `n_partitions` partitions, or the session default if unset.
    """
    tagged_dfs = [
        block_df.withColumn(f"_in_{name}", F.lit(name))
        for name, block_df in feature_blocks.items()
    ]

    def full_outer_join(*dfs: DataFrame) -> DataFrame:
        if n_partitions:
            dfs = [df.repartition(n_partitions, *map(column, on)) for df in dfs]
        return dfs[0].join(dfs[1], list(on), "full")

    joined_df = reduce(full_outer_join, tagged_dfs)
    tag_cols = [f"_in_{name}" for name in feature_blocks]
    return joined_df.withColumn(
        "blocks", F.array_compact(F.array(*map(column, tag_cols)))
    ).drop(*tag_cols)


def join_responses_to_requests(
    responses_df: DataFrame, requests_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return one row per request with its response columns, which are null if unmatched."""
    return lookup(requests_df, responses_df, on, row_id=requests_df.columns)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose join key appears in `keys_df`, which may contain duplicates."""
    return df.join(keys_df.select(*on).distinct(), list(on), "left_semi")
