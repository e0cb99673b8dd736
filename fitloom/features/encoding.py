"""Encoders for low- and high-cardinality categorical columns, and numeric bucketing."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.features.steps import Step
from fitloom.functions.categories import (
    bucketize,
    equal_width_boundaries,
    map_values,
    vocabulary_encode,
)
from fitloom.functions.columns import column
from fitloom.operators.joins import LookupTable
from fitloom.operators.profile import MAX_LEVELS, get_distinct_values
from fitloom.operators.ranking import with_position
from fitloom.operators.reshape import unpivot_and_cast
from fitloom.runtime import collect_at_most

NULL_CODE = -1


class OneHotEncode(Estimator):
    """Replace each string column with a one-hot array over its sorted training levels.

    Null and unseen values encode as all zeros. This is intended for dense model inputs, so fitting
    fails if there are more than `max_levels` levels in total; `Codebook` has no such limit.
    """

    def __init__(self, columns: Sequence[str], max_levels: int = MAX_LEVELS):
        super().__init__()
        self.columns = list(columns)
        self.max_levels = max_levels

    def _fit(self, train_df: DataFrame) -> "Indicate":
        vocabularies = {name: [] for name in self.columns}
        if self.columns:
            level_rows = collect_at_most(
                get_distinct_values(train_df, self.columns), self.max_levels, "levels"
            )
            for name, level in sorted(level_rows):
                vocabularies[name].append(level)
        return Indicate(vocabularies=vocabularies)


class Indicate(Step):
    """Replace each column in `vocabularies` with its one-hot array."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: vocabulary_encode(column(name).cast("string"), vocabulary)
                for name, vocabulary in self.state["vocabularies"].items()
            }
        )


class Recode(Step):
    """Map the values of `column` using `mapping`. Unmapped values become null."""

    def _transform(self, df: DataFrame) -> DataFrame:
        name = self.state["column"]
        return df.withColumn(name, map_values(name, self.state["mapping"]))


class EqualWidthBucketize(Estimator):
    """Add `<name>_bucket` per column, with boundaries `step` apart over its training range."""

    def __init__(self, columns: Sequence[str], step: float):
        super().__init__()
        self.columns, self.step = list(columns), step

    def _fit(self, train_df: DataFrame) -> "Buckets":
        ranges = train_df.agg(
            *[
                F.array(F.min(column(name)), F.max(column(name)))
                for name in self.columns
            ]
        ).first()
        return Buckets(
            boundaries={
                name: equal_width_boundaries(low or 0.0, high or 0.0, self.step)
                for name, (low, high) in zip(self.columns, ranges, strict=True)
            }
        )


class Buckets(Step):
    """Add `<name>_bucket` for each column in `boundaries`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"{name}_bucket": bucketize(name, edges)
                for name, edges in self.state["boundaries"].items()
            }
        )


class Codebook:
    """Lookup table of contiguous integer codes for the training levels of string columns.

    The (column_name, value, code) table is ranked and joined on the cluster, so it supports
    columns of any cardinality and heavily skewed levels.
    """

    def __init__(self, columns: Sequence[str], ranked_df: DataFrame):
        self.columns = list(columns)
        codes_df = ranked_df.select(
            "column_name", "value", F.col("position").alias("code")
        )
        self.codes = LookupTable(codes_df, ["column_name", "value"])

    @classmethod
    def sorted(cls, train_df: DataFrame, columns: Sequence[str]) -> "Codebook":
        """Index each column's levels from 0 in code point order."""
        levels_df = get_distinct_values(train_df, columns)
        return cls(
            columns,
            with_position(levels_df, ["value"], by=["column_name"], few_groups=True),
        )

    @classmethod
    def first_seen(
        cls, train_df: DataFrame, columns: Sequence[str], order_col: str
    ) -> "Codebook":
        """Index each column's levels from 0, ordered by their minimum `order_col` value."""
        long_df = unpivot_and_cast(
            train_df, columns, "string", keep=[order_col]
        ).filter(F.col("value").isNotNull())
        first_seen_df = long_df.groupBy("column_name", "value").agg(
            F.min(column(order_col)).alias("_first")
        )
        ranked_df = with_position(
            first_seen_df, ["_first", "value"], by=["column_name"], few_groups=True
        )
        return cls(columns, ranked_df)

    @classmethod
    def slots(cls, train_df: DataFrame, columns: Sequence[str]) -> "Codebook":
        """Assign sparse one-hot indices across all columns, ordered by column and then level."""
        column_position = F.array_position(F.lit(list(columns)), F.col("column_name"))
        levels_df = get_distinct_values(train_df, columns)
        return cls(
            columns,
            with_position(levels_df, [column_position, "value"], few_groups=True),
        )

    @property
    def size(self) -> int:
        """The total number of levels across all columns."""
        return self.codes.size

    def encode_cells(
        self, long_df: DataFrame, row_id: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the code of each (column_name, value) row: -1 for null, null for an unseen level."""
        code = F.when(F.col("value").isNull(), NULL_CODE).otherwise(F.col("code"))
        joined_df = self.codes.attach(long_df, row_id)
        return joined_df.select(*map(column, long_df.columns), code.alias(output_col))

    def encode(self, df: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Add `<name>_code` for each column, encoded as in `encode_cells`."""
        for name in self.columns:
            long_df = df.select(
                F.struct("*").alias("_source"),
                F.lit(name).alias("column_name"),
                column(name).cast("string").alias("value"),
            )
            encoded_df = self.encode_cells(
                long_df, [F.col("_source")[key] for key in row_id], "_code"
            )
            df = encoded_df.select("_source.*", F.col("_code").alias(f"{name}_code"))
        return df
