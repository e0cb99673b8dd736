"""Base class for fitted pipeline stages, and stages that assemble a model's feature vector."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from fitloom.functions.columns import column, quoted
from fitloom.operators.frames import align_columns, get_columns_by_type


class Step(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer with a small JSON-serializable state that is saved with its pipeline."""

    values = Param(Params._dummy(), "values", "what the step was given or has learned")

    def __init__(self, **state):
        super().__init__()
        self._set(values=state)

    @property
    def state(self) -> dict:
        return self.getOrDefault(self.values)


class AssembleFeatures(Step):
    """Concatenate the numeric and array `columns` into the dense vector `features`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "features",
            array_to_vector(concat_feature_columns(df, self.state["columns"])),
        )


class AlignColumns(Step):
    """Align columns by name to the DDL schema `layout`, filling missing ones with null."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return align_columns(df, StructType.fromDDL(self.state["layout"]))


class DropColumns(Step):
    """Drop `columns`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.state["columns"])


class ConstantPredictor(Step):
    """Write the constant prediction `value` to the column named by `output`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.state["output"], F.lit(self.state["value"]).cast("double")
        )


def concat_feature_columns(
    df: DataFrame, columns: Sequence[str], element_type: str = "double"
) -> Column:
    """Concatenate the numeric and array `columns` of `df` into a single array column."""
    array_cols = set(get_columns_by_type(df, ArrayType))
    if array_cols.isdisjoint(columns):
        values_sql = ", ".join(
            f"cast({quoted(name)} AS {element_type})" for name in columns
        )
        return F.expr(f"cast(array({values_sql}) AS array<{element_type}>)")
    array_exprs = [
        quoted(name) if name in array_cols else f"array({quoted(name)})"
        for name in columns
    ]
    return F.concat(
        *[F.expr(f"cast({expr} AS array<{element_type}>)") for expr in array_exprs]
    )


def build_sparse_features(
    df: DataFrame, keep: Sequence[str], indices: Column, values: Column, size: int
) -> DataFrame:
    """Return the `keep` columns and a sparse vector `features` built from `indices` and `values`.

    Indices must be in ascending order. Spark has no expression for building a sparse vector, so
    this wraps the Arrow arrays directly.
    """
    vector_type = to_arrow_type(VectorUDT())

    def append_sparse_vectors(batches):
        for batch in batches:
            n = batch.num_rows
            arrays = [
                pa.repeat(0, n),
                pa.repeat(size, n),
                batch["_indices"],
                batch["_values"],
            ]
            vectors = pa.StructArray.from_arrays(
                [
                    array.cast(field.type)
                    for array, field in zip(arrays, vector_type, strict=True)
                ],
                fields=list(vector_type),
            )
            yield batch.select(list(keep)).append_column("features", vectors)

    schema = StructType(
        [*(df.schema[name] for name in keep), StructField("features", VectorUDT())]
    )
    arrays_df = df.select(
        *map(column, keep), indices.alias("_indices"), values.alias("_values")
    )
    return arrays_df.mapInArrow(append_sparse_vectors, schema)
