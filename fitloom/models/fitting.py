"""Utilities for fitting any MLlib estimator on named columns."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.features.steps import (
    AssembleFeatures,
    ConstantPredictor,
    DropColumns,
    concat_feature_columns,
)
from fitloom.functions.columns import column
from fitloom.models.forests import Forest, ForestLearner, fit_forest
from fitloom.runtime import materialize

MIN_TASKS = 4
ROWS_PER_TASK = 100_000


def get_training_partition_count(n_rows: int) -> int:
    """Return the partition count for an iterative fit, based on data size, not cluster size."""
    return max(MIN_TASKS, math.ceil(n_rows / ROWS_PER_TASK))


def checkpoint_training_rows(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Checkpoint training rows, deterministically partitioned and sorted by `id_columns`.

    MLlib draws bootstrap samples and split candidates by row position. A fixed layout makes the
    model reproducible regardless of input order or task retries.
    """
    partitioned_df = df.repartition(
        get_training_partition_count(df.count()), *id_columns
    ).sortWithinPartitions(*id_columns)
    return materialize(
        partitioned_df
        if columns is None
        else partitioned_df.select(*map(column, columns))
    )


def input_width(df: DataFrame, features: Sequence[str]) -> int:
    """Return the flattened length of the scalar and array `features`, or 0 if `df` is empty."""
    first_row = df.select(F.size(concat_feature_columns(df, features))).first()
    return first_row[0] if first_row else 0


def fit_model(
    estimator: Estimator,
    train: DataFrame,
    features: Sequence[str],
    label: str,
    output: str = "prediction",
) -> PipelineModel:
    """Fit an estimator on numeric and array columns. The model reads them and adds `output`.

    A random forest is returned as a `Forest` stage, which stores its nodes in a DataFrame. With no
    training rows or no features, the model predicts the mean label, if there is one.
    """
    if input_width(train, features) == 0:
        mean_label = train.agg(F.avg(column(label))).first()[0]
        return PipelineModel([ConstantPredictor(output=output, value=mean_label)])
    learner = estimator.copy().setLabelCol("_label").setPredictionCol(output)
    labelled_df = train.withColumn("_label", column(label).cast("double"))
    if isinstance(learner, ForestLearner):
        weight_cols = [learner.getWeightCol()] if learner.isSet("weightCol") else []
        features_col = concat_feature_columns(train, features).alias("features")
        input_df = materialize(labelled_df.select(features_col, "_label", *weight_cols))
        n_rows = input_df.count()
        return PipelineModel(
            [
                fit_forest(
                    learner, _compact_partitions(input_df, n_rows), n_rows, features
                )
            ]
        )
    assembler = AssembleFeatures(columns=list(features))
    fitted_model = learner.fit(assembler.transform(labelled_df).drop(output))
    return PipelineModel(
        [assembler, fitted_model, DropColumns(columns=["features", "rawPrediction"])]
    )


def materialize_model(model: PipelineModel) -> PipelineModel:
    """Materialize the nodes of every forest in `model`, to avoid recomputing them on reuse."""
    for stage in model.stages:
        if isinstance(stage, Forest):
            stage.store()
    return model


def _compact_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """Compact materialized rows into full partitions, in an order set only by the current layout.

    A forest's fits run concurrently, and each incurs a cost for every node in every partition.
    """
    indexed_df = df.withColumn("_order", F.monotonically_increasing_id())
    partitioned_df = indexed_df.repartition(math.ceil(n_rows / ROWS_PER_TASK), "_order")
    return partitioned_df.sortWithinPartitions("_order").drop("_order")
