"""Gaussian naive Bayes, trained with a single aggregation and scored with column expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.features.steps import Step, concat_feature_columns
from fitloom.functions.columns import column, literal, quoted
from fitloom.functions.numbers import argmax, array_sum
from fitloom.operators.profile import MAX_LEVELS
from fitloom.runtime import collect_at_most

# Fraction of the largest feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9


def fit_gaussian_nb(
    train: DataFrame, features: Sequence[str], label: str
) -> "GaussianClasses":
    """Fit a prior and independent Gaussian feature distributions for each class.

    If all features are constant, the returned model has no classes and predicts null.
    """
    empty_model = GaussianClasses(features=list(features), names=[], classes=[])

    def aggregate_features(agg_name: str) -> Column:
        agg_sql = ", ".join(f"double({agg_name}({quoted(name)}))" for name in features)
        return F.expr(f"array({agg_sql})")

    class_stats_df = train.groupBy(column(label).cast("string")).agg(
        F.count("*"), *map(aggregate_features, ("avg", "var_pop", "min", "max"))
    )
    class_stats = sorted(collect_at_most(class_stats_df, MAX_LEVELS, "classes"))
    if not class_stats:
        return empty_model
    class_names, *statistics = zip(*class_stats, strict=True)
    counts, means, variances, minimums, maximums = map(np.array, statistics)
    if np.all(minimums.min(axis=0) == maximums.max(axis=0)):
        return empty_model

    priors = counts / counts.sum()
    total_variances = priors @ (variances + (means - priors @ means) ** 2)
    variances += VARIANCE_SMOOTHING * total_variances.max()
    offsets = np.log(priors) - np.log(variances).sum(axis=1) / 2
    return GaussianClasses(
        features=list(features),
        names=list(class_names),
        classes=[
            {"offset": offset, "means": mean, "variances": variance}
            for offset, mean, variance in zip(
                offsets.tolist(), means.tolist(), variances.tolist(), strict=True
            )
        ],
    )


class GaussianClasses(Step):
    """Add `predicted`, the most probable class as a string, and its posterior `probability`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        classes = literal(
            self.state["classes"],
            "array<struct<offset: double, means: array<double>, variances: array<double>>>",
        )

        def joint_log_likelihood(params: Column) -> Column:
            squared_z_scores = F.transform(
                "_point",
                lambda x, j: F.pow(x - params["means"][j], 2) / params["variances"][j],
            )
            return params["offset"] - array_sum(squared_z_scores) / 2

        relative_probs = F.transform(
            "_scores", lambda s: F.exp(s - F.array_max("_scores"))
        )
        class_names = literal(self.state["names"], "array<string>")
        return (
            df.withColumn("_point", concat_feature_columns(df, self.state["features"]))
            .withColumn("_scores", F.transform(classes, joint_log_likelihood))
            .withColumn("predicted", F.get(class_names, argmax("_scores")))
            .withColumn(
                "probability", F.try_divide(F.lit(1.0), array_sum(relative_probs))
            )
            .drop("_point", "_scores")
        )
