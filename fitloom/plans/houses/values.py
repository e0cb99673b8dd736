"""Linear regression, logistic regression and neural network models of house prices."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.features.encoding import EqualWidthBucketize
from fitloom.features.scaling import Standardize
from fitloom.features.steps import concat_feature_columns
from fitloom.functions.categories import one_hot
from fitloom.functions.columns import literal
from fitloom.functions.numbers import binarize, sigmoid
from fitloom.models import linear
from fitloom.networks.model import FittedNetwork, history
from fitloom.networks.spec import Layer, Network, Training, output_layer
from fitloom.networks.training import train_networks
from fitloom.operators.evaluation import binary_report
from fitloom.operators.frames import drop_null_rows
from fitloom.operators.splits import (
    SPLIT,
    TRAIN,
    filter_holdout_rows,
    filter_training_rows,
)
from fitloom.plans.catalog import job
from fitloom.plans.houses.data import BASIC_FEATURES, PRICE_COLUMN, load_labeled_houses
from fitloom.plans.houses.features import (
    BUCKET_WIDTH,
    COORDINATES,
    LOCATION_CELLS,
    location_cell,
)
from fitloom.runtime import materialize
from fitloom.sources.outputs import OutputFolder

PENALTIES = {
    "plain": linear.NO_PENALTY,
    "ridge": linear.RIDGE,
    "lasso": linear.LASSO,
    "elastic_net": linear.ELASTIC_NET,
}
HIGH_VALUE_FEATURES = ("median_income", "total_rooms")
HIGH_VALUE_THRESHOLD = 0.52
LEARNING_RATES = {"rmsprop": 0.001, "adam": 0.001, "adagrad": 0.1}
VALUE_NETWORK = Network(
    (Layer(20, dropout=0.25, l2=0.04), Layer(12, l2=0.04), output_layer()),
    "squared",
    Training(epochs=15, learning_rate=0.01, batch_size=64, decay=0.9),
)


@job
def house_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS, ridge, lasso and elastic-net price models in one pass and return the coefficients."""
    houses = drop_null_rows(load_labeled_houses(spark, data_dir), BASIC_FEATURES)
    models = linear.fit_linear_regression(
        houses, BASIC_FEATURES, PRICE_COLUMN, penalties=PENALTIES
    )
    coefficients = F.map_from_arrays(
        literal([*BASIC_FEATURES, "intercept"], "array<string>"),
        F.array_append("weights", F.col("intercept")),
    )
    return models.select(
        "model", F.explode(coefficients).alias("term", "coefficient"), "train_rmse"
    )


@job
def house_high_value_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether a house's price is more than one standard deviation above the mean.

    Writes the holdout metrics to `validation`.
    """
    features = HIGH_VALUE_FEATURES
    houses = drop_null_rows(load_labeled_houses(spark, data_dir), features)
    scaler = Standardize([*features, PRICE_COLUMN], sample=True, constant="zero")
    scaled = scaler.fit(filter_training_rows(houses)).transform(houses)
    labeled = scaled.withColumn("is_high", binarize(PRICE_COLUMN, above=1.0))

    model = linear.fit_logistic_regression(
        filter_training_rows(labeled), features, "is_high", c=None
    )
    scored = model.transform(filter_holdout_rows(labeled))
    report = binary_report(
        scored,
        "is_high",
        "prediction",
        threshold=HIGH_VALUE_THRESHOLD,
        roc_thresholds=100,
    )
    OutputFolder(spark, output_dir).write_table("validation", report)
    return scored.select(
        "house_id",
        "is_high",
        F.col("prediction").alias("probability"),
        binarize("prediction", above=HIGH_VALUE_THRESHOLD).alias("predicted"),
    )


@job
def house_optimizer_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Compare the per-epoch convergence of RMSprop, Adam and Adagrad on the high-value classifier.

    The three optimizers share training passes, and one extra pass evaluates every epoch's weights.
    Writes the ROC AUC per optimizer and epoch to `roc`.
    """
    houses = drop_null_rows(load_labeled_houses(spark, data_dir), HIGH_VALUE_FEATURES)
    scaler = Standardize(
        [*HIGH_VALUE_FEATURES, PRICE_COLUMN], sample=True, constant="zero"
    )
    label_and_split = {
        "is_high": binarize(PRICE_COLUMN, above=1.0),
        SPLIT: F.lit(TRAIN),
    }
    train = scaler.fit(houses).transform(houses).withColumns(label_and_split)

    weight_names = ("intercept", "income_weight", "rooms_weight")
    checkpoints = []

    def record_weights(name: str, model: FittedNetwork) -> None:
        *coefficients, intercept = model.kept.tolist()
        named_weights = zip(weight_names, [intercept, *coefficients], strict=True)
        checkpoints.append(
            {"optimizer": name, "epoch": model.epoch, **dict(named_weights)}
        )

    networks = {
        name: Network(
            (output_layer(),), "binary", Training(20, rate, 100, name, zero_start=True)
        )
        for name, rate in LEARNING_RATES.items()
    }
    train_args = (
        train,
        "house_id",
        concat_feature_columns(train, HIGH_VALUE_FEATURES),
        "is_high",
        networks,
    )
    train_networks(*train_args, shards=shards, after_epoch=record_weights)

    fields = ", ".join(
        ["optimizer: string, epoch: int", *(f"{name}: double" for name in weight_names)]
    )
    log_odds = F.expr(
        "intercept + income_weight * median_income + rooms_weight * total_rooms"
    )
    with_weights = train.select(
        "*", F.inline(literal(checkpoints, f"array<struct<{fields}>>"))
    )
    report = binary_report(
        with_weights.withColumn("probability", sigmoid(log_odds)),
        "is_high",
        "probability",
        by=["optimizer", "epoch", *weight_names],
        threshold=HIGH_VALUE_THRESHOLD,
        roc_thresholds=100,
    )
    report = materialize(report)
    OutputFolder(spark, output_dir).write_table(
        "roc", report.select("optimizer", "epoch", "auc")
    )
    counts = "tp + fp + tn + fn AS n", "tp + fn AS n_high"
    metrics = "log_loss", "accuracy", "precision", "recall"
    return report.selectExpr("optimizer", "epoch", *counts, *weight_names, *metrics)


@job
def house_value_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Predict standardized prices from location grid cell, income and population.

    Writes the fitted preprocessing pipeline to `preparation`, the network to `model` and the
    training history to `history`.
    """
    columns = [*COORDINATES, "median_income", "population", PRICE_COLUMN]
    houses = drop_null_rows(load_labeled_houses(spark, data_dir), columns)
    stages = [
        Standardize(columns, sample=True, constant="zero"),
        EqualWidthBucketize(COORDINATES, BUCKET_WIDTH),
    ]
    preprocessor = Pipeline(stages=stages).fit(filter_training_rows(houses))
    encoded_cells = one_hot(location_cell() + 1, LOCATION_CELLS)
    prepared = preprocessor.transform(houses).withColumn("cells", encoded_cells)
    inputs = concat_feature_columns(prepared, ["median_income", "population", "cells"])

    models = train_networks(
        prepared,
        "house_id",
        inputs,
        PRICE_COLUMN,
        {"value": VALUE_NETWORK},
        shards=shards,
    )
    with OutputFolder(spark, output_dir).together() as output:
        output.write_model("preparation", preprocessor)
        models["value"].save(output, "model")
        output.write_table("history", history(spark, models))
    prediction = models["value"].predict(inputs).alias("predicted_z")
    return filter_holdout_rows(prepared).select(
        "house_id", F.col(PRICE_COLUMN).alias("price_z"), prediction
    )
