"""Neural networks that predict wine quality ratings."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.features.encoding import OneHotEncode
from fitloom.features.scaling import Standardize
from fitloom.features.steps import concat_feature_columns
from fitloom.models.stopping import EarlyStopping, training_summary
from fitloom.networks.model import history
from fitloom.networks.spec import Layer, Network, Training, output_layer
from fitloom.networks.training import train_networks
from fitloom.operators.splits import (
    filter_holdout_rows,
    split_grouped,
    split_random,
    filter_training_rows,
)
from fitloom.plans.catalog import job
from fitloom.plans.wine.data import ID, MEASURES, QUALITY, STYLE, measured_samples
from fitloom.sources.outputs import OutputFolder

# Input features and hidden layer widths for each model, in order of increasing capacity.
MODEL_VARIANTS = {
    1: (("alcohol",), ()),
    2: (("alcohol", "volatile_acidity"), ()),
    3: (("alcohol", "volatile_acidity"), (2,)),
    4: (("alcohol", "volatile_acidity", "chlorides", "density"), (4,)),
    5: (MEASURES, (11, 11, 11)),
}
VARIANT_TRAINING_CONFIG = Training(
    epochs=20, learning_rate=0.01, batch_size=50, decay=0.92
)
GROUPED_NETWORK = Network(
    (
        *[Layer(units, batch_norm=True, dropout=0.3) for units in (128, 64)],
        output_layer(),
    ),
    "absolute",
    Training(
        epochs=50,
        learning_rate=0.003,
        decay=0.9,
        stopping=EarlyStopping(5, min_delta=0.001),
    ),
)


@job
def wine_network_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Compare five quality models of increasing capacity, trained in shared passes over the data.

    Writes the training history to `history`.
    """
    samples = split_random(
        measured_samples(spark, data_dir, [QUALITY]), ID, holdout=0.2
    )
    train = filter_training_rows(samples)
    scaled = Standardize(MEASURES).fit(train).transform(samples)
    networks = {
        str(variant_id): Network(
            (*map(Layer, widths), output_layer()),
            "squared",
            VARIANT_TRAINING_CONFIG,
            inputs=tuple(map(MEASURES.index, features)),
        )
        for variant_id, (features, widths) in MODEL_VARIANTS.items()
    }
    models = train_networks(
        scaled,
        ID,
        concat_feature_columns(scaled, MEASURES),
        QUALITY,
        networks,
        shards=shards,
    )
    epoch_metrics = OutputFolder(spark, output_dir).write_table(
        "history", history(spark, models)
    )
    return training_summary(epoch_metrics, by=["model", "n_train", "n_valid"]).select(
        F.col("model").cast("int"),
        "n_train",
        "n_valid",
        train.agg(F.var_pop(QUALITY)).scalar().alias("baseline_mse"),
        F.col("final_train_loss").alias("train_mse"),
        F.col("final_valid_loss").alias("valid_mse"),
    )


@job
def wine_grouped_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Predict wine quality for held-out wineries, using a grouped train/validation split.

    Writes the fitted preprocessing pipeline to `preparation`, the network to `model` and the
    training history to `history`.
    """
    labeled = measured_samples(spark, data_dir, ["winery", STYLE, QUALITY])
    samples = split_grouped(labeled, "winery").withColumn(
        "scaled_quality", F.col(QUALITY) / 10
    )
    stages = [Standardize(MEASURES), OneHotEncode([STYLE])]
    preprocessor = Pipeline(stages=stages).fit(filter_training_rows(samples))
    prepared = preprocessor.transform(samples)
    inputs = concat_feature_columns(prepared, [*MEASURES, STYLE])
    networks = {"quality": GROUPED_NETWORK}
    models = train_networks(
        prepared, ID, inputs, "scaled_quality", networks, shards=shards
    )

    with OutputFolder(spark, output_dir).together() as output:
        output.write_model("preparation", preprocessor)
        models["quality"].save(output, "model")
        output.write_table("history", history(spark, models))
    prediction = models["quality"].predict(inputs).alias("prediction")
    return filter_holdout_rows(prepared).select(
        ID, "winery", "scaled_quality", prediction
    )
