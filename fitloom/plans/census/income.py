"""Income classifier with learned embeddings. Gender and race are excluded from its features."""

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.features.encoding import OneHotEncode
from fitloom.features.steps import concat_feature_columns
from fitloom.functions.categories import bucketize, hash_bucket, one_hot
from fitloom.functions.numbers import binarize
from fitloom.networks.model import FittedNetwork, history
from fitloom.networks.spec import Embedding, Layer, Network, Training, output_layer
from fitloom.networks.training import train_networks
from fitloom.operators.fairness import build_subgroup_report
from fitloom.operators.frames import filter_by_values
from fitloom.operators.reshape import unpivot_and_cast
from fitloom.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    filter_holdout_rows,
    filter_training_rows,
)
from fitloom.plans.catalog import job
from fitloom.plans.census.records import (
    AGE_BOUNDARIES,
    HASH_BUCKETS,
    load_complete_records,
)
from fitloom.runtime import materialize
from fitloom.sources.outputs import OutputFolder

ONE_HOT_COLUMNS = ("workclass", "education", "relationship")
EMBEDDING_COLUMNS = ("occupation", "native_country")
AUDIT_COLUMNS = ("gender", "race")

_PENALTIES = {"l1": 0.001, "l2": 0.001}
INCOME_NETWORK = Network(
    (Layer(128, **_PENALTIES), Layer(64, **_PENALTIES), output_layer(**_PENALTIES)),
    "binary",
    Training(epochs=10, learning_rate=0.02, optimizer="adagrad", decay=0.85),
    embeddings=(Embedding(dimension=8),) * len(EMBEDDING_COLUMNS),
)


@job
def census_income_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Predict whether each test record has a high income.

    Writes the fitted `preparation` pipeline, the `model`, its training `history` and the
    per-subgroup metrics as `subgroups`.
    """
    records_df, preprocessor, model = _train_income_network(spark, data_dir, shards)
    scored_df = materialize(
        model.with_vectors(filter_holdout_rows(records_df), "inputs", "line_id")
        .select(
            "line_id",
            *AUDIT_COLUMNS,
            "label",
            model.predict("inputs").alias("probability")
        )
        .withColumn("predicted", binarize("probability", above=0.5))
    )
    with OutputFolder(spark, output_dir).together() as output:
        output.write_model("preparation", preprocessor)
        model.save(output, "model")
        output.write_table("history", history(spark, {"income": model}))
        output.write_table(
            "subgroups",
            build_subgroup_report(scored_df, "label", "probability", AUDIT_COLUMNS),
        )
    return scored_df


@job
def category_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return the learned embedding for each occupation and country in the training set.

    `n_records` is the number of training records in the category. Writes this table as
    `categories` and the embeddings per hash bucket as `buckets`. Buckets unseen during training
    have zero vectors.
    """
    records_df, _, model = _train_income_network(spark, data_dir, shards)
    embedding_dfs = [
        model.embedding_table(index).select(F.lit(name).alias("column_name"), "*")
        for index, name in enumerate(EMBEDDING_COLUMNS)
    ]
    output = OutputFolder(spark, output_dir)
    buckets_df = output.write_table(
        "buckets", reduce(DataFrame.unionByName, embedding_dfs)
    )
    categories_df = (
        unpivot_and_cast(filter_training_rows(records_df), EMBEDDING_COLUMNS, "string")
        .groupBy("column_name", F.col("value").alias("category"))
        .agg(F.count("*").alias("n_records"))
        .withColumn("bucket", hash_bucket("category", HASH_BUCKETS))
        .join(buckets_df, ["column_name", "bucket"])
        .select("column_name", "category", "bucket", "n_records", "vector")
    )
    return output.write_table("categories", categories_df)


def with_network_inputs(
    records_df: DataFrame, preprocessor: PipelineModel
) -> DataFrame:
    """Add the network's `inputs` column to complete records, for training or inference."""
    stateless_features = {
        "age": one_hot(bucketize("age", AGE_BOUNDARIES) + 1, len(AGE_BOUNDARIES) + 1),
        "buckets": F.array(
            *[hash_bucket(name, HASH_BUCKETS) for name in EMBEDDING_COLUMNS]
        ),
    }
    encoded_df = preprocessor.transform(records_df).withColumns(stateless_features)
    return encoded_df.withColumn(
        "inputs",
        concat_feature_columns(encoded_df, [*ONE_HOT_COLUMNS, *stateless_features]),
    )


def _train_income_network(
    spark: SparkSession, data_dir: str, shards: int | None
) -> tuple[DataFrame, PipelineModel, FittedNetwork]:
    """Return the records with `inputs`, plus the preprocessor and network fit on the train split."""
    train_test_df = filter_by_values(
        load_complete_records(spark, data_dir), "dataset", [TRAIN, TEST]
    )
    required_cols = [
        "line_id",
        "age",
        *ONE_HOT_COLUMNS,
        *EMBEDDING_COLUMNS,
        *AUDIT_COLUMNS,
        "label",
    ]
    records_df = materialize(
        train_test_df.select(*required_cols, F.col("dataset").alias(SPLIT))
    )
    preprocessor = PipelineModel(
        [OneHotEncode(ONE_HOT_COLUMNS).fit(filter_training_rows(records_df))]
    )
    features_df = with_network_inputs(records_df, preprocessor)
    networks = {"income": INCOME_NETWORK}
    models = train_networks(
        features_df, "line_id", "inputs", "label", networks, shards=shards
    )
    return features_df, preprocessor, models["income"]
