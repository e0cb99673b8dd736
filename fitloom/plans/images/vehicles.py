"""Filtering, augmentation and classification of car and truck images."""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.features.scaling import MinMaxScale
from fitloom.functions.numbers import binarize
from fitloom.images import filters, tables
from fitloom.images.bases import StoredBase, extract_features, pretrain_filter_bank
from fitloom.networks.model import history
from fitloom.networks.spec import Layer, Network, Training, output_layer
from fitloom.networks.training import train_networks
from fitloom.operators.splits import (
    SPLIT,
    TRAIN,
    VALID,
    filter_holdout_rows,
    filter_training_rows,
)
from fitloom.plans.catalog import job
from fitloom.plans.images.folders import intact_images
from fitloom.runtime import materialize, ensure_parallelism
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table

CLASSES = ["car", "truck"]
FEATURE_MAP_STEPS = (
    filters.to_grey,
    partial(filters.resize, height=400, width=400),
    partial(filters.convolve, kernel=filters.KERNELS["emboss"]),
    filters.relu,
    partial(filters.max_pool, window=2),
)
BASE_LAYERS = 5
BASE_FILE = "filters.npz"
VEHICLE_HEAD = Network(
    (Layer(8, dropout=0.2), output_layer()),
    "binary",
    Training(epochs=20, learning_rate=0.003, batch_size=32, decay=0.95),
)


def load_vehicle_images(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Load the uncorrupted vehicle images in the given splits. `label` is 1 for trucks."""
    return ensure_parallelism(
        intact_images(spark, data_dir, "vehicles", list(splits), CLASSES)
    )


@job
def image_feature_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and summarize an edge feature map per image using convolution, ReLU and max pooling.

    Writes `feature_maps`, with each map serialized as one binary value of little-endian float32s in
    row-major order. Parquet writes this much faster than a 40,000-element array.
    """

    def extract_feature_map(image: np.ndarray) -> dict[str, object]:
        feature_map = tables.apply_steps(image, FEATURE_MAP_STEPS)[:, :, 0]
        return {
            "map_max": feature_map.max(),
            "row_means": feature_map.mean(axis=1),
            "column_means": feature_map.mean(axis=0),
            "feature_map": feature_map.astype("<f4").tobytes(),
        }

    feature_maps = tables.map_images(
        load_vehicle_images(spark, data_dir, TRAIN, VALID).drop(SPLIT, "label"),
        extract_feature_map,
        "map_max double, row_means array<double>, column_means array<double>, feature_map binary",
    )
    return (
        OutputFolder(spark, output_dir)
        .write_table("feature_maps", feature_maps)
        .drop("feature_map")
    )


@job
def image_kernel_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply four standard kernels to each image and return half-size feature maps as `pixel_rows`."""
    vehicles = materialize(load_vehicle_images(spark, data_dir, TRAIN, VALID))
    feature_maps = [
        tables.transform_images(
            vehicles,
            filters.to_grey,
            partial(filters.convolve, kernel=kernel),
            filters.relu,
            filters.max_pool,
        ).withColumn("kernel", F.lit(name))
        for name, kernel in filters.KERNELS.items()
    ]
    return reduce(DataFrame.unionByName, feature_maps).select(
        "image_id", "kernel", "height", "width", tables.pixel_rows().alias("pixel_rows")
    )


@job
def image_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one deterministic augmentation of each training image, with its sampled parameters."""
    vehicles = load_vehicle_images(spark, data_dir, TRAIN)
    augmented = tables.augment_images(vehicles, tables.augmentation_draws("image_id"))
    return augmented.select("image_id", *tables.SHAPE, *tables.AUGMENTATION, "pixels")


@job
def pretrained_image_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract image features with a frozen convolutional base and write them to `features`.

    The base's weights are loaded from the `base_filters` table.
    """
    base = StoredBase.from_table(
        read_table(spark, data_dir, "base_filters"), BASE_LAYERS
    )
    vehicles = load_vehicle_images(spark, data_dir, TRAIN, VALID)
    return OutputFolder(spark, output_dir).write_table(
        "features", extract_features(vehicles, base)
    )


@job
def vehicle_image_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    augmented_copies: int = 3,
    shards: int | None = None,
) -> DataFrame:
    """Classify images as cars or trucks by training a small head on a frozen convolutional base.

    Because the base is frozen, features are extracted once per augmented copy, not once per epoch.
    Writes the base to `base`, the fitted feature scaler to `preparation`, the head to `model` and
    the training history to `history`.
    """
    train = load_vehicle_images(spark, data_dir, TRAIN)
    base = pretrain_filter_bank(train)
    copies = train.withColumn("copy", F.explode(F.lit(list(range(augmented_copies)))))
    augmentation_params = tables.augmentation_draws("image_id", "copy")
    train_features = extract_features(copies.withColumns(augmentation_params), base)
    valid_features = extract_features(load_vehicle_images(spark, data_dir, VALID), base)
    features = materialize(
        train_features.unionByName(valid_features, allowMissingColumns=True)
    )
    scaler = MinMaxScale("features").fit(filter_training_rows(features))
    scaled = scaler.transform(features)

    copy_id = F.struct("image_id", "copy")
    models = train_networks(
        scaled, copy_id, "features", "label", {"head": VEHICLE_HEAD}, shards=shards
    )
    with OutputFolder(spark, output_dir).together() as output:
        output.write_file("base", BASE_FILE, base.to_bytes())
        output.write_model("preparation", scaler)
        models["head"].save(output, "model")
        output.write_table("history", history(spark, models))
    probability = models["head"].predict("features").alias("probability")
    scored = filter_holdout_rows(scaled).select("image_id", "label", probability)
    return scored.withColumn("predicted", binarize("probability", above=0.5))
