"""Column definitions and I/O helpers for labeled and unlabeled house data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.features.steps import AlignColumns
from fitloom.operators.frames import drop_null_rows, select_features
from fitloom.operators.splits import split_random
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table

PRICE_COLUMN = "sale_price"
BASIC_FEATURES = (
    "lot_area",
    "year_built",
    "first_flr_sf",
    "second_flr_sf",
    "full_bath",
    "bedrooms",
    "rooms",
)
NUMERIC_FEATURES = (
    *BASIC_FEATURES,
    "overall_grade",
    "lot_frontage",
    "garage_year",
    "basement_sf",
    "latitude",
    "longitude",
    "median_income",
    "population",
    "total_rooms",
)
TEXT_FEATURES = (
    "neighborhood",
    "builder",
    "zoning",
    "house_style",
    "roof",
    "exterior",
    "kitchen_grade",
    "garage_type",
)
FEATURES = (*NUMERIC_FEATURES, *TEXT_FEATURES)


def houses(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Load the houses table, optionally filtered to the 'train' or 'test' dataset."""
    houses_df = read_table(spark, data_dir, "houses")
    return (
        houses_df if dataset is None else houses_df.filter(F.col("dataset") == dataset)
    )


def load_labeled_houses(
    spark: SparkSession, data_dir: str, holdout: float = 0.2
) -> DataFrame:
    """Load the training houses that have a sale price and add a train/validation `split` column."""
    labeled_df = drop_null_rows(houses(spark, data_dir, "train"), [PRICE_COLUMN])
    return split_random(labeled_df, "house_id", holdout)


def build_alignment_stage(train_df: DataFrame) -> AlignColumns:
    """Build the first stage of a saved pipeline, which aligns input to the training schema."""
    return AlignColumns(layout=train_df.schema.toNullable().toDDL())


def write_submission(
    scored_df: DataFrame, output: OutputFolder, name: str = "submission"
) -> DataFrame:
    """Write the ID and predicted price of each scored house as CSV."""
    submission_df = select_features(
        scored_df, ["house_id", "prediction"], rename={"prediction": PRICE_COLUMN}
    )
    return output.write_csv(name, submission_df)
