"""Loaders for the credit applications used in model training and score evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.fitting import checkpoint_training_rows
from fitloom.operators.frames import drop_null_rows, filter_by_values
from fitloom.operators.splits import (
    filter_holdout_rows,
    split_random,
    filter_training_rows,
)
from fitloom.sources.tables import read_table

ID = "application_id"
GROUP = "applicant_group"
APPROVED = "approved"
FEATURES = (
    GROUP,
    "children",
    "income",
    "owns_car",
    "owns_home",
    "years_employed",
    "open_loans",
)

# Decision thresholds intended to equalize approvals: low for group 0, high for all other groups.
GROUP_THRESHOLDS = {0: 0.11}
DEFAULT_THRESHOLD = 0.99

# Manually chosen logistic scorecard coefficients, in log-odds of approval per unit of each feature.
SCORECARD_INTERCEPT = -6.0
SCORECARD_WEIGHTS = {
    "applicant_group": 1.5,
    "children": -0.1,
    "income": 0.00008,
    "owns_car": 0.5,
    "owns_home": 1.0,
    "years_employed": 0.05,
    "open_loans": -0.3,
}


def load_complete_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the applications that have no missing features."""
    return drop_null_rows(read_table(spark, data_dir, "credit_applications"), FEATURES)


def load_labeled_application_splits(
    spark: SparkSession, data_dir: str, holdout: float
) -> tuple[DataFrame, DataFrame]:
    """Load complete, labeled applications and split them into training and validation sets."""
    labeled_df = filter_by_values(
        load_complete_applications(spark, data_dir), APPROVED, [0, 1]
    )
    split_df = split_random(labeled_df.select(ID, *FEATURES, APPROVED), ID, holdout)
    return checkpoint_training_rows(
        filter_training_rows(split_df), [ID]
    ), filter_holdout_rows(split_df)


def load_bureau_scored_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labeled applications that have a `bureau_score` between 0 and 1."""
    labeled_df = filter_by_values(
        read_table(spark, data_dir, "credit_applications"), APPROVED, [0, 1]
    )
    return labeled_df.filter(F.col("bureau_score").between(0.0, 1.0))
