"""Data quality checks on the wine samples, run before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.features.scaling import Standardize
from fitloom.operators.profile import compute_correlation_matrix, describe_columns
from fitloom.operators.splits import SPLIT, split_by_position
from fitloom.operators.validation import (
    ColumnExpectation,
    validate_schema,
    validate_shape,
    verdict,
)
from fitloom.plans.catalog import job
from fitloom.plans.wine.data import ID, MEASURES, QUALITY, read_wine_csv, wine_samples
from fitloom.sources.csv import MALFORMED_LINE_COLUMN
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_with_inferred_schema

# Expected value range for each acidity feature.
EXPECTATIONS = {
    "fixed_acidity": ColumnExpectation(3.7, 15.9),
    "volatile_acidity": ColumnExpectation(0.08, 1.6),
    "citric_acid": ColumnExpectation(0.0, 1.7),
}


@job
def wine_data_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw samples' types and ranges, and the standardised table's shape and nulls.

    Publishes the `report` and an overall `verdict`.
    """
    samples = read_with_inferred_schema(spark, data_dir, "wine_samples")
    with OutputFolder(spark, output_dir).together() as output:
        return _validate_samples(samples, samples.count(), output, text_cells=False)


@job
def validate_wine_files(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Run the `wine_data_validation` checks on laboratory CSV files.

    A line with the wrong field count would shift its values into other columns, so it is written
    to `quarantine` instead and counts against the 'row_count' rule.
    """
    lines = read_wine_csv(spark, csv_path)
    is_well_formed = F.col(MALFORMED_LINE_COLUMN).isNull()
    with OutputFolder(spark, output_dir).together() as output:
        output.write_table(
            "quarantine", lines.filter(~is_well_formed).select(MALFORMED_LINE_COLUMN)
        )
        return _validate_samples(
            lines.filter(is_well_formed), lines.count(), output, text_cells=True
        )


@job
def wine_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the features and quality, to guide feature selection."""
    return compute_correlation_matrix(
        wine_samples(spark, data_dir), [*MEASURES, QUALITY]
    )


@job
def wine_split_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each part of a shuffled 80/20 split, to detect skew."""
    samples = wine_samples(spark, data_dir).select(ID, *MEASURES, QUALITY)
    return describe_columns(
        split_by_position(samples, ID, 0.8), [*MEASURES, QUALITY], by=[SPLIT]
    )


def _validate_samples(
    samples: DataFrame, n_rows: int, output: OutputFolder, text_cells: bool
) -> DataFrame:
    feature_cols = {
        name: F.col(name) if name in samples.columns else F.lit(None)
        for name in MEASURES
    }
    features = samples.select(
        *[feature_cols[name].try_cast("double").alias(name) for name in MEASURES]
    )
    standardized = (
        Standardize(MEASURES, constant="null").fit(features).transform(features)
    )
    check_results = validate_schema(samples, EXPECTATIONS, text_cells).unionByName(
        validate_shape(standardized, n_rows, len(MEASURES))
    )
    report = output.write_table("report", check_results)
    output.write_table("verdict", verdict(report))
    return report
