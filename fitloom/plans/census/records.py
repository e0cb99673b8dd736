"""Parsing and feature encoding for census records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.categories import bucketize, hash_bucket, vocabulary_encode
from fitloom.functions.numbers import binarize
from fitloom.plans.catalog import job
from fitloom.runtime import run_concurrently, materialize
from fitloom.sources.lines import parse_lines, read_lines
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table

# Fields are listed in the order they appear in each line.
RECORD_SCHEMA = """
    age bigint, workclass string, fnlwgt bigint, education string, education_num bigint,
    marital_status string, occupation string, relationship string, race string, gender string,
    capital_gain bigint, capital_loss bigint, hours_per_week bigint, native_country string,
    income_bracket string"""
HIGH_INCOME = ">50K"

# Stateless encoding settings: age bucket lower bounds, vocabularies and the hash bucket count.
AGE_BOUNDARIES = (18, 25, 30, 35, 40, 45, 50, 55, 60, 65)
GENDERS = ("Female", "Male")
RELATIONSHIPS = (
    "Husband",
    "Not-in-family",
    "Wife",
    "Own-child",
    "Unmarried",
    "Other-relative",
)
HASH_BUCKETS = 1000

_PROVENANCE_COLUMNS = ("file_name", "line_no", "raw_line")


def load_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed records that have no missing values."""
    return _filter_complete_records(
        _parse_records(read_table(spark, data_dir, "census_lines"))
    )


@job
def census_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the census lines and return each record with its parse status.

    Writes complete records to `train` and `test`, and malformed lines to `quarantine`.
    """
    return _ingest_records(
        read_table(spark, data_dir, "census_lines"), OutputFolder(spark, output_dir)
    )


@job
def ingest_census_files(
    spark: SparkSession,
    train_path: str,
    output_dir: str | None = None,
    test_path: str | None = None,
) -> DataFrame:
    """Run `census_ingest` on the text files in `train_path` and, if given, `test_path`."""
    lines_df = read_lines(spark, train_path, *([test_path] if test_path else []))
    dataset = F.when(F.col("source") == 0, "train").otherwise("test")
    tagged_df = lines_df.withColumn("dataset", dataset).drop("source")
    return _ingest_records(tagged_df, OutputFolder(spark, output_dir))


@job
def census_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete records with stateless transforms to avoid training-serving skew."""
    return load_complete_records(spark, data_dir).select(
        "line_id",
        bucketize("age", AGE_BOUNDARIES).alias("age_bucket"),
        vocabulary_encode("gender", GENDERS).alias("gender_flags"),
        vocabulary_encode("relationship", RELATIONSHIPS).alias("relationship_flags"),
        "occupation",
        "native_country",
        hash_bucket("occupation", HASH_BUCKETS).alias("occupation_bucket"),
        hash_bucket("native_country", HASH_BUCKETS).alias("country_bucket"),
    )


def _parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse lines into fields, `status` and `label`, skipping blank lines and test file headers."""
    is_test_header = (F.col("dataset") == "test") & (F.col("line_no") == 1)
    income_bracket = F.col("income_bracket")
    label = F.when(
        income_bracket.isNotNull(), binarize(income_bracket, equals=HIGH_INCOME)
    )
    return parse_lines(
        lines_df.filter(~is_test_header), "raw_line", RECORD_SCHEMA
    ).withColumn("label", label)


def _filter_complete_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("status") == "ok").drop(
        "status", *_PROVENANCE_COLUMNS
    )


def _ingest_records(lines_df: DataFrame, output: OutputFolder) -> DataFrame:
    parsed_df = materialize(_parse_records(lines_df))
    malformed_df = parsed_df.filter(F.col("status").startswith("bad_"))
    tables = {
        "quarantine": malformed_df.select(
            *_PROVENANCE_COLUMNS, F.col("status").alias("reason")
        ),
        "train": _filter_complete_records(parsed_df).filter(
            F.col("dataset") == "train"
        ),
        "test": _filter_complete_records(parsed_df).filter(F.col("dataset") == "test"),
    }
    with output.together():
        run_concurrently(
            output.spark, lambda name: output.write_table(name, tables[name]), tables
        )
    return parsed_df.drop(*_PROVENANCE_COLUMNS)
