"""Schemas of the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its own schema, keeping wider types and extra columns."""
    if name not in SCHEMAS:
        raise ValueError(f"{name!r} is not one of the corpus tables {sorted(SCHEMAS)}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
