"""Pretraining data pipeline that converts raw documents to token IDs.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages but the last return the `documents` schema.
Every stage processes long texts without truncation and passes other columns through. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.columns import column
from fitloom.llm.bpe import BpeTokenizer
from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.language_id import filter_by_language_score, train_language_model
from fitloom.llm.line_dedup import remove_repeated_lines
from fitloom.llm.simhash import drop_near_duplicates
from fitloom.llm.tables import read_table
from fitloom.runtime import materialize_as_parquet


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no majority language, null text or no letters.

    The language model is trained on rows with a `lang` label. If there are none, only documents
    with null text or no letters are dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, drop documents left blank and recompute `n_chars`.

    Texts that were already null or blank are left unchanged.
    """
    removed_count_col = "_" + max(docs.columns, key=len)
    deduped_df = remove_repeated_lines(docs, count_col=removed_count_col)
    filtered_df = deduped_df.filter(
        (column(removed_count_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(removed_count_col)
    return filtered_df.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID per near-duplicate group. Blank texts form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and the round-trip check `lossless`.

    Null texts produce no tokens. Existing columns with these names are overwritten.
    """
    tokenizer = BpeTokenizer(spark)
    encoded_df = docs.withColumn("token_ids", tokenizer.encode("text"))
    lossless = tokenizer.decode("token_ids") == F.coalesce("text", F.lit(""))
    n_tokens = F.size("token_ids").cast("long")
    return encoded_df.withColumns({"n_tokens": n_tokens, "lossless": lossless}).drop(
        "text"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
