"""Streaming inference on incoming comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.text import TextClassifier
from fitloom.plans.catalog import job
from fitloom.plans.comments.toxicity import ID, TEXT
from fitloom.sources.outputs import OutputFolder
from fitloom.streaming.feeds import (
    FILES_PER_BATCH,
    process_available_batches,
    read_feed_stream,
)
from fitloom.streaming.tables import PeriodPartitionedTable

SCORES_SCHEMA = """
    comment_id bigint, posted_at timestamp_ntz, n_known bigint, probability double, predicted int"""


@job
def score_new_comments(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score new comments with the `model` in `output_dir` and append them to the `scores` table.

    A duplicate has the same `posted_at` as its original, so each batch is deduplicated against the
    IDs stored for its time range. This handles arbitrarily late data without unbounded state.
    """
    output = OutputFolder(spark, output_dir)
    model = TextClassifier.load(spark, output.require("model"))
    scores = PeriodPartitionedTable(output, "scores", SCORES_SCHEMA, "posted_at")

    def score_batch(batch: DataFrame) -> None:
        bounds = batch.agg(
            *(agg_fn("posted_at").cast("string") for agg_fn in (F.min, F.max))
        ).first()
        in_batch_range = F.col("posted_at").between(
            *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        )
        existing_scores = scores.read(scores.periods_of(batch)).filter(in_batch_range)
        new_comments = (
            batch.select(ID, "posted_at", TEXT)
            .distinct()
            .join(existing_scores, ID, "left_anti")
        )
        scores.append(model.classify(new_comments, ID, TEXT, keep=["posted_at"]))

    stream = read_feed_stream(spark, feed_dir, "forum_comments", files_per_batch)
    process_available_batches(stream, score_batch, output, scores.name)
    return scores.read()
