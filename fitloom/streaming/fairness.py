"""Fairness monitoring for a live credit approval policy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.aggregates import confusion_counts
from fitloom.functions.dates import to_period
from fitloom.functions.numbers import is_finite
from fitloom.operators.fairness import compute_fairness_rates, apply_group_thresholds
from fitloom.plans.catalog import job
from fitloom.plans.credit.data import (
    APPROVED,
    DEFAULT_THRESHOLD,
    GROUP,
    GROUP_THRESHOLDS,
)
from fitloom.runtime import create_local_dataframe
from fitloom.sources.outputs import OutputFolder
from fitloom.streaming.feeds import (
    FILES_PER_BATCH,
    process_available_batches,
    read_feed_stream,
)


@job
def update_fairness_report(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply the group thresholds to new applications and publish the weekly `report`.

    The streaming state is only four confusion matrix counts per week and group, so no watermark
    is needed and late data is never dropped.
    """
    is_valid = (
        F.col(GROUP).isin(0, 1) & F.col(APPROVED).isin(0, 1) & is_finite("bureau_score")
    )
    predicted_approval = apply_group_thresholds(
        "bureau_score", GROUP, GROUP_THRESHOLDS, DEFAULT_THRESHOLD
    )
    counts = (
        read_feed_stream(spark, feed_dir, "credit_applications", files_per_batch)
        .filter(is_valid)
        .groupBy(to_period("applied_at", "week").alias("week_start"), GROUP)
        .agg(*confusion_counts(APPROVED, predicted_approval))
    )
    output = OutputFolder(spark, output_dir)
    process_available_batches(
        counts,
        lambda totals: output.write_table("report", _build_weekly_report(totals)),
        output,
        "report",
        mode="complete",
    )
    if output.latest("report") is None:
        return _build_weekly_report(
            create_local_dataframe(spark, [], counts.schema.toDDL())
        )
    return output.read_table("report")


def _build_weekly_report(counts: DataFrame) -> DataFrame:
    approvals = F.col("tp") + F.col("fp")
    rates = compute_fairness_rates(
        F.sum(approvals).over(Window.partitionBy("week_start"))
    )
    return counts.select(
        "week_start",
        GROUP,
        (approvals + F.col("tn") + F.col("fn")).alias("n"),
        approvals.alias("approvals"),
        *[rate.alias(name) for name, rate in rates.items()],
    )
