"""Group fairness metrics for model scores and decisions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.aggregates import confusion_counts
from fitloom.functions.columns import ColumnOrName, column
from fitloom.functions.numbers import percentage
from fitloom.operators.evaluation import binary_report
from fitloom.operators.reshape import unpivot
from fitloom.runtime import create_local_dataframe

OVERALL_GROUP = "all"
UNKNOWN_GROUP = "missing"


def apply_group_thresholds(
    score: ColumnOrName,
    group: ColumnOrName,
    thresholds: Mapping[object, float],
    default: float | None = None,
) -> Column:
    """Return whether the score is strictly above its group's threshold (`default` if unlisted)."""
    threshold = F.lit(default).cast("double")
    for group_value, group_threshold in thresholds.items():
        threshold = F.when(column(group) == group_value, group_threshold).otherwise(
            threshold
        )
    return column(score) > threshold


def compute_fairness_rates(total_approvals: Column) -> dict[str, Column]:
    """Return percentage expressions for demographic parity, equal accuracy and equal opportunity.

    They use the tp, fp, tn and fn columns and the total approvals across all groups.
    """
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    return {
        "approval_share": percentage(tp + fp, total_approvals),
        "accuracy": percentage(tp + tn, tp + fp + tn + fn),
        "true_positive_rate": percentage(tp, tp + fn),
    }


def build_fairness_report(
    decisions_df: DataFrame,
    label: str,
    prediction: str,
    group: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts and fairness rates per `subgroup`.

    `subgroup` is the group value cast to string, or 'all' for the overall total.
    """
    is_total = F.grouping("_group") == 1
    counts_df = (
        decisions_df.withColumn("_group", _format_group_name(group))
        .groupingSets([[*by, "_group"], list(by)], *by, "_group")
        .agg(
            is_total.alias("_is_total"),
            F.count("*").alias("n"),
            F.count_if(column(label) == 1).alias("positives"),
            *confusion_counts(label, prediction),
        )
    )
    total_approvals = F.when(F.col("_is_total"), F.col("tp") + F.col("fp"))
    return (
        counts_df.withColumns(
            compute_fairness_rates(F.max(total_approvals).over(Window.partitionBy(*by)))
        )
        .withColumn("_group", F.coalesce("_group", F.lit(OVERALL_GROUP)))
        .withColumnRenamed("_group", "subgroup")
        .drop("_is_total")
    )


def build_subgroup_report(
    scored_df: DataFrame, label: str, score: str, categories: Sequence[str]
) -> DataFrame:
    """Compute `binary_report` per (`category`, `subgroup`) and overall, in a single pass."""
    group_exprs = {
        OVERALL_GROUP: F.lit(OVERALL_GROUP),
        **{name: _format_group_name(name) for name in categories},
    }
    long_df = unpivot(scored_df, [label, score], group_exprs, "category", "subgroup")
    overall_df = create_local_dataframe(
        scored_df.sparkSession,
        [(OVERALL_GROUP, OVERALL_GROUP)],
        "category string, subgroup string",
    )
    return binary_report(
        long_df, label, score, by=overall_df.columns, expected=overall_df
    )


def _format_group_name(group: str) -> Column:
    return F.coalesce(column(group).cast("string"), F.lit(UNKNOWN_GROUP))
