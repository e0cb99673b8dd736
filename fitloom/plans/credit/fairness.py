"""Overall and per-group evaluation of approval scores and policies."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.fitting import fit_model
from fitloom.models.learners import build_tree_regressor
from fitloom.operators.evaluation import threshold_metrics
from fitloom.operators.fairness import (
    build_fairness_report,
    apply_group_thresholds,
    build_subgroup_report,
)
from fitloom.operators.reshape import unpivot
from fitloom.plans.catalog import job
from fitloom.plans.credit.data import (
    APPROVED,
    DEFAULT_THRESHOLD,
    FEATURES,
    GROUP,
    GROUP_THRESHOLDS,
    load_labeled_application_splits,
    load_bureau_scored_applications,
)
from fitloom.runtime import run_concurrently

AUDIT_COLUMNS = (GROUP, "children", "owns_car", "owns_home")


@job
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for bureau score thresholds from 0 to 1 in steps of 0.01."""
    thresholds = [percent / 100 for percent in range(101)]
    scored_df = load_bureau_scored_applications(spark, data_dir)
    metrics_df = threshold_metrics(scored_df, APPROVED, "bureau_score", thresholds)
    return metrics_df.drop("threshold").withColumnRenamed(
        "threshold_index", "threshold_pct"
    )


@job
def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bureau score's performance across applicant subgroups."""
    return build_subgroup_report(
        load_bureau_scored_applications(spark, data_dir),
        APPROVED,
        "bureau_score",
        AUDIT_COLUMNS,
    )


@job
def credit_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit three policies: a baseline tree, a group-unaware tree, and per-group thresholds."""
    train_df, valid_df = load_labeled_application_splits(spark, data_dir, holdout=0.2)
    feature_sets = {
        "aware": FEATURES,
        "blind": [name for name in FEATURES if name != GROUP],
    }
    trees = run_concurrently(
        spark,
        lambda name: fit_model(
            build_tree_regressor(3), train_df, feature_sets[name], APPROVED, output=name
        ),
        feature_sets,
    )
    policies = {
        "baseline": F.col("aware") > 0.5,
        "unaware": F.col("blind") > 0.5,
        "thresholds": apply_group_thresholds(
            "blind", GROUP, GROUP_THRESHOLDS, DEFAULT_THRESHOLD
        ),
    }
    scored_df = PipelineModel(trees).transform(valid_df)
    decisions_df = unpivot(scored_df, [GROUP, APPROVED], policies, "policy", "approves")
    return build_fairness_report(
        decisions_df, APPROVED, "approves", GROUP, by=["policy"]
    )
