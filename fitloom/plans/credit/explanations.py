"""Global and per-applicant explanations for credit approval models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.explain.attributions import (
    attribution_dependence,
    attribution_summary,
    explain_rows,
    per_feature,
)
from fitloom.explain.dependence import (
    partial_dependence,
    partial_dependence_2d,
    quantile_grid,
)
from fitloom.explain.rules import extract_tree_rules
from fitloom.explain.shapley import kernel_attributions
from fitloom.explain.tree_shapley import tree_attributions
from fitloom.models.fitting import fit_model
from fitloom.models.forests import Forest
from fitloom.models.learners import (
    FULL_DEPTH,
    build_forest_regressor,
    build_tree_regressor,
)
from fitloom.models.linear import LogisticModel
from fitloom.models.trees import Trees
from fitloom.operators.splits import (
    filter_holdout_rows,
    split_random,
    filter_training_rows,
)
from fitloom.plans.catalog import job
from fitloom.plans.credit.data import (
    APPROVED,
    FEATURES,
    ID,
    SCORECARD_INTERCEPT,
    SCORECARD_WEIGHTS,
    load_complete_applications,
    load_labeled_application_splits,
)
from fitloom.runtime import run_concurrently, materialize
from fitloom.sources.outputs import OutputFolder

PREDICTIONS_PER_APPLICANT = 512


@job
def credit_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract decision rules from a shallow approval tree, with training row counts per rule."""
    train_df, _ = load_labeled_application_splits(spark, data_dir, holdout=0.2)
    tree = Trees.of(
        spark,
        fit_model(build_tree_regressor(3), train_df, FEATURES, APPROVED),
        FEATURES,
    )
    n_approved = F.col("label_sum")
    return extract_tree_rules(tree, train_df, APPROVED).select(
        "node_id",
        "feature",
        "threshold",
        "n_rows",
        n_approved.alias("n_approved"),
        (2 * n_approved > F.col("n_rows")).cast("int").alias("predicted"),
        "rule",
    )


@job
def credit_partial_dependence(
    spark: SparkSession, data_dir: str, max_depth: int = FULL_DEPTH
) -> DataFrame:
    """Compute per-feature partial dependence of approval probability for a tree and a forest."""
    train_df, valid_df = load_labeled_application_splits(spark, data_dir, holdout=0.25)
    tree, forest, grid = run_concurrently(
        spark,
        lambda task: task(),
        [
            lambda: fit_model(
                build_tree_regressor(5, min_split=5), train_df, FEATURES, APPROVED
            ),
            lambda: fit_approval_forest(train_df, max_depth),
            lambda: quantile_grid(valid_df, FEATURES),
        ],
    )
    tree_pdp_df, forest_pdp_df = (
        partial_dependence(model, valid_df, FEATURES, grid).select(
            F.lit(name).alias("model"), "*"
        )
        for name, model in (("tree", tree), ("forest", forest))
    )
    return tree_pdp_df.unionByName(forest_pdp_df).withColumnRenamed(
        "mean_prediction", "mean_probability"
    )


@job
def credit_interaction_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's two-way partial dependence on income and years employed."""
    applications_df = load_complete_applications(spark, data_dir)
    grid = quantile_grid(applications_df, ["income", "years_employed"])
    pdp_df = partial_dependence_2d(
        build_scorecard_model(), applications_df, FEATURES, grid
    )
    return pdp_df.toDF("income_index", "years_index", *grid, "mean_probability")


@job
def credit_forest_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = FULL_DEPTH,
) -> DataFrame:
    """Compute exact SHAP values for a random forest's predictions on the holdout applicants.

    Writes the forest, including per-node row counts, as `model`.
    """
    train_df, valid_df = load_labeled_application_splits(spark, data_dir, holdout=0.25)
    forest = Forest.of(spark, fit_approval_forest(train_df, max_depth), FEATURES)
    OutputFolder(spark, output_dir).write_model("model", forest)
    return per_feature(tree_attributions(forest, valid_df, ID)).select(
        ID,
        "feature",
        "feature_value",
        "attribution",
        "base_value",
        F.col("prediction").alias("probability"),
    )


@job
def credit_forest_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = FULL_DEPTH,
) -> DataFrame:
    """Return the top three features by impact on the forest's prediction per holdout applicant.

    Writes a `summary` of all attributions, and the `dependence` of income attributions on home
    ownership.
    """
    train_df, valid_df = load_labeled_application_splits(spark, data_dir, holdout=0.25)
    forest = Forest.of(spark, fit_approval_forest(train_df, max_depth), FEATURES)
    attributions_df = materialize(tree_attributions(forest, valid_df, ID))
    income_attributions_df = per_feature(attributions_df).filter(
        F.col("feature") == "income"
    )
    dependence_df = attribution_dependence(
        income_attributions_df, valid_df, ID, "income", "owns_home"
    )
    with OutputFolder(spark, output_dir).together() as output:
        output.write_table("summary", attribution_summary(attributions_df))
        output.write_table("dependence", dependence_df)
    return explain_rows(attributions_df, ID, k=3)


@job
def model_agnostic_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scorecard's Shapley values for holdout applicants using Kernel SHAP."""
    applications_df = split_random(
        load_complete_applications(spark, data_dir), ID, holdout=0.25
    )
    split_dfs = filter_holdout_rows(applications_df), filter_training_rows(
        applications_df
    )
    attributions_df = kernel_attributions(
        build_scorecard_model(), *split_dfs, ID, FEATURES, PREDICTIONS_PER_APPLICANT
    )
    return per_feature(attributions_df).select(
        ID,
        "feature",
        "attribution",
        "base_value",
        F.col("prediction").alias("probability"),
    )


def fit_approval_forest(train_df: DataFrame, max_depth: int) -> PipelineModel:
    """Fit a 100-tree random forest whose `prediction` is the approval probability.

    With 0/1 labels, the regressor's variance criterion is equivalent to Gini impurity.
    """
    forest = build_forest_regressor(100, max_depth, features_per_split="sqrt")
    return fit_model(forest, train_df, FEATURES, APPROVED)


def build_scorecard_model() -> LogisticModel:
    return LogisticModel(intercept=SCORECARD_INTERCEPT, weights=SCORECARD_WEIGHTS)
