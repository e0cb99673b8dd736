"""Model selection for predicting the panel's wine quality score."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.features.imputation import ImputeNumeric
from fitloom.models.fitting import checkpoint_training_rows
from fitloom.models.learners import (
    FULL_DEPTH,
    build_boosted_regressor,
    build_forest_regressor,
)
from fitloom.models.search import Search, fold_sides
from fitloom.models.selection import (
    cross_validate,
    lowest,
    mean_errors,
    pipeline_candidate,
)
from fitloom.operators.splits import assign_folds
from fitloom.plans.catalog import job
from fitloom.plans.wine.data import ID, MEASURES, QUALITY, wine_samples
from fitloom.runtime import create_local_dataframe
from fitloom.sources.outputs import OutputFolder

N_FOLDS = 3


@job
def wine_model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = FULL_DEPTH,
    boosted_trees: int = 25,
) -> DataFrame:
    """Select among linear, random forest and boosted tree models by three-fold cross-validation.

    Missing features are imputed separately within each fold. Returns out-of-fold predictions for
    every labelled sample, and publishes each model's per-fold and mean MAE as `errors`.
    """
    estimators = {
        "linear": LinearRegression(solver="normal", maxIter=1000, tol=1e-12),
        "forest": build_forest_regressor(100, max_depth),
        "boosted": build_boosted_regressor(boosted_trees, max_depth=3, min_split=20),
    }
    candidates = {
        name: pipeline_candidate(ImputeNumeric(MEASURES), estimator, MEASURES, QUALITY)
        for name, estimator in estimators.items()
    }
    labeled_df = (
        wine_samples(spark, data_dir)
        .dropna(subset=QUALITY)
        .select(ID, *MEASURES, QUALITY)
    )
    folds_df = checkpoint_training_rows(assign_folds(labeled_df, [ID], N_FOLDS), [ID])
    if folds_df.count() < N_FOLDS:
        folds_df = folds_df.limit(0)
    output = OutputFolder(spark, output_dir)
    search = Search(
        fold_sides(folds_df, N_FOLDS), ID, QUALITY, output, [max_depth, boosted_trees]
    )
    errors, predictions = cross_validate(candidates, search)

    mean_mae = mean_errors(errors)
    scores = [
        (name, *fold, mean_mae[name])
        for name in errors
        for fold in enumerate(errors[name])
    ]
    report = create_local_dataframe(
        spark, scores, "model string, fold int, mae double, mean_mae double"
    )
    output.write_table("errors", report)
    return predictions.withColumn("best_model", F.lit(lowest(mean_mae)))
