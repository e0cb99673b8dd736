"""Model size tuning for house price decision trees and gradient-boosted ensembles."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fitloom.features.encoding import OneHotEncode
from fitloom.features.imputation import ImputeNumeric
from fitloom.functions.aggregates import mse
from fitloom.models import selection
from fitloom.models.boosting import Boosting, boost
from fitloom.models.fitting import checkpoint_training_rows
from fitloom.models.frontier import grow_best_first
from fitloom.models.search import holdout_error
from fitloom.models.stopping import EarlyStopping
from fitloom.operators.frames import drop_null_rows
from fitloom.operators.profile import get_low_cardinality_columns
from fitloom.operators.splits import SPLIT, filter_holdout_rows, filter_training_rows
from fitloom.plans.catalog import job
from fitloom.plans.houses.data import (
    NUMERIC_FEATURES,
    PRICE_COLUMN,
    TEXT_FEATURES,
    houses,
    load_labeled_houses,
    build_alignment_stage,
    write_submission,
)
from fitloom.plans.houses.features import ONE_HOT_BELOW
from fitloom.runtime import run_concurrently
from fitloom.sources.outputs import OutputFolder

TREE_FEATURES = ("rooms", "full_bath", "lot_area", "latitude", "longitude")
MAX_LEAF_NODES_GRID = (5, 25, 50, 100, 250, 500)


@job
def house_tree_size_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the maximum leaf count with the lowest validation error and write that `model`.

    A single tree is grown with the largest leaf count and pruned to produce the other candidates.
    The final tree is refit on the training and validation rows combined.
    """
    complete_df = drop_null_rows(
        load_labeled_houses(spark, data_dir, holdout=0.25), TREE_FEATURES
    )
    labeled_df = checkpoint_training_rows(
        complete_df, ["house_id"], [*TREE_FEATURES, PRICE_COLUMN, SPLIT]
    )
    train_df = filter_training_rows(labeled_df)
    valid_df = filter_holdout_rows(labeled_df)
    largest_tree = grow_best_first(
        train_df, TREE_FEATURES, PRICE_COLUMN, max(MAX_LEAF_NODES_GRID)
    )

    def evaluate_candidate(max_leaves: int) -> tuple[tuple, float | None]:
        tree = largest_tree.pruned(max_leaves)
        train_mse = (
            tree.transform(train_df).agg(mse(PRICE_COLUMN, "prediction")).first()[0]
        )
        return (max_leaves, tree.n_leaves, train_mse), holdout_error(
            tree, valid_df, PRICE_COLUMN
        )

    errors = dict(run_concurrently(spark, evaluate_candidate, MAX_LEAF_NODES_GRID))
    best_max_leaves, *_ = selection.lowest(errors)
    final_tree = grow_best_first(
        labeled_df, TREE_FEATURES, PRICE_COLUMN, best_max_leaves
    ).pruned(best_max_leaves)
    OutputFolder(spark, output_dir).write_model("model", final_tree)
    key_schema = "max_leaves int, n_leaves int, train_mse double"
    scores_df = selection.scoreboard(
        errors, key_schema, train_df, valid_df, PRICE_COLUMN
    )
    common_cols = "n_train", "n_valid", "baseline_mae"
    return scores_df.select(
        "max_leaves", *common_cols, "n_leaves", "train_mse", "mae", "is_best"
    )


@job
def house_boosted_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 5,
) -> DataFrame:
    """Train gradient-boosted trees with early stopping and return the validation history.

    Training stops after five rounds without improvement. Writes the preprocessing stages and the
    trees up to the best iteration as `model`, and the test set predictions as `submission`.
    """
    labeled_df = load_labeled_houses(spark, data_dir)
    train_df = checkpoint_training_rows(filter_training_rows(labeled_df), ["house_id"])
    categorical_cols = get_low_cardinality_columns(
        train_df, TEXT_FEATURES, ONE_HOT_BELOW
    )
    stages = [
        build_alignment_stage(train_df),
        ImputeNumeric(NUMERIC_FEATURES),
        OneHotEncode(categorical_cols),
    ]
    preprocessor = Pipeline(stages=stages).fit(train_df)
    ensemble, history_df = boost(
        preprocessor.transform(train_df),
        preprocessor.transform(filter_holdout_rows(labeled_df)),
        [*NUMERIC_FEATURES, *categorical_cols],
        PRICE_COLUMN,
        Boosting(
            1000,
            learning_rate=0.05,
            max_depth=max_depth,
            stopping=EarlyStopping(patience=5),
        ),
    )
    model = PipelineModel([*preprocessor.stages, ensemble])
    with OutputFolder(spark, output_dir).together() as output:
        output.write_model("model", model)
        write_submission(model.transform(houses(spark, data_dir, "test")), output)
    return history_df
