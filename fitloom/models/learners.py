"""Factories for MLlib's tree estimators, configured with conventional hyperparameters.

For a binary 0/1 label the regressors also work as classifiers: variance is half the Gini impurity,
so the splits are the same, and the prediction is the probability of class 1. Prefer them when that
probability matters, since MLlib's classifiers merge sibling leaves that predict the same class.
"""

import math

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

# MLlib's maximum depth. At this depth, tree size scales with the number of training rows.
FULL_DEPTH = 30
# Up to this depth, a forest is small enough to send to the tasks at every level of training.
COMPACT_DEPTH = 8
DEFAULT_MAX_BINS = 32
# Maximum number of classes that MLlib's classifiers infer from a label column.
MAX_CLASSES = 100


def build_tree_regressor(
    max_depth: int, min_split: int = 2, bins: int = 256, seed: int = 0
) -> DecisionTreeRegressor:
    """Build a squared-error decision tree that only splits nodes with at least `min_split` rows."""
    return DecisionTreeRegressor(**_growth(max_depth, min_split, bins, seed))


def build_tree_classifier(
    max_depth: int, min_split: int = 2, bins: int = 256, seed: int = 0
) -> DecisionTreeClassifier:
    """Build a Gini decision tree for zero-indexed class labels."""
    return DecisionTreeClassifier(**_growth(max_depth, min_split, bins, seed))


def build_forest_regressor(
    n_trees: int = 100,
    max_depth: int = FULL_DEPTH,
    min_split: int = 2,
    features_per_split: str = "onethird",
    bins: int = DEFAULT_MAX_BINS,
    seed: int = 0,
) -> RandomForestRegressor:
    """Build a random forest that averages squared-error trees trained on bootstrap samples.

    Deep forests cache each row's node IDs to avoid sending all trees to the tasks at every level.
    """
    return RandomForestRegressor(
        numTrees=n_trees,
        featureSubsetStrategy=features_per_split,
        cacheNodeIds=max_depth > COMPACT_DEPTH,
        **_growth(max_depth, min_split, bins, seed),
    )


def build_forest_classifier(
    n_trees: int = 100,
    max_depth: int = FULL_DEPTH,
    min_split: int = 2,
    bins: int = DEFAULT_MAX_BINS,
    seed: int = 0,
) -> RandomForestClassifier:
    """Build a random forest that averages Gini trees' probabilities for zero-indexed classes."""
    return RandomForestClassifier(
        numTrees=n_trees,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=max_depth > COMPACT_DEPTH,
        **_growth(max_depth, min_split, bins, seed),
    )


def build_boosted_regressor(
    n_trees: int,
    learning_rate: float = 0.3,
    max_depth: int = 5,
    min_split: int = 2,
    bins: int = 64,
    seed: int = 0,
) -> GBTRegressor:
    """Build squared-error boosted trees, scaling each tree after the first by `learning_rate`.

    MLlib fits later trees to twice the residual, so its step size is half the learning rate.
    """
    return GBTRegressor(
        maxIter=n_trees,
        stepSize=learning_rate / 2,
        **_growth(max_depth, min_split, bins, seed),
    )


def _growth(max_depth: int, min_split: int, bins: int, seed: int) -> dict[str, int]:
    """Return MLlib tree params. MLlib limits child size, so each child needs half `min_split`."""
    return {
        "maxDepth": max_depth,
        "minInstancesPerNode": math.ceil(min_split / 2),
        "maxBins": bins,
        "seed": seed,
    }
