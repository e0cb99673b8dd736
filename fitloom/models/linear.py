"""Linear and logistic regression on DataFrames of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.arrow import to_list_array, to_numpy_matrix, to_numpy_vector
from fitloom.features.steps import Step
from fitloom.functions.columns import column, quoted
from fitloom.functions.numbers import sigmoid
from fitloom.models.fitting import ConstantPredictor, fit_model

_MAX_SWEEPS = 10_000
# Variances below this fraction of the largest one are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Penalty:
    """Regularization term `l1 * sum(|w|) + l2 * sum(w ** 2) / 2`, added to half the MSE.

    If `summed`, it is added to half the sum of squared errors instead, as is usual for ridge.
    """

    l1: float = 0.0
    l2: float = 0.0
    summed: bool = False


NO_PENALTY = Penalty()
RIDGE = Penalty(l2=1.0, summed=True)
LASSO = Penalty(l1=1.0)
ELASTIC_NET = Penalty(l1=0.5, l2=0.5)


def fit_linear_regression(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str] = (),
    penalties: Mapping[str, Penalty] | None = None,
) -> DataFrame:
    """Fit a model per group and penalty, returning `model`, `intercept`, `weights`, `train_rmse`.

    A single aggregation reduces each group, however large, to its means and covariances. The
    executors then solve for every named penalty from those statistics. The intercept is never
    penalised. A fit that does not converge raises an error.
    """
    penalties = dict(penalties or {"plain": NO_PENALTY})
    names = [quoted(name) for name in (*features, label)]
    upper_indices = np.triu_indices(len(names))
    means_sql = ", ".join(f"avg({name})" for name in names)
    varies_sql = ", ".join(f"min({name}) < max({name})" for name in names)
    covariances_sql = ", ".join(
        f"covar_pop({names[i]}, {names[j]})" for i, j in np.transpose(upper_indices)
    )
    moments_df = df.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.expr(f"array({means_sql})").alias("_means"),
        F.expr(f"array({varies_sql})").alias("_varies"),
        F.expr(f"array({covariances_sql})").alias("_covariances"),
    )
    result_ddl = (
        "model string, intercept double, weights array<double>, train_rmse double"
    )
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_groups(batches):
        for batch in filter(len, batches):
            group_sizes = to_numpy_vector(batch["_n"])
            means = to_numpy_matrix(batch["_means"])
            covariances = np.zeros((len(batch), len(names), len(names)))
            covariances[:, upper_indices[0], upper_indices[1]] = to_numpy_matrix(
                batch["_covariances"]
            )
            covariances[:, upper_indices[1], upper_indices[0]] = covariances[
                :, upper_indices[0], upper_indices[1]
            ]
            is_varying = to_numpy_matrix(batch["_varies"])
            covariances *= is_varying[:, :, None] * is_varying[:, None, :]
            for model_name, penalty in penalties.items():
                groups = zip(covariances, group_sizes, strict=True)
                weights = np.array(
                    [_solve_weights(covariance, n, penalty) for covariance, n in groups]
                )
                residual_coefs = np.column_stack([-weights, np.ones(len(batch))])
                mse = np.einsum(
                    "gi,gij,gj->g", residual_coefs, covariances, residual_coefs
                )
                mse[mse <= _ROUNDING_TOLERANCE * covariances[:, -1, -1]] = 0.0
                columns = {
                    **{key: batch[key] for key in keys},
                    "model": [model_name] * len(batch),
                    "intercept": np.sum(residual_coefs * means, axis=1),
                    "weights": to_list_array(weights),
                    "train_rmse": np.sqrt(mse),
                }
                yield pa.record_batch(columns, schema=arrow_schema)

    return moments_df.where(F.col("_n") > 0).mapInArrow(fit_groups, schema)


def _solve_weights(covariance: np.ndarray, n: float, penalty: Penalty) -> np.ndarray:
    """Solve for one group's weights. The label is the last row and column of `covariance`.

    Coordinate descent finds the active set of non-zero weights. Given their signs, the exact
    weights are the solution of a linear system.
    """
    l1, l2 = (
        strength / (n if penalty.summed else 1.0)
        for strength in (penalty.l1, penalty.l2)
    )
    label_cov = covariance[:-1, -1]
    hessian = covariance[:-1, :-1] + l2 * np.eye(len(label_cov))
    is_solvable = np.diag(hessian) > 0

    def solve_active_set(active: np.ndarray, signs: np.ndarray) -> np.ndarray:
        scale = np.sqrt(np.diag(hessian)[active])
        scaled_hessian = hessian[np.ix_(active, active)] / np.outer(scale, scale)
        rhs = (label_cov - l1 * signs)[active] / scale
        solution = np.zeros(len(label_cov))
        solution[active] = (
            np.linalg.lstsq(scaled_hessian, rhs, rcond=_ROUNDING_TOLERANCE)[0] / scale
        )
        return solution

    weights = np.zeros(len(label_cov))
    if l1 == 0:
        return solve_active_set(is_solvable, weights)
    for _ in range(_MAX_SWEEPS):
        for j in np.flatnonzero(is_solvable):
            residual_cov = (
                label_cov[j] - hessian[j] @ weights + hessian[j, j] * weights[j]
            )
            weights[j] = (
                np.sign(residual_cov) * max(abs(residual_cov) - l1, 0.0) / hessian[j, j]
            )
        active, signs = weights != 0, np.sign(weights)
        exact_weights = solve_active_set(active, signs)
        inactive_gradient = np.abs(label_cov - hessian @ exact_weights)[~active]
        if np.array_equal(np.sign(exact_weights), signs) and np.all(
            inactive_gradient <= l1 * (1 + 1e-9)
        ):
            return exact_weights
        # With collinear features the optimum is not unique, so the exact solve may differ from it.
        neg_gradient = label_cov - hessian @ weights
        kkt_violations = np.where(
            active, np.abs(neg_gradient - l1 * signs), np.abs(neg_gradient) - l1
        )
        if kkt_violations.max() <= 1e-9 * max(l1, np.abs(label_cov).max()):
            return weights
    raise RuntimeError(
        f"the penalised weights did not converge in {_MAX_SWEEPS:,} sweeps"
    )


class LogisticModel(Step):
    """Add `prediction`, the probability whose log-odds are linear in the columns of `weights`."""

    def log_odds(self) -> Column:
        terms = (
            column(name) * float(weight)
            for name, weight in self.state["weights"].items()
        )
        return sum(terms, F.lit(self.state["intercept"]).cast("double"))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", sigmoid(self.log_odds()))


def build_logistic_estimator(
    n_rows: int, c: float | None, tolerance: float = 1e-9
) -> LogisticRegression:
    """Build an estimator that minimises summed log loss, plus `sum(w ** 2) / (2 * c)` if `c` is set."""
    return LogisticRegression(
        family="binomial",
        regParam=0.0 if c is None else 1 / (c * max(n_rows, 1)),
        standardization=False,
        maxIter=2000,
        tol=tolerance,
    )


def fit_logistic_regression(
    train: DataFrame, features: Sequence[str], label: str, c: float | None = 1.0
) -> LogisticModel:
    """Fit a binary 0/1 label on scalar features using `build_logistic_estimator`."""
    model = fit_model(
        build_logistic_estimator(train.count(), c), train, features, label
    )
    if isinstance(model.stages[0], ConstantPredictor):
        return LogisticModel(intercept=None, weights={})
    fitted_model = model.stages[1]
    weights = dict(
        zip(features, fitted_model.coefficients.toArray().tolist(), strict=True)
    )
    return LogisticModel(intercept=fitted_model.intercept, weights=weights)
