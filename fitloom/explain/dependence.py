"""Partial dependence: the mean prediction when some features are set to chosen values."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column, literal, quoted
from fitloom.models.forests import Forest
from fitloom.operators.ranking import compute_exact_quantiles
from fitloom.operators.reshape import unpivot_and_cast
from fitloom.runtime import collect_at_most, create_local_dataframe, get_task_count

GRID_POINTS = 10


def score_scenarios(
    model: Transformer,
    df: DataFrame,
    features: Sequence[str],
    scenarios: Sequence[Sequence[float | None]],
) -> DataFrame:
    """Score every row under each scenario, adding the scenario index as `setting`.

    A scenario has one override per feature, where None keeps the row's original value. Each row is
    exploded and scored within a single task, so aggregate the result before any shuffle.
    """
    exploded = F.posexplode(
        literal([list(values) for values in scenarios], "array<array<double>>")
    )
    scenario_df = df.select("*", exploded.alias("setting", "_values")).withColumns(
        {
            name: F.expr(f"coalesce(_values[{index}], double({quoted(name)}))")
            for index, name in enumerate(features)
        }
    )
    return model.transform(scenario_df.drop("_values"))


def quantile_grid(
    df: DataFrame, features: Sequence[str], n_points: int = GRID_POINTS
) -> dict[str, list[float]]:
    """Return evenly spaced exact quantiles of each feature, from its minimum to its maximum."""
    quantiles_df = compute_exact_quantiles(
        unpivot_and_cast(df, features, "double"), "value", n_points - 1, ["column_name"]
    )
    grid = {name: [] for name in features}
    for name, _, value in sorted(
        collect_at_most(quantiles_df, n_points * len(features), "grid points")
    ):
        grid[name].append(value)
    return grid


def partial_dependence(
    model: Transformer,
    df: DataFrame,
    features: Sequence[str],
    grid: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Compute `mean_prediction` for each `feature`, `grid_index` and `grid_value` in the grid.

    `features` must list all of the model's input columns.
    """
    grid_points = {
        (name, index, value): {name: value}
        for name, values in grid.items()
        for index, value in enumerate(values)
    }
    key_schema = "feature string, grid_index int, grid_value double"
    return _compute_mean_predictions(model, df, features, grid_points, key_schema)


def partial_dependence_2d(
    model: Transformer,
    df: DataFrame,
    features: Sequence[str],
    grid: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Compute `mean_prediction` at each point of a two-feature grid, with indices and values."""
    (x_feature, x_values), (y_feature, y_values) = grid.items()
    grid_points = {
        (i, j, x, y): {x_feature: x, y_feature: y}
        for (i, x), (j, y) in product(enumerate(x_values), enumerate(y_values))
    }
    key_schema = (
        "first_index int, second_index int, first_value double, second_value double"
    )
    return _compute_mean_predictions(model, df, features, grid_points, key_schema)


def _compute_mean_predictions(
    model: Transformer,
    df: DataFrame,
    features: Sequence[str],
    grid_points: Mapping[tuple, Mapping[str, float]],
    key_schema: str,
) -> DataFrame:
    """Return the mean prediction for each grid point.

    Duplicate scenarios, and rows that the model cannot distinguish, are scored only once.
    """
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    if len(stages) == 1 and isinstance(stages[0], Forest):
        df = stages[0].snapped(df)
    scenario_ids, rows = {}, []
    for key, overrides in grid_points.items():
        scenario = tuple(overrides.get(name) for name in features)
        rows.append((*key, scenario_ids.setdefault(scenario, len(scenario_ids))))
    distinct_df = (
        df.groupBy(*map(column, features))
        .agg(F.count("*").alias("_rows"))
        .repartition(get_task_count(df.sparkSession))
    )
    weighted_mean = F.sum(F.col("prediction") * F.col("_rows")) / F.sum("_rows")
    grouped = score_scenarios(model, distinct_df, features, list(scenario_ids)).groupBy(
        "setting"
    )
    grid_df = create_local_dataframe(
        df.sparkSession, rows, f"{key_schema}, setting int"
    )
    return grid_df.join(
        grouped.agg(weighted_mean.alias("mean_prediction")), "setting"
    ).drop("setting")
