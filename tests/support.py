"""Helpers for running jobs and comparing their results with reference implementations."""

import hashlib
import inspect
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import SCHEMAS

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class JobRuns:
    """Run jobs concurrently on one data directory. Indexing by a job blocks until it returns."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        scratch_dir: Path,
        jobs: Sequence[Callable],
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.scratch = scratch_dir
        self.pool = ThreadPoolExecutor(6)
        self._results = {job: self.pool.submit(self._run, job) for job in jobs}

    def __getitem__(self, job: Callable) -> pd.DataFrame:
        return self.arrow(job).to_pandas(date_as_object=False)

    def arrow(self, job: Callable) -> pa.Table:
        return self._results[job].result()

    def output(self, job: Callable) -> OutputFolder:
        self.arrow(job)
        return OutputFolder(self.spark, str(self.scratch / job.__name__))

    def published(self, job: Callable, name: str) -> pd.DataFrame:
        """Read a Parquet or CSV output of the job without Spark."""
        output_dir = Path(self.output(job).require(name))
        parts = [pd.read_csv(file) for file in output_dir.glob("*.csv")]
        return pd.concat(filter(len, parts)) if parts else pd.read_parquet(output_dir)

    def table(self, name: str) -> pd.DataFrame:
        """Read an input table, replacing missing and infinite numbers with NaN."""
        df = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pandas(
            date_as_object=False
        )
        floats = df.select_dtypes("floating").astype(float)
        return df.assign(**floats.where(np.isfinite(floats)))

    def _run(self, job: Callable) -> pa.Table:
        writes_output = "output_dir" in inspect.signature(job).parameters
        extra_args = [str(self.scratch / job.__name__)] if writes_output else []
        result = job(self.spark, self.data_dir, *extra_args)
        plan = physical_plan(result)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        return result.toArrow()


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sql_file(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def assert_matches_sql(runs: JobRuns, job: Callable) -> None:
    expected = run_sql(sql_file(job).read_text(encoding="utf-8"), runs.data_dir)
    actual = runs.arrow(job)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected, tolerance: float = 1e-6) -> None:
    """Assert that the columns of `expected` match in any row order, with floats within `tolerance`."""
    actual, expected = (
        (
            table
            if isinstance(table, pa.Table)
            else pa.Table.from_pandas(table, preserve_index=False)
        )
        for table in (actual, expected)
    )
    assert actual.num_rows == expected.num_rows > 0
    actual = actual.select(expected.column_names)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_list(actual_col.type):
            lengths = [
                pc.list_value_length(col).to_pylist()
                for col in (actual_col, expected_col)
            ]
            assert lengths[0] == lengths[1], name
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            arrays = [
                col.cast(pa.float64()).to_numpy() for col in (actual_col, expected_col)
            ]
            np.testing.assert_allclose(
                *arrays, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col.cast(actual_col.type)), name


def draw(ids: pd.Series) -> pd.Series:
    """Hash each id to a deterministic uniform value in [0, 1) without Spark."""
    return ids.map(
        lambda key: int(hashlib.md5(f"0:{key}".encode()).hexdigest()[:8], 16) / 2**32
    )


def stratified_holdout(
    df: pd.DataFrame, key_col: str, label_col: str, percent: int
) -> pd.Series:
    """Return a mask of the `percent` of each class (rounded up) with the smallest key hashes."""
    by_class = (
        df.assign(u=draw(df[key_col])).sort_values(["u", key_col]).groupby(label_col)
    )
    return (
        by_class.cumcount() * 100 < by_class[key_col].transform("size") * percent
    ).loc[df.index]


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = int(labels.sum())
    u_statistic = scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def fit_and_predict(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit ordinary least squares with an intercept and return predictions for `x_test`."""
    design_matrices = [np.column_stack([np.ones(len(x)), x]) for x in (x_train, x_test)]
    return (
        design_matrices[1]
        @ np.linalg.lstsq(design_matrices[0], np.asarray(y_train, float), rcond=1e-11)[
            0
        ]
    )
