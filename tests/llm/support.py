"""Test data helpers and query plan assertions for the corpus tests."""

import hashlib
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import create_local_dataframe
from tests.support import physical_plan


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_cols: str
) -> DataFrame:
    """Create a multi-partition `(doc_id, text)` DataFrame.

    `conflicting_cols` are added to test name collisions with an operator's own columns.
    """
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in conflicting_cols))


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_mislabelled_copy(
    data_dir: str, output_dir: Path, table: str, n_folds: int, fold: int, **wrong_labels
) -> str:
    """Copy the documents and labels tables, applying `wrong_labels` to one fold of `table`."""
    for name in ("documents", "labels"):
        rows = read_rows(data_dir, name)
        for row in rows:
            if name == table and zlib.crc32(b"%d" % row["doc_id"]) % n_folds == fold:
                row.update(wrong_labels)
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_no_python_or_cartesian(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not [
        name for name in ("Python", "Pandas", "Arrow", "Cartesian") if name in plan
    ]
