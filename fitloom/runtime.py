"""Helpers for checkpointing, parallelism, and safely moving data to and from the driver."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources.storage import HadoopStorage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# Target input per task when grouping or sorting narrow rows, in rows and in Parquet file bytes.
GROUPED_ROWS_PER_TASK = 500_000
GROUPED_FILE_BYTES_PER_TASK = 2 * 2**20

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder for its lifetime.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                configured_dir or _create_local_checkpoint_dir(context.master)
            )
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def _create_local_checkpoint_dir(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="fitloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, for tables that are joined repeatedly in a loop.

    A checkpoint inherits its plan's size estimate. Joins multiply these estimates, so within a few
    dozen iterations the optimizer would spend hours on big-integer arithmetic.
    """
    path = make_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, key: str, n_buckets: int) -> Iterator[DataFrame]:
    """Yield `df` as a bucketed Parquet table, so grouping or joining by `key` avoids a shuffle.

    Spark keeps bucketing metadata only in its catalog, so the table stays registered there until
    the context exits.
    """
    spark = df.sparkSession
    table_name = f"fitloom_{uuid.uuid4().hex}"
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=make_scratch_path(spark, "buckets"))
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage, regardless of its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_task_count_for_rows(df: DataFrame, at_least: int | None = None) -> int:
    """Return a task count of one per `GROUPED_ROWS_PER_TASK` rows. Triggers a count of `df`.

    The minimum is `at_least`, which defaults to the result of `get_task_count`.
    """
    return max(
        at_least or get_task_count(df.sparkSession),
        math.ceil(df.count() / GROUPED_ROWS_PER_TASK),
    )


def get_task_count_for_files(df: DataFrame) -> int:
    """Return a task count of one per `GROUPED_FILE_BYTES_PER_TASK` of input. Runs no Spark job."""
    paths = map(unquote, df.inputFiles())
    n_bytes = sum(HadoopStorage(df.sparkSession, path).size(path) for path in paths)
    return math.ceil(n_bytes / GROUPED_FILE_BYTES_PER_TASK)


def repartition_by_input_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the size of the input files.

    Spark coalesces small shuffle partitions but never splits large ones for a grouping or sort, so
    they would grow with the input. If the input fits a single task, `df` is returned unchanged.
    """
    n_tasks = get_task_count_for_files(df)
    return (
        df.repartition(max(n_tasks, get_task_count(df.sparkSession)), *keys)
        if n_tasks > 1
        else df
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Ensure a scan or checkpoint has at least one partition per core, shuffling only if needed."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


class MemoryBudget:
    """A weighted semaphore that limits how much driver memory threads can reserve at once."""

    def __init__(self, limit: int):
        self.limit = self._free = limit
        self._changed = threading.Condition()

    @contextmanager
    def share(self, amount: int) -> Iterator[None]:
        """Reserve `amount`, capped at the limit, until exit. Blocks until enough is free."""
        amount = min(amount, self.limit)
        with self._changed:
            self._changed.wait_for(lambda: self._free >= amount)
            self._free -= amount
        try:
            yield
        finally:
            with self._changed:
                self._free += amount
                self._changed.notify_all()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
