"""Versioned storage for job outputs: tables, files and models."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import make_scratch_path, materialize
from fitloom.sources.csv import write_csv
from fitloom.sources.storage import HadoopStorage

COMPLETE_MARKER = "_COMPLETE"
RUN_MARKER = "_PART_OF_RUN"
RUNS_DIR = "_runs"


class OutputFolder:
    """Named outputs, each stored as numbered versions: `<root>/<name>/000001`, `000002`, ...

    A version is committed by its marker file, which is written last. An interrupted job therefore
    never corrupts the current output, and a rerun adds one complete version. Nothing is
    overwritten or deleted. `root` defaults to a new path under the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or make_scratch_path(spark, "output")).rstrip("/")
        self.storage = HadoopStorage(spark, self.root)
        self._last_seen: dict[str, int] = {}
        self._run: int | None = None

    @contextmanager
    def together(self) -> Iterator["OutputFolder"]:
        """Publish several outputs atomically under one version number.

        They share a commit marker in `<root>/_runs/<version>`, written when the block succeeds.
        """
        self._run = (
            max(map(self._last_version, self.storage.names(self.root)), default=0) + 1
        )
        run_path = self._version_path(RUNS_DIR, self._run)
        try:
            self.storage.create(f"{run_path}/_STARTED")
            yield self
            self.storage.create(f"{run_path}/{COMPLETE_MARKER}")
        finally:
            self._run = None

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with the next version's path, write its marker and return the path."""
        path = self._version_path(name, self._run or self._last_version(name) + 1)
        write_fn(path)
        self.storage.create(f"{path}/{RUN_MARKER if self._run else COMPLETE_MARKER}")
        return path

    def latest(self, name: str) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        versions_desc = range(self._last_version(name), 0, -1)
        committed = (
            version for version in versions_desc if self._is_complete(name, version)
        )
        return next((self._version_path(name, version) for version in committed), None)

    def require(self, name: str) -> str:
        """Return the path of the latest committed version, or raise FileNotFoundError."""
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(
                f"{self.root} holds no complete output named {name!r}"
            )
        return path

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish `df` as Parquet and return it read back from storage, to avoid recomputation."""
        path = self.publish(name, df.write.partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.require(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` as CSV part files, each with a header, and return the rows written."""
        materialized_df = materialize(df)
        self.publish(name, lambda path: write_csv(materialized_df, path))
        return materialized_df

    def write_model(self, name: str, model: MLWritable) -> str:
        """Publish any object with a `save(path)` method and return its path."""
        return self.publish(name, model.save)

    def write_file(self, name: str, file_name: str, content: bytes) -> None:
        """Publish a version that consists of one small file."""
        self.publish(
            name, lambda path: self.storage.create(f"{path}/{file_name}", content)
        )

    def read_file(self, name: str, file_name: str) -> bytes:
        return self.storage.read(f"{self.require(name)}/{file_name}")

    def _is_complete(self, name: str, version: int) -> bool:
        is_part_of_run = self.storage.exists(
            f"{self._version_path(name, version)}/{RUN_MARKER}"
        )
        marker_dir = self._version_path(RUNS_DIR if is_part_of_run else name, version)
        return self.storage.exists(f"{marker_dir}/{COMPLETE_MARKER}")

    def _last_version(self, name: str) -> int:
        """Return the highest version number in use, committed or not.

        Streaming jobs publish often, so the directory is listed only once, unless multi-output
        runs may have left gaps in the numbering.
        """
        if name not in self._last_seen or self.storage.exists(
            f"{self.root}/{RUNS_DIR}"
        ):
            entries = self.storage.names(f"{self.root}/{name}")
            self._last_seen[name] = max(
                map(int, filter(str.isdecimal, entries)), default=0
            )
        while self.storage.exists(self._version_path(name, self._last_seen[name] + 1)):
            self._last_seen[name] += 1
        return self._last_seen[name]

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{version:06d}"
