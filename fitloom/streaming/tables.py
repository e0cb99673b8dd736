"""A time-partitioned Parquet table that streaming jobs update incrementally."""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.dates import to_period
from fitloom.operators.profile import levels
from fitloom.runtime import create_local_dataframe
from fitloom.sources.outputs import OutputFolder

EXPIRY_FILE = "folders.txt"
_INDEX_FILE = "periods.json"
_UPDATE_PREFIX = "rows-"


@dataclass(frozen=True)
class PeriodPartitionedTable:
    """A Parquet table partitioned by period of `time`, so a batch only touches its own partitions.

    An update writes new folders, then commits an index of each partition's current folders as the
    next version of `name`. Updates are therefore atomic for readers.

    Appended rows may supersede existing ones: `resolve` deduplicates them on read and during
    compaction. Files are sorted by `time`, so filters on that column can skip most of the data.
    """

    output: OutputFolder
    name: str
    schema: str
    time: str
    freq: str = "month"
    max_folders: int = 32
    resolve: Callable[[DataFrame], DataFrame] | None = None

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct periods present in `df`."""
        return levels(df.select(self._period()), "period")

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given periods, or of the whole table by default."""
        index = self._index()
        selected_periods = index if periods is None else index.keys() & periods
        return self._scan(
            [folder for period in selected_periods for folder in index[period]]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        self._publish({**self._index(), **self._write(df)})

    def append(self, df: DataFrame, in_time_ranges: bool = False) -> None:
        """Append `df` as new folders, compacting small ones in partitions over `max_folders`.

        Set `in_time_ranges` to skip the shuffle when `df` is already range-partitioned by time.
        """
        index = self._index()
        for period, new_folders in self._write(df, in_time_ranges).items():
            index[period] = index.get(period, []) + new_folders
        fragmented_partitions = (
            folders for folders in index.values() if len(folders) > self.max_folders
        )
        if to_compact := [
            folder
            for folders in fragmented_partitions
            for folder in self._worth_merging(folders)
        ]:
            for period, compacted in self._write(self._scan(to_compact)).items():
                index[period] = [
                    folder for folder in index[period] if folder not in to_compact
                ] + compacted
        self._publish(index)

    def publish_expiry_list(self) -> None:
        """Publish `obsolete_folders` as `<name>_expired` for storage cleanup to delete."""
        listing = "".join(f"{folder}\n" for folder in self.obsolete_folders())
        self.output.write_file(f"{self.name}_expired", EXPIRY_FILE, listing.encode())

    def obsolete_folders(self) -> list[str]:
        """Return folders the current version does not reference, to be deleted between updates."""
        root = f"{self.output.root}/{self.name}"
        storage = self.output.storage
        referenced_folders = {
            folder for folders in self._index().values() for folder in folders
        }
        return [
            f"{root}/{folder}"
            for update_dir in storage.names(root)
            if update_dir.startswith(_UPDATE_PREFIX)
            for (folder,) in self._folders_in(update_dir).values()
            if folder not in referenced_folders
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.output.spark, [], self.schema)
        paths = [f"{self.output.root}/{self.name}/{folder}" for folder in folders]
        df = self.output.spark.read.schema(self.schema).parquet(*paths)
        return self.resolve(df) if self.resolve else df

    def _worth_merging(self, folders: list[str]) -> list[str]:
        """Select folders for size-tiered compaction.

        Takes the smallest folders, up to the last one that is at most twice the total size of all
        smaller ones. A large folder is thus only rewritten once a comparable amount of data has
        been appended to its partition.
        """
        root = f"{self.output.root}/{self.name}"
        storage = self.output.storage
        sizes, sorted_folders = zip(
            *sorted((storage.size(f"{root}/{folder}"), folder) for folder in folders)
        )
        eligible_indices = [
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[:i])
        ]
        return list(sorted_folders[: max([1, *eligible_indices]) + 1])

    def _period(self) -> Column:
        return to_period(self.time, self.freq).cast("string").alias("period")

    def _write(
        self, df: DataFrame, in_time_ranges: bool = False
    ) -> dict[str, list[str]]:
        update_dir = f"{_UPDATE_PREFIX}{uuid.uuid4().hex}"
        partitioned_df = df.select("*", self._period())
        if not in_time_ranges:
            # Rebalance to write one file per small partition and split large ones across tasks.
            partitioned_df = partitioned_df.hint("rebalance", F.col("period"))
        sorted_df = partitioned_df.sortWithinPartitions("period", self.time)
        sorted_df.write.partitionBy("period").parquet(
            f"{self.output.root}/{self.name}/{update_dir}"
        )
        return self._folders_in(update_dir)

    def _folders_in(self, update_dir: str) -> dict[str, list[str]]:
        return {
            entry.removeprefix("period="): [f"{update_dir}/{entry}"]
            for entry in self.output.storage.names(
                f"{self.output.root}/{self.name}/{update_dir}"
            )
            if entry.startswith("period=")
        }

    def _index(self) -> dict[str, list[str]]:
        if self.output.latest(self.name) is None:
            return {}
        return json.loads(self.output.read_file(self.name, _INDEX_FILE))

    def _publish(self, index: dict[str, list[str]]) -> None:
        self.output.write_file(
            self.name, _INDEX_FILE, json.dumps(index, sort_keys=True).encode()
        )
