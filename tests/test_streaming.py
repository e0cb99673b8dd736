"""Tests for streaming jobs with late, duplicate and updated rows, restarts, and batch replay."""

import datetime as dt
import math
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from fitloom.runtime import create_local_dataframe
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import SCHEMAS
from fitloom.streaming import tables
from fitloom.streaming.fairness import update_fairness_report
from fitloom.streaming.sales import (
    get_panel_table,
    update_family_sales,
    update_sales_panel,
)

JANUARY = dt.date(2017, 1, 2)
MARCH = dt.date(2017, 3, 6)
SUNDAY_NIGHT = dt.datetime(2017, 1, 8, 23, 59)


class StreamHarness:
    """Write input files to a source directory and run the streaming job that reads it."""

    def __init__(self, spark, base_dir, table: str, job):
        self.spark = spark
        self.table = table
        self.job = job
        self.feed_dir = str(base_dir / "feed")
        self.output_dir = str(base_dir / "output")

    def deliver(self, *rows: tuple) -> None:
        batch_df = create_local_dataframe(self.spark, rows, SCHEMAS[self.table])
        batch_df.coalesce(1).write.mode("append").parquet(self.feed_dir)

    def run(self) -> list[tuple]:
        return sorted(self.job(self.spark, self.feed_dir, self.output_dir, 1).collect())


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Return a function that injects one failure after a table update, before Spark commits the batch."""
    original_publish = tables.PeriodPartitionedTable._publish

    def publish_and_crash(table, index):
        original_publish(table, index)
        monkeypatch.undo()
        raise InterruptedError("lost the application")

    return lambda: monkeypatch.setattr(
        tables.PeriodPartitionedTable, "_publish", publish_and_crash
    )


def make_sale_row(row_id: int, date: dt.date, store: int, sales: float | None) -> tuple:
    return row_id, date, store, "TEA", sales, 1, SUNDAY_NIGHT


def test_panel_keeps_highest_id_and_appends_late_rows_without_rewrite(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "store_sales", update_sales_panel)
    other_store_rows = [
        make_sale_row(store, JANUARY, store, 1.0) for store in range(10, 2000)
    ]
    initial_rows = (
        make_sale_row(5, JANUARY, 1, 10.0),
        make_sale_row(6, JANUARY, 2, 20.0),
        make_sale_row(7, MARCH, 1, 30.0),
    )
    harness.deliver(*initial_rows, *other_store_rows)
    harness.run()
    existing_files = set(tmp_path.glob("output/panel/**/*.parquet"))
    harness.deliver(
        make_sale_row(1, JANUARY, 1, 99.0), make_sale_row(8, JANUARY, 2, math.nan)
    )
    assert [row[3:5] for row in harness.run()[:3]] == [(5, 10.0), (7, 30.0), (8, None)]
    (new_file,) = set(tmp_path.glob("output/panel/**/*.parquet")) - existing_files
    assert pq.read_metadata(new_file).num_rows == 2


def test_compaction_skips_large_directories_and_lists_expired_ones(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    panel_table = replace(get_panel_table(output), max_folders=2)
    for row_id, n_stores in enumerate([20_000, 1, 1]):
        rows = [(store, "TEA", JANUARY, row_id, 1.0, 0) for store in range(n_stores)]
        panel_table.append(create_local_dataframe(spark, rows, panel_table.schema))
    active_files = [
        file.removeprefix("file://") for file in panel_table.read().inputFiles()
    ]
    assert sorted(pq.read_metadata(file).num_rows for file in active_files) == [
        1,
        20_000,
    ]
    assert panel_table.read().filter("store_nbr = 0").select("id").collect() == [(2,)]

    panel_table.publish_expiry_list()
    expired_dirs = (
        output.read_file("panel_expired", tables.EXPIRY_FILE).decode().splitlines()
    )
    assert len(expired_dirs) == 2 and not any(
        file.startswith(tuple(expired_dirs)) for file in active_files
    )


def test_incremental_update_preserves_averages_of_unaffected_days_and_families(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "store_sales", update_family_sales)
    next_day = dt.date(2017, 1, 3)
    coffee_row = 3, JANUARY, 1, "COFFEE", 7.0, None, SUNDAY_NIGHT
    harness.deliver(
        make_sale_row(1, JANUARY, 1, 10.0),
        make_sale_row(2, next_day, 1, 20.0),
        coffee_row,
    )
    harness.deliver(make_sale_row(4, JANUARY, 2, 30.0))
    assert [row[2:4] for row in harness.run()] == [(1, 7.0), (2, 20.0), (1, 20.0)]


def test_small_appends_are_compacted(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    schema = "id int, day date"
    table = tables.PeriodPartitionedTable(output, "log", schema, "day", max_folders=2)
    for row_id in range(3):
        table.append(create_local_dataframe(spark, [(row_id, JANUARY)], schema))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2]
    assert len(table.read().inputFiles()) == 1


def test_averages_recover_from_crash_between_table_writes(
    spark, tmp_path, crash_after_next_write
):
    harness = StreamHarness(spark, tmp_path, "store_sales", update_family_sales)
    harness.deliver(
        make_sale_row(1, JANUARY, 1, 10.0), make_sale_row(2, JANUARY, 2, 20.0)
    )
    assert harness.run() == [("TEA", JANUARY, 2, 15.0, 1.0)]
    harness.deliver(
        make_sale_row(3, JANUARY, 1, 40.0), make_sale_row(2, JANUARY, 2, 20.0)
    )
    crash_after_next_write()
    with pytest.raises(Exception, match="lost the application"):
        harness.run()
    assert harness.run() == [("TEA", JANUARY, 2, 30.0, 1.0)]


def test_fairness_counts_persist_across_restarts(spark, tmp_path):
    def make_application_row(
        row_id: int, group: int, score: float, approved: int
    ) -> tuple:
        return row_id, SUNDAY_NIGHT, group, *[0] * 6, score, approved

    harness = StreamHarness(
        spark, tmp_path, "credit_applications", update_fairness_report
    )
    harness.deliver(
        make_application_row(1, 0, 0.11, 1), make_application_row(2, 1, math.nan, 1)
    )
    assert harness.run() == [(JANUARY, 0, 1, 0, None, 0.0, 0.0)]
    harness.deliver(
        make_application_row(3, 0, 0.12, 1), make_application_row(4, 1, 0.98, 0)
    )
    assert harness.run() == [
        (JANUARY, 0, 2, 1, 100, 50, 50),
        (JANUARY, 1, 1, 0, 0, 100, None),
    ]
