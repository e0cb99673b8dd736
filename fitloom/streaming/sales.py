"""Streaming jobs that incrementally update the sales panel and per-family averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.joins import filter_by_keys
from fitloom.operators.profile import levels
from fitloom.plans.catalog import job
from fitloom.plans.sales.panel import (
    FAMILY_SALES_SERIES,
    SALES_SERIES,
    apply_corrections,
)
from fitloom.runtime import (
    repartition_by_input_size,
    materialize,
    get_task_count_for_rows,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.streaming.feeds import (
    FILES_PER_BATCH,
    process_available_batches,
    read_feed_stream,
)
from fitloom.streaming.tables import PeriodPartitionedTable
from fitloom.timeseries.series import aggregate_series

PANEL_SCHEMA = """
    store_nbr bigint, family string, sale_date date, id bigint, sales float, onpromotion bigint"""
AVERAGES_SCHEMA = """
    family string, sale_date date, n_stores bigint, mean_sales double, mean_promotion double"""


def get_panel_table(output: OutputFolder) -> PeriodPartitionedTable:
    """Return the append-only `panel` table, deduplicated on read by keeping the highest id."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return apply_corrections(repartition_by_input_size(df, SALES_SERIES.index))

    return PeriodPartitionedTable(
        output, "panel", PANEL_SCHEMA, "sale_date", resolve=deduplicate
    )


def _upsert(panel: PeriodPartitionedTable, batch_df: DataFrame) -> None:
    """Upsert a batch, using one date-range shuffle for both deduplication and file layout."""
    partitioned_df = batch_df.repartitionByRange(
        get_task_count_for_rows(batch_df, at_least=1),
        SALES_SERIES.time,
        *SALES_SERIES.keys
    )
    panel.append(apply_corrections(partitioned_df), in_time_ranges=True)


@job
def update_sales_panel(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert new sales files into the `panel` table and return its contents.

    The row with the highest id is kept per series and day, so late, duplicate and replayed rows
    are handled safely. Folders made obsolete by compaction are listed in `panel_expired`.
    """
    output = OutputFolder(spark, output_dir)
    panel = get_panel_table(output)
    stream_df = read_feed_stream(spark, feed_dir, "store_sales", files_per_batch)
    process_available_batches(
        stream_df, lambda batch_df: _upsert(panel, batch_df), output, panel.name
    )
    panel.publish_expiry_list()
    return panel.read()


@job
def update_family_sales(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the daily per-family `averages` table from new sales files.

    A correction must overwrite a store's earlier value, so the `panel` table is maintained too.
    Only the families and days affected by a batch are recomputed from it.
    """
    output = OutputFolder(spark, output_dir)
    panel = get_panel_table(output)
    averages = PeriodPartitionedTable(output, "averages", AVERAGES_SCHEMA, "sale_date")
    aggregations = {
        "n_stores": F.count("*"),
        "mean_sales": F.avg("sales"),
        "mean_promotion": F.avg("onpromotion"),
    }

    def process_batch(batch_df: DataFrame) -> None:
        _upsert(panel, batch_df)
        affected_keys_df = materialize(
            batch_df.select(*FAMILY_SALES_SERIES.index).distinct()
        )
        months = panel.periods_of(affected_keys_df)
        days = levels(affected_keys_df, "sale_date")
        daily_sales_df = panel.read(months).filter(F.col("sale_date").isin(days))
        affected_sales_df = filter_by_keys(
            daily_sales_df, affected_keys_df, FAMILY_SALES_SERIES.index
        )
        unchanged_df = averages.read(months).join(
            affected_keys_df, FAMILY_SALES_SERIES.index, "left_anti"
        )
        averages.replace(
            unchanged_df.unionByName(
                aggregate_series(affected_sales_df, FAMILY_SALES_SERIES, aggregations)
            )
        )

    stream_df = read_feed_stream(spark, feed_dir, "store_sales", files_per_batch)
    process_available_batches(stream_df, process_batch, output, averages.name)
    for table in (panel, averages):
        table.publish_expiry_list()
    return averages.read()
