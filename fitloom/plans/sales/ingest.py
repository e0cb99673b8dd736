"""Ingestion of the sales feed from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.plans.catalog import job
from fitloom.plans.sales.panel import SALES_SERIES, apply_corrections
from fitloom.runtime import materialize, get_task_count_for_rows
from fitloom.sources.csv import MALFORMED_LINE_COLUMN, read_csv_permissive
from fitloom.sources.outputs import OutputFolder
from fitloom.timeseries.series import sort_panel

FEED_SCHEMA = "id bigint, sale_date date, store_nbr bigint, family string, sales float, onpromotion bigint"


@job
def ingest_sales_files(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and sort sales CSV records, then write and return the `panel` table.

    Records that violate the schema, have a negative `onpromotion` or are missing an ID or key are
    written to `quarantine` with a `reason`. Quoted family names may contain line breaks.
    """
    reason = F.when(F.col(MALFORMED_LINE_COLUMN).isNotNull(), "breaks_schema").when(
        F.col("onpromotion") < 0, "negative_onpromotion"
    )
    for name in ("id", *SALES_SERIES.index):
        reason = reason.when(F.col(name).isNull(), f"missing_{name}")
    parsed = read_csv_permissive(spark, csv_path, FEED_SCHEMA)
    records = materialize(parsed.withColumn("reason", reason))

    with OutputFolder(spark, output_dir).together() as output:
        output.write_table("quarantine", records.filter(F.col("reason").isNotNull()))
        valid_records = records.filter(F.col("reason").isNull())
        panel = sort_panel(
            valid_records,
            SALES_SERIES,
            get_task_count_for_rows(valid_records),
            resolve=apply_corrections,
        )
        return output.write_table("panel", panel)
