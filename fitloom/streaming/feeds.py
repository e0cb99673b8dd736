"""Helpers for reading a landing directory as a stream and processing it in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000


def read_feed_stream(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in `feed_dir` with the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)


def process_available_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    output: OutputFolder,
    name: str,
    mode: str = "append",
) -> None:
    """Call `process_batch` on each pending micro-batch, then stop.

    The streaming checkpoint is stored in `<output.root>/<name>_progress`.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, _batch_id: process_batch(batch))
        .option("checkpointLocation", f"{output.root}/{name}_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
