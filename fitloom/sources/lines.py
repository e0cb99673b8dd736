"""Read text files with line numbers, and parse lines into typed records with a parse status."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from fitloom.functions.columns import column, with_pushdown_barrier
from fitloom.operators.joins import lookup
from fitloom.runtime import materialize

PADDING_CHARS = " \t"
# Up to 18 digits always fit in a bigint.
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"


def read_lines(
    spark: SparkSession, *paths: str, separator: str | None = None
) -> DataFrame:
    """Read text files as rows of `line_id`, `source`, `file_name`, `line_no` and `raw_line`.

    `source` is the index of the line's path in `paths`. `line_id` is global and `line_no` is per
    file. Both start at 1, follow path, file and line order, and do not depend on how Spark splits
    the files. Lines are counted locally per file block, and only those counts are shuffled.
    Without a `separator`, lines end in LF, CR or CRLF.
    """
    scans = [
        spark.read.text(path, lineSep=separator).select(
            F.lit(source).alias("source"),
            *(
                f"_metadata.{name}"
                for name in ("file_path", "file_block_start", "file_name")
            ),
            F.monotonically_increasing_id().alias("_order"),
            F.col("value").alias("raw_line"),
        )
        for source, path in enumerate(paths)
    ]
    lines = materialize(reduce(DataFrame.union, scans))
    block_keys = scans[0].columns[:3]

    def block_offset(*partition_cols: str) -> Column:
        cumulative_count = F.sum("_size").over(
            Window.partitionBy(*partition_cols).orderBy(*block_keys)
        )
        return cumulative_count - F.col("_last")

    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("_size"), F.max("_order").alias("_last"))
        .select(
            *block_keys,
            block_offset().alias("_in_all"),
            block_offset("source", "file_path").alias("_in_file"),
        )
    )
    return lookup(lines, offsets, block_keys, row_id=["_order"]).select(
        (F.col("_order") + F.col("_in_all")).alias("line_id"),
        "source",
        "file_name",
        (F.col("_order") + F.col("_in_file")).alias("line_no"),
        "raw_line",
    )


def parse_lines(
    lines: DataFrame, text_col: str, schema: str, null_token: str = "?"
) -> DataFrame:
    """Parse unquoted, comma-separated lines into the string and bigint fields of `schema`.

    Blank lines are skipped, fields are trimmed, and empty fields and `null_token` become null.
    `status` is the first match among 'bad_width', 'bad_number', 'incomplete' and 'ok'. For
    'bad_width' and 'bad_number', every field is null.
    """
    fields = StructType.fromDDL(schema).fields
    if any(field.dataType not in (StringType(), LongType()) for field in fields):
        raise ValueError("fields must be string or bigint")
    padding = F.lit(PADDING_CHARS)
    trimmed = F.transform(
        F.split(column(text_col), ","), lambda cell: F.btrim(cell, padding)
    )
    normalized = F.transform(
        trimmed, lambda cell: F.when(~cell.isin("", null_token), cell)
    )

    cells = F.col("_cells")
    has_bad_number = F.lit(False)
    for position, field in enumerate(fields):
        if field.dataType == LongType():
            has_bad_number |= ~cells[position].rlike(INTEGER_PATTERN)
    status = (
        F.when(F.size(cells) != len(fields), "bad_width")
        .when(has_bad_number, "bad_number")
        .when(F.exists(cells, F.isnull), "incomplete")
        .otherwise("ok")
    )
    is_parseable = F.col("status").isin("incomplete", "ok")
    typed_cols = {
        field.name: F.when(is_parseable, cells[position].cast(field.dataType))
        for position, field in enumerate(fields)
    }
    return (
        lines.filter(F.btrim(column(text_col), padding) != "")
        .withColumn("_cells", with_pushdown_barrier(normalized))
        .withColumn("status", status)
        .withColumns(typed_cols)
        .drop("_cells")
    )
