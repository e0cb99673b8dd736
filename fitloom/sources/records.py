"""Splittable reader for CSV files with multiline quoted values.

Spark reads such a file in one task, since a block cannot tell whether it starts inside quotes.
However, only a line with an odd number of quotes changes the quoting state. Those lines are ranked
across all blocks, and each is paired with the next if they enclose a valid record. An unpaired line
has an unmatched quote and remains a single-line record. Only the lines of multiline records are
shuffled.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.joins import lookup
from fitloom.operators.ranking import with_position
from fitloom.runtime import materialize
from fitloom.sources.lines import read_lines

# Two quotes spanning more lines than this are treated as unmatched rather than as one value.
MAX_RECORD_LINES = 100_000


def read_records(
    spark: SparkSession,
    path: str,
    n_fields: int,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read each non-blank `record`, with the `file_name` and `line_no` where it starts.

    Lines end in LF or CRLF. Line breaks inside quoted values are preserved exactly.
    """
    text = F.col("raw_line")
    if encoding.upper() != "UTF-8":
        text = F.decode(text.cast("binary"), encoding)
    lines = read_lines(spark, path, separator="\n").withColumn("record", text)
    lines = lines.select("line_id", "file_name", "line_no", "record")

    n_quotes = F.octet_length("record") - F.octet_length(
        F.replace("record", F.lit('"'))
    )
    odd_quote_lines = materialize(lines.filter(n_quotes % 2 == 1))
    if not odd_quote_lines.isEmpty():
        spans = _drop_overlapping_spans(
            _find_valid_spans(lines, odd_quote_lines, n_fields, sep)
        )
        merged_record = F.when(
            F.col("line_id") == F.col("first"), F.col("whole")
        ).otherwise("")
        replacements = _explode_span_lines(spans).select(
            "line_id", merged_record.alias("whole")
        )
        lines = lookup(lines, replacements, ["line_id"], ["line_id"])
        lines = lines.withColumn("record", F.coalesce("whole", "record"))

    record = F.col("record")
    stripped_record = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    non_blank_lines = lines.filter(F.btrim(record, F.lit(" \t\r")) != "")
    return non_blank_lines.select(
        "file_name", "line_no", stripped_record.alias("record")
    )


def _find_valid_spans(
    lines: DataFrame, odd_quote_lines: DataFrame, n_fields: int, sep: str
) -> DataFrame:
    """Return `(pair, first, last, whole)` for consecutive odd-quote lines enclosing a valid record."""
    file_key = F.col("line_id") - F.col("line_no")
    ranked = with_position(
        odd_quote_lines.withColumn("file", file_key), ["line_id"], few_groups=True
    )
    opening = ranked.selectExpr(
        "file", "position AS pair", "line_id AS first", "record AS head"
    )
    closing = ranked.selectExpr(
        "file", "position - 1 AS pair", "line_id AS last", "record AS tail"
    )
    pairs = (
        opening.join(closing, ["file", "pair"])
        .filter(F.col("last") - F.col("first") < MAX_RECORD_LINES)
        .filter(
            F.concat_ws("\n", "head", "tail").rlike(_build_record_pattern(sep, "*"))
        )
        .select("pair", "first", "last")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "record")))["record"]
    return (
        lookup(lines, _explode_span_lines(pairs), ["line_id"], ["line_id"], "inner")
        .groupBy(pairs.columns)
        .agg(F.array_join(sorted_lines, "\n").alias("whole"))
        .filter(F.col("whole").rlike(_build_record_pattern(sep, f"{{{n_fields - 1}}}")))
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep alternate spans in each overlapping chain: a line cannot both end and start a record."""
    ranked = with_position(materialize(spans), ["pair"], few_groups=True)
    chained = ranked.withColumn("chain", F.col("pair") - F.col("position"))
    chain_starts = chained.groupBy("chain").agg(F.min("pair").alias("start"))
    return lookup(chained, chain_starts, ["chain"], ["pair"]).filter(
        "(pair - start) % 2 = 0"
    )


def _explode_span_lines(spans: DataFrame) -> DataFrame:
    return spans.withColumn("line_id", F.explode(F.sequence("first", "last")))


def _build_record_pattern(sep: str, quantifier: str) -> str:
    """Build a regex for a record whose fields are fully quoted or contain no quotes.

    Inner quotes must be doubled. `quantifier` sets how many fields follow the first.
    """
    sep = re.escape(sep)
    field = rf'(?: *+"(?:[^"]++|"")*+" *+|[^"\n{sep}]*+)'
    return rf"\A{field}(?:{sep}{field}){quantifier}+\r?\z"
