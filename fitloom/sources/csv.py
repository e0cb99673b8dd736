"""CSV I/O for the standard dialect and the looser ones common in public datasets."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fitloom.functions.columns import column, with_pushdown_barrier
from fitloom.functions.dates import to_period
from fitloom.sources.records import read_records

MALFORMED_LINE_COLUMN = "malformed_line"

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
_DEFAULT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With Spark's default `nullValue`, a quoted empty string would be read as null.
_UNUSED_NULL_TOKEN = uuid.uuid4().hex


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition, each with a header, to a new directory."""
    df.write.options(**_DEFAULT_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    columns: Sequence[str] | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files with a header, selecting only `columns` if given.

    If `schema` is omitted it is inferred, which costs an extra pass. Quoted values may span lines,
    large files remain splittable, and an unmatched quote affects only its own line.
    """
    csv_options = {**_DEFAULT_CSV_OPTIONS, "nullValue": _UNUSED_NULL_TOKEN, **options}
    names = (
        _read_header(spark, path, csv_options)
        if schema is None
        else _to_struct_type(schema).names
    )
    records = _read_data_records(spark, path, len(names), csv_options)
    if schema is None:
        reader = spark.read.options(
            **{**csv_options, "header": False, "inferSchema": True}
        )._jreader
        string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        string_dataset = getattr(records.select("record")._jdf, "as")(string_encoder)
        schema = DataFrame(reader.csv(string_dataset), spark).toDF(*names).schema
    df = _parse_csv_records(records, _to_struct_type(schema), csv_options)
    return df.select(*map(column, columns or names))


def read_csv_permissive(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Read the columns in `schema`, matched by header name, and keep malformed records.

    `malformed_line` holds the raw text of each record that violates the schema and is null
    otherwise. All files must have the same header; columns not in `schema` are dropped.
    """
    csv_options = {
        **_DEFAULT_CSV_OPTIONS,
        "nullValue": _UNUSED_NULL_TOKEN,
        "enforceSchema": False,
        **options,
    }
    declared_schema = _to_struct_type(schema)
    header = _read_header(spark, path, csv_options)
    missing_cols = [name for name in declared_schema.names if name not in header]
    if missing_cols:
        raise ValueError(f"the files in {path} lack the columns {missing_cols}")
    fields = [
        (
            declared_schema[name]
            if name in declared_schema.names
            else StructField(name, StringType())
        )
        for name in header
    ]
    df = _parse_csv_records(
        _read_data_records(spark, path, len(header), csv_options),
        StructType(fields),
        csv_options,
    )
    return df.select(*map(column, declared_schema.names), MALFORMED_LINE_COLUMN)


def read_csv_dialect(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    null_token: str = "",
    encoding: str = "UTF-8",
    skip_first_line: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Read CSV files, matching columns to `schema` by position and trimming whitespace.

    `skip_first_line` skips a header or comment at the top of each file. If `strict`, a line with
    the wrong field count or a type mismatch fails the read. Otherwise its raw text is returned in
    an extra `malformed_line` column.
    """
    csv_options = {
        "header": skip_first_line,
        "nullValue": null_token,
        "encoding": encoding,
        "escape": '"',
        "ignoreLeadingWhiteSpace": True,
        "ignoreTrailingWhiteSpace": True,
        "mode": "FAILFAST" if strict else "PERMISSIVE",
    }
    struct = _to_struct_type(schema)
    df = _parse_csv_records(
        _read_data_records(spark, path, len(struct), csv_options), struct, csv_options
    )
    return df.drop(MALFORMED_LINE_COLUMN) if strict else df


def read_time_series(
    spark: SparkSession,
    path: str,
    time_col: str,
    freq: str = "day",
    date_parts: Sequence[str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read CSV files and set `time_col` to each row's date, truncated to the start of its period.

    The date is parsed from `time_col`, or built from the year, month and day columns named by
    `date_parts`, which it replaces. Columns are matched by header name. No rows are dropped:
    `malformed_line` holds the text of those that violate `schema` or have no valid date.
    """
    if schema is None:
        df = read_csv(spark, path).withColumn(
            MALFORMED_LINE_COLUMN, F.lit(None).cast("string")
        )
    else:
        df = read_csv_permissive(spark, path, schema)
    date_cols = [time_col] if date_parts is None else list(date_parts)
    parts = F.array(*[column(name).cast("string") for name in date_cols])
    date = F.array_join(parts, "-", null_replacement="?").try_cast("date")

    data_cols = [name for name in df.columns if name != MALFORMED_LINE_COLUMN]
    row_text = F.array_join(
        F.array(*[column(name).cast("string") for name in data_cols]), ",", ""
    )
    malformed = F.coalesce(
        MALFORMED_LINE_COLUMN, F.when(date.isNull(), row_text)
    ).alias(MALFORMED_LINE_COLUMN)
    other_cols = [column(name) for name in data_cols if name not in date_cols]
    return df.select(to_period(date, freq).alias(time_col), *other_cols, malformed)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _read_header(spark: SparkSession, path: str, csv_options: dict) -> list[str]:
    return spark.read.options(**csv_options).csv(path).columns


def _read_data_records(
    spark: SparkSession, path: str, n_fields: int, csv_options: dict
) -> DataFrame:
    """Read the non-header records. If `enforceSchema` is off, all headers must match."""
    dialect = {
        name: csv_options[name] for name in ("sep", "encoding") if name in csv_options
    }
    records = read_records(spark, path, n_fields, **dialect)
    is_header = (F.col("line_no") == 1) & F.lit(csv_options["header"])
    headers = (
        records.filter(is_header).select(F.replace("record", F.lit('"'))).distinct()
    )
    if not csv_options.get("enforceSchema", True) and headers.count() > 1:
        raise ValueError(f"the files in {path} have different headers")
    return records.filter(~is_header)


def _parse_csv_records(
    records: DataFrame, schema: StructType, csv_options: dict
) -> DataFrame:
    """Parse each record with `from_csv` into the columns of `schema` plus `malformed_line`."""
    options = {name: str(value) for name, value in csv_options.items()}
    schema_ddl = (
        StructType([*schema, StructField(MALFORMED_LINE_COLUMN, StringType())])
        .toNullable()
        .toDDL()
    )
    parse_expr = F.from_csv(
        "record",
        schema_ddl,
        {**options, "columnNameOfCorruptRecord": MALFORMED_LINE_COLUMN},
    )
    parsed = F.col("fields")
    return records.withColumn("fields", with_pushdown_barrier(parse_expr)).select(
        *(parsed[name].alias(name) for name in schema.names),
        F.when(parsed[MALFORMED_LINE_COLUMN].isNotNull(), F.col("record")).alias(
            MALFORMED_LINE_COLUMN
        ),
    )
