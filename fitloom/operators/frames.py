"""Column selection and row filtering."""

import calendar
import datetime as dt
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from fitloom.functions.columns import ColumnOrName, column, quoted
from fitloom.functions.numbers import finite_or_null, is_finite

FLOATING_POINT_TYPES = (FloatType, DoubleType)

TypeFilter = type[DataType] | tuple[type[DataType], ...]


def select_features(
    df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select `columns` in order, renaming any that appear in `rename`."""
    rename = rename or {}
    return df.select(*[column(name).alias(rename.get(name, name)) for name in columns])


def get_columns_by_type(
    df: DataFrame, include: TypeFilter = DataType, exclude: TypeFilter = ()
) -> list[str]:
    """Return the names of columns whose data type matches `include` but not `exclude`."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, include)
        and not isinstance(field.dataType, exclude)
    ]


def align_columns(df: DataFrame, schema: StructType, fill: object = None) -> DataFrame:
    """Cast `df` to `schema`, dropping extra columns and filling missing ones with `fill`."""
    existing_cols = set(df.columns)
    exprs = {
        name: column(name) if name in existing_cols else F.lit(fill)
        for name in schema.names
    }
    return df.select(
        *[exprs[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def build_finite_value_exprs(
    df: DataFrame, columns: Collection[str]
) -> dict[str, Column]:
    """Return an expression per column that replaces NaN and infinite values with null."""
    float_cols = set(get_columns_by_type(df, FLOATING_POINT_TYPES))
    return {
        name: finite_or_null(name) if name in float_cols else column(name)
        for name in columns
    }


def nullify_non_finite(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace NaN and infinite values in `columns` with null."""
    float_cols = [
        name
        for name in get_columns_by_type(df, FLOATING_POINT_TYPES)
        if name in columns
    ]
    return df.withColumns(build_finite_value_exprs(df, float_cols))


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of `columns` (default: all columns)."""
    float_cols = set(get_columns_by_type(df, FLOATING_POINT_TYPES))
    is_complete = F.lit(True)
    for name in df.columns if columns is None else columns:
        is_complete &= (
            is_finite(name) if name in float_cols else column(name).isNotNull()
        )
    return df.filter(is_complete)


def filter_bounds(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Keep rows where every column in `bounds` is strictly within its (low, high) range."""
    for name, (low, high) in bounds.items():
        df = df.filter((column(name) > low) & (column(name) < high))
    return df


def filter_by_values(df: DataFrame, col_name: str, values: Collection) -> DataFrame:
    """Keep rows where `col_name` is one of `values`."""
    return df.filter(column(col_name).isin(list(values)))


def filter_date_range(
    df: DataFrame, time_col: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Keep rows from `start` to `end` inclusive, each given as an ISO year, month or date.

    For example, `filter_date_range(df, "day", "2017", "2017-08")` keeps 2017-01-01 to 2017-08-31.
    """
    if start is not None:
        df = df.filter(column(time_col) >= _parse_period_bounds(start)[0])
    if end is not None:
        df = df.filter(
            column(time_col) < F.date_add(F.lit(_parse_period_bounds(end)[1]), 1)
        )
    return df


def _parse_period_bounds(period: str) -> tuple[dt.date, dt.date]:
    match [int(part) for part in period.split("-")]:
        case [year]:
            return dt.date(year, 1, 1), dt.date(year, 12, 31)
        case [year, month]:
            last_day = calendar.monthrange(year, month)[1]
            return dt.date(year, month, 1), dt.date(year, month, last_day)
        case _:
            return dt.date.fromisoformat(period), dt.date.fromisoformat(period)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version_col`.

    Rows with the same key and version must be identical. Partial aggregation reduces a hot key to
    one row per task before the shuffle.
    """
    latest_exprs = [
        F.max_by(column(name), column(version_col)).alias(name)
        for name in df.columns
        if name not in (*keys, version_col)
    ]
    return df.groupBy(*map(column, keys)).agg(
        F.max(column(version_col)).alias(version_col), *latest_exprs
    )


def top_k(
    df: DataFrame,
    by: ColumnOrName,
    k: int,
    tiebreakers: Sequence[str],
    ascending: bool = False,
) -> DataFrame:
    """Return the `k` rows with the largest `by`, or the smallest if `ascending`.

    Each task emits only its local top `k`.
    """
    sort_key: Column = (
        column(by).asc_nulls_last() if ascending else column(by).desc_nulls_last()
    )
    return df.orderBy(sort_key, *map(quoted, tiebreakers)).limit(k)
