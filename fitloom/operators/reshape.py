"""Moving between one column per series and one row per series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column, literal


def unpivot(
    df: DataFrame,
    keep: Sequence[ColumnOrName],
    cells: Mapping[str, Column],
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """One row per input row and entry of `cells`, with the entry's key and value, null or not."""
    entries = [
        F.struct(F.lit(key).alias(name), cell.alias(value))
        for key, cell in cells.items()
    ]
    return df.select(*map(column, keep), F.inline(F.array(*entries)))


def unpivot_and_cast(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """`stack` for columns of different types: (column_name, value) with every value cast."""
    return unpivot(df, keep, {name: column(name).cast(data_type) for name in columns})


def to_long(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str
) -> DataFrame:
    """One row per non-null cell of `columns`."""
    cells = unpivot(
        df, ids, {source: column(source) for source in columns}, name, value
    )
    return cells.filter(column(value).isNotNull())


def to_wide(
    df: DataFrame,
    index: Sequence[str],
    key: str,
    levels: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per `index`, with a column per value and level as named by `wide_names`.

    `df` has at most one row per index and level of the text column `key`. Empty cells are null.
    """
    if not levels:
        return df.select(*map(column, index)).distinct()
    slot = F.array_position(literal(list(levels), "array<string>"), column(key))
    wide = (
        df.withColumn("_slot", slot)
        .groupBy(*map(column, index))
        .pivot("_slot", list(range(1, len(levels) + 1)))
        .agg(
            *[
                F.max(column(name)).alias(f"v{place}")
                for place, name in enumerate(values)
            ]
        )
    )
    by_level = zip(
        *[build_wide_column_names(name, levels) for name in values], strict=True
    )
    return wide.toDF(*index, *[name for names in by_level for name in names])


def pivot_to_arrays(
    df: DataFrame, index: Sequence[str], key: str, values: Sequence[str]
) -> DataFrame:
    """`to_wide` with arrays for columns: `key` lists all levels, sorted, and each value follows it.

    The plan is the same however many levels there are.
    """
    all_levels = df.agg(F.collect_set(column(key))).scalar()
    cell = F.struct(*map(column, [key, *values]))

    def empty_cell(level: Column) -> Column:
        return F.struct(level.alias(key), *[F.lit(None).alias(name) for name in values])

    absent = F.transform(F.array_except("_levels", F.col("_cells")[key]), empty_cell)
    arrays = [F.col("_cells")[name].alias(name) for name in (key, *values)]
    return (
        df.groupBy(*map(column, index))
        .agg(F.collect_list(cell).alias("_cells"))
        .withColumn("_levels", all_levels)
        .withColumn("_cells", F.sort_array(F.concat("_cells", absent)))
        .select(*map(column, index), *arrays)
    )


def build_wide_column_names(value: str, levels: Sequence[str]) -> list[str]:
    """`<value>_<level>` per level. Column names ignore case, so a clash gets a trailing '_'."""
    names, taken = [], set()
    for level in levels:
        name = f"{value}_{level}"
        while name.casefold() in taken:
            name += "_"
        taken.add(name.casefold())
        names.append(name)
    return names
