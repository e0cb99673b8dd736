"""Series specification and calendar-aware operations for panel data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.columns import ColumnOrName, column
from fitloom.functions.dates import to_period
from fitloom.operators.splits import SPLIT, ceil_fraction, get_split_name
from fitloom.runtime import get_task_count, get_task_count_for_files

# Ticks are days for daily and weekly series, and months for monthly and yearly ones.
_TICKS_PER_STEP = {"day": 1, "week": 7, "month": 1, "year": 12}

SeriesKernel = Callable[[pa.Table], Mapping[str, object]]


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns (`keys`), date column (`time`) and frequency (`freq`) of a panel's series."""

    keys: tuple[str, ...]
    time: str
    freq: str = "day"

    def __post_init__(self):
        if self.freq not in _TICKS_PER_STEP:
            raise ValueError(f"unknown frequency {self.freq!r}")

    @property
    def index(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    @property
    def ticks_per_step(self) -> int:
        return _TICKS_PER_STEP[self.freq]

    def tick(self, date: ColumnOrName | None = None) -> Column:
        """Convert `date` (default: the time column) to an integer number of days or months."""
        date = column(self.time if date is None else date)
        if self.freq in ("day", "week"):
            return F.unix_date(date)
        return F.year(date) * 12 + F.month(date)

    def steps_since(
        self, start: ColumnOrName, date: ColumnOrName | None = None
    ) -> Column:
        """Return the number of whole steps from `start` to `date` (default: the time column)."""
        return ((self.tick(date) - self.tick(start)) / self.ticks_per_step).cast("int")

    def shifted(self, steps: Column | int, date: ColumnOrName | None = None) -> Column:
        """Return `date` (default: the time column) shifted forward by `steps` steps."""
        add_ticks = F.date_add if self.freq in ("day", "week") else F.add_months
        return add_ticks(
            column(self.time if date is None else date), steps * self.ticks_per_step
        )

    def ordered(self) -> WindowSpec:
        """Return the time-ordered window per series. All frames build on it and share one sort."""
        return Window.partitionBy(*self.keys).orderBy(self.tick())

    def frame(self, first: int | None = None, last: int | None = None) -> WindowSpec:
        """Return a range frame from step offset `first` through `last`; None means unbounded."""
        return self.ordered().rangeBetween(
            Window.unboundedPreceding if first is None else first * self.ticks_per_step,
            Window.unboundedFollowing if last is None else last * self.ticks_per_step,
        )

    def time_step(self) -> Column:
        """Return the number of calendar steps since the series' first row, starting at 0."""
        return self.steps_since(F.min(self.time).over(self.frame()))

    def length(self) -> Column:
        """Return the row count of the current row's series."""
        return F.count("*").over(self.frame())


def aggregate_series(
    df: DataFrame, series: SeriesSpec, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Aggregate to one row per series and period using the named `aggregations`."""
    period = to_period(series.time, series.freq).alias(series.time)
    return df.groupBy(*series.keys, period).agg(
        *[agg.alias(name) for name, agg in aggregations.items()]
    )


def sort_panel(
    df: DataFrame,
    series: SeriesSpec,
    n_partitions: int | None = None,
    resolve: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Range-partition and sort by series and time, so the written files support data skipping.

    `resolve` deduplicates the rows of each series and time without an additional shuffle.
    """
    partitioned_df = df.repartitionByRange(
        *([n_partitions] if n_partitions else []), *series.index
    )
    return (
        resolve(partitioned_df) if resolve else partitioned_df
    ).sortWithinPartitions(*series.index)


def fill_missing_periods(
    df: DataFrame, series: SeriesSpec, end: Column | None = None
) -> DataFrame:
    """Insert a row of nulls for each missing period, through `end` or the series' last row.

    Also adds `time_step` to all rows. Each row is exploded into the periods up to the next row,
    which avoids joining a calendar table.
    """
    window_exprs = {
        "_following": F.lead(series.time).over(series.ordered()),
        "_step": series.time_step(),
    }
    steps_to_end = F.lit(0) if end is None else series.steps_since(series.time, end)
    gap_size = F.coalesce(
        series.steps_since(series.time, "_following") - 1, steps_to_end
    )
    offset = F.col("_ahead")
    value_cols = [name for name in df.columns if name not in series.index]
    return (
        df.withColumns(window_exprs)
        .withColumn(
            "_ahead", F.explode(F.sequence(F.lit(0), F.greatest(gap_size, F.lit(0))))
        )
        .select(
            *series.keys,
            series.shifted(offset).alias(series.time),
            (F.col("_step") + offset).alias("time_step"),
            *[F.when(offset == 0, column(name)).alias(name) for name in value_cols],
        )
    )


def expand_future_periods(
    origins_df: DataFrame, series: SeriesSpec, horizon: int
) -> DataFrame:
    """Explode each row into one row per `step` from 1 to `horizon`, shifting its date to match."""
    exploded_df = origins_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return exploded_df.withColumn(series.time, series.shifted(F.col("step")))


def filter_by_min_length(df: DataFrame, series: SeriesSpec, min_rows: int) -> DataFrame:
    """Keep the series that have at least `min_rows` rows."""
    with_length_df = df.withColumn("_length", series.length())
    return with_length_df.where(F.col("_length") >= min_rows).drop("_length")


def sample_every_nth_period(
    df: DataFrame, series: SeriesSpec, n: int, start: str | None = None
) -> DataFrame:
    """Keep the periods 0, n, 2n, ... steps after `start` (default: each series' first date)."""
    steps = (
        series.time_step()
        if start is None
        else series.steps_since(F.lit(start).cast("date"))
    )
    with_steps_df = df.withColumn("_steps", steps)
    return with_steps_df.where(
        (F.col("_steps") >= 0) & (F.col("_steps") % n == 0)
    ).drop("_steps")


def split_by_time(
    df: DataFrame,
    series: SeriesSpec,
    last_n: int | None = None,
    fraction: float | None = None,
    cutoff: str | None = None,
    held_out: str = "valid",
) -> DataFrame:
    """Hold out each series' `last_n` rows, last `fraction` (rounded up) or rows after `cutoff`."""
    if sum(option is not None for option in (last_n, fraction, cutoff)) != 1:
        raise ValueError("give exactly one of `last_n`, `fraction` and `cutoff`")
    if cutoff is not None:
        is_held_out = F.col(series.time) > F.lit(cutoff).cast("date")
    else:
        holdout_size = (
            F.lit(last_n)
            if fraction is None
            else ceil_fraction(series.length(), fraction)
        )
        is_held_out = (
            F.row_number().over(series.ordered()) > series.length() - holdout_size
        )
    return df.withColumn(SPLIT, get_split_name(is_held_out, held_out))


def map_series(
    df: DataFrame,
    series: SeriesSpec,
    inputs: Mapping[str, ColumnOrName],
    kernel: SeriesKernel,
    result_schema: StructType | str,
    min_rows: int = 1,
) -> DataFrame:
    """Apply a NumPy `kernel` to every series with at least `min_rows` rows.

    The kernel receives the time column and `inputs`, sorted by time. It returns the columns of
    `result_schema`, or an empty result to skip the series. Key columns are prepended to the output.
    Inputs are evaluated after the shuffle, so wide derived features are never shuffled.
    """
    keys, time_col = list(series.keys), series.time
    result_fields = (
        StructType.fromDDL(result_schema)
        if isinstance(result_schema, str)
        else result_schema
    )
    schema = StructType(
        [*(df.schema[key] for key in keys), *result_fields]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(table: pa.Table) -> pa.Table:
        result = kernel(table.sort_by(time_col)) if table.num_rows >= min_rows else None
        if not result:
            return arrow_schema.empty_table()
        first_row_indices = np.zeros(len(next(iter(result.values()))), dtype=np.int64)
        return pa.table(
            {**{key: table[key].take(first_row_indices) for key in keys}, **result},
            arrow_schema,
        )

    n_partitions = max(get_task_count(df.sparkSession), get_task_count_for_files(df))
    partitioned_df = df.repartition(n_partitions, *keys) if keys else df
    input_exprs = [column(expr).alias(name) for name, expr in inputs.items()]
    return (
        partitioned_df.select(*keys, time_col, *input_exprs)
        .groupBy(*keys)
        .applyInArrow(apply_kernel, schema)
    )


def transform_series(
    df: DataFrame,
    series: SeriesSpec,
    inputs: Mapping[str, ColumnOrName],
    kernel: SeriesKernel,
    added_schema: str,
    min_rows: int = 1,
) -> DataFrame:
    """Add the `added_schema` columns via `map_series`, for a kernel with one result per row."""
    non_key_cols = [name for name in df.columns if name not in series.keys]

    def apply_with_passthrough(table: pa.Table) -> Mapping[str, object]:
        result = kernel(table)
        return result and {**{name: table[name] for name in non_key_cols}, **result}

    passthrough_inputs = {name: name for name in non_key_cols if name != series.time}
    result_schema = StructType(
        [*(df.schema[name] for name in non_key_cols), *StructType.fromDDL(added_schema)]
    )
    return map_series(
        df,
        series,
        {**passthrough_inputs, **inputs},
        apply_with_passthrough,
        result_schema,
        min_rows,
    )
