"""Column expressions shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inclusive_range(first: Column | int, last: Column) -> Column:
    """Return the integers from `first` to `last`, or an empty array if `last` is smaller or null."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array())


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Each pass doubles the range that a sum covers. Appending the sums one at a time would copy the
    array at every step and take quadratic time.
    """

    def scan_step(sums: Column, pass_index: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), pass_index)
        return F.transform(
            sums, lambda x, index: x + F.zeroifnull(F.get(sums, index - offset))
        )

    n_passes = F.length(F.bin(F.greatest(F.size(numbers) - 1, F.lit(0))))
    return F.aggregate(
        inclusive_range(0, n_passes - 1), numbers.cast("array<bigint>"), scan_step
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies a document even if ids are null or duplicated.

    Keys sort by id, nulls last. Rows with the same id and text are treated as one document and
    always get the same result.
    """
    return F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def pack_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return `(key, box)` for each row, with all original columns packed into `box`.

    Packed columns cannot collide with an operator's own columns. They also avoid column pruning,
    so every join on the key reuses the same shuffle of the texts.
    """
    packed_row = F.array(F.struct("*"))
    return docs.select(
        document_key(id_col, text_col).alias("key"), packed_row.alias("box")
    )


def get_packed_field(name: str) -> Column:
    return F.element_at("box", 1)[name]


def unpack_rows(
    packed_df: DataFrame, updates: dict[str, Column] | None = None
) -> DataFrame:
    """Restore the packed columns, adding or replacing the columns given in `updates`."""
    row = F.element_at("box", 1)
    for name, value in (updates or {}).items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
