"""Helpers for quoting column names, building small literals and avoiding repeated evaluation."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier. It may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a column by exact name, treating dots as part of the name, not as field access."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array, map or struct literal in a single call that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_pushdown_barrier(value: Column) -> Column:
    """Evaluate `value` once per row, even if downstream filters reference it many times.

    Predicate pushdown inlines a regular projection into every predicate pushed past it, but does
    not inline the output of a generator.
    """
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func`. Spark otherwise recomputes a window value per use."""
    return F.transform(F.array(value), func)[0]
