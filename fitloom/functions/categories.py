"""Stateless encoders: fixed vocabularies, bucketing and feature hashing."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column, literal
from fitloom.functions.draws import portable_hash


def map_values(
    value: ColumnOrName, mapping: Mapping[str, object], to: str = "string"
) -> Column:
    """Map strings to values of type `to` by exact match. Unmapped strings become null."""
    return F.try_element_at(literal(dict(mapping), f"map<string, {to}>"), column(value))


def one_hot(position: ColumnOrName, size: int) -> Column:
    """Return a one-hot array of length `size` for a 1-based `position`; all zeros for 0 or null."""
    template = literal([0] * (size - 1) + [1] + [0] * size, "array<int>")
    start = size + 1 - F.coalesce(column(position), F.lit(0)).cast("int")
    return F.slice(template, start, size)


def vocabulary_encode(value: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """One-hot encode `value` in `vocabulary` order. Null and unknown values encode as all zeros."""
    position = F.array_position(
        literal(list(vocabulary), "array<string>"), column(value)
    )
    return one_hot(position, len(vocabulary))


def bucketize(value: ColumnOrName, boundaries: Sequence[float]) -> Column:
    """Return the left-closed bucket index of `value`: the number of boundaries at or below it."""
    value = column(value)
    lower_edges = F.filter(
        literal(list(boundaries), "array<double>"), lambda edge: edge <= value
    )
    return F.when(value.isNotNull() & ~F.isnan(value), F.size(lower_edges))


def equal_width_boundaries(low: float, high: float, step: float) -> list[float]:
    """Return boundaries `step` apart in [`low`, `high`), with both limits truncated toward zero."""
    start, stop = math.trunc(low), math.trunc(high)
    edges = (
        start + step * index for index in range(math.ceil((stop - start) / step) + 1)
    )
    return [edge for edge in edges if edge < stop]


def hash_bucket(value: ColumnOrName, n_buckets: int) -> Column:
    """Hash a value of any cardinality to a stable bucket from 0 to `n_buckets - 1`."""
    return feature_cross([value], n_buckets)


def feature_cross(values: Sequence[ColumnOrName], n_buckets: int) -> Column:
    """Hash an ordered combination of values to a stable bucket from 0 to `n_buckets - 1`."""
    return (portable_hash(*values) % n_buckets).cast("int")
