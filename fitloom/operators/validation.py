"""Data quality checks that validate a DataFrame against declared expectations.

Every check returns rows of (rule, column_name, violations, passed, min_value, max_value), so
reports can be unioned and all failures are reported together.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import ColumnOrName, column
from fitloom.functions.numbers import finite_or_null
from fitloom.operators.frames import FLOATING_POINT_TYPES, TypeFilter
from fitloom.operators.profile import count_nulls

ALL_COLUMNS = "*"


@dataclass(frozen=True)
class ColumnExpectation:
    """The inclusive value range and allowed data types for a column."""

    low: float
    high: float
    types: TypeFilter = FLOATING_POINT_TYPES


def validate_schema(
    df: DataFrame,
    expectations: Mapping[str, ColumnExpectation],
    parse_strings: bool = False,
) -> DataFrame:
    """Check the 'type' and 'range' rules per column. A missing column fails 'type' on every row.

    With `parse_strings` (e.g. for CSV input), a value passes 'type' if it can be cast to a double.
    """
    rule_results = []
    for col_name, expectation in expectations.items():
        if col_name in df.columns:
            value = finite_or_null(column(col_name).try_cast("double"))
            has_valid_type = F.lit(
                isinstance(df.schema[col_name].dataType, expectation.types)
            )
            if parse_strings:
                has_valid_type = column(col_name).try_cast("double").isNotNull()
            type_violations = F.count_if(column(col_name).isNotNull() & ~has_valid_type)
        else:
            value = F.lit(None).cast("double")
            type_violations = F.count("*")
        range_violations = F.count_if(~value.between(expectation.low, expectation.high))
        rule_results.append(
            _build_rule_result("type", F.lit(col_name), type_violations)
        )
        rule_results.append(
            _build_rule_result(
                "range", F.lit(col_name), range_violations, F.min(value), F.max(value)
            )
        )
    return df.agg(F.array(*rule_results).alias("findings")).select(F.inline("findings"))


def validate_shape(df: DataFrame, n_rows: int, n_columns: int) -> DataFrame:
    """Check the 'row_count' and 'column_count' rules, plus a 'not_null' rule per column."""
    all_columns = F.lit(ALL_COLUMNS)
    rule_results = F.array(
        _build_rule_result("row_count", all_columns, F.abs(F.count("*") - n_rows)),
        _build_rule_result(
            "column_count", all_columns, F.lit(abs(len(df.columns) - n_columns))
        ),
    )
    shape_report_df = df.agg(rule_results.alias("findings")).select(
        F.inline("findings")
    )
    null_report_df = count_nulls(df, df.columns).select(
        F.inline(F.array(_build_rule_result("not_null", "column_name", "n_null")))
    )
    return null_report_df.unionByName(shape_report_df)


def verdict(report_df: DataFrame) -> DataFrame:
    """Summarize a report in one row: whether all rules `passed`, `n_rules` and `n_failed`."""
    n_failed = F.count_if(~F.col("passed"))
    return report_df.agg(
        (n_failed == 0).alias("passed"),
        F.count("*").alias("n_rules"),
        n_failed.alias("n_failed"),
    )


def _build_rule_result(
    rule: str,
    col_name: ColumnOrName,
    violations: ColumnOrName,
    min_value: Column | None = None,
    max_value: Column | None = None,
) -> Column:
    violations = column(violations).cast("long")
    return F.struct(
        F.lit(rule).alias("rule"),
        column(col_name).alias("column_name"),
        violations.alias("violations"),
        (violations == 0).alias("passed"),
        F.lit(min_value).cast("double").alias("min_value"),
        F.lit(max_value).cast("double").alias("max_value"),
    )
