"""Repair conversations so they have an optional system row followed by alternating speakers.

Rows are sorted and checked for duplicates without their text, using range partitions that can split
a conversation of any size. Only a conversation's run-length-encoded symbols are collected in one
task, and they are no larger than the output audit. The text is shuffled once, to apply the edits.
"""

import re
from collections import Counter
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fitloom.llm.batches import limit_arrow_batch_size
from fitloom.llm.role_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    OTHER_ROLE,
    SOUND,
    TRUNCATED,
    Run,
    find_min_cost_edits,
)
from fitloom.operators.joins import lookup
from fitloom.operators.ranking import with_position
from fitloom.runtime import materialize_as_parquet

SEGMENT_ROWS = 4096
WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = ".!?"
# Allowed pairs of consecutive roles, identified by their initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_AUDIT_CHUNK_SIZE = 64
_RUN_PATTERN = re.compile(r"(..)\1*+")
_PLAN_SCHEMA = """blank long, duplicate long, truncated long, illegal long, cost long, n_turns long,
    pieces array<struct<letters: string, first_row: long, first_turn: long>>"""


class RepairResult(NamedTuple):
    """The repaired `turns (conv_id, turn, role, text, edit)`, renumbered from 0, and a report.

    `report` has one row per conversation: counts of missing turn numbers within its range (`gaps`),
    of `blank`, `duplicate` and `truncated` rows, and of `illegal` role transitions; the repair
    `cost`; the sequence of edit codes (`audit`); and the number of repaired turns (`n_turns`).
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> RepairResult:
    """Apply the minimum-cost edits to every conversation in `turns (conv_id, turn, role, text)`.

    Each row is assigned the first fault that applies: blank, duplicate (same role and text as an
    earlier row) or truncated (no sentence terminator at the end). Blank and duplicate rows must be
    deleted. Other rows are kept, assigned a new role or deleted, and empty rows can be inserted, at
    the costs in `role_edits`. Cost ties are broken by the smallest audit string in ASCII order.
    Roles are identified by their initials.

    Rows are ordered by turn (nulls first), then by role and text. Null roles and texts are treated
    as empty, and null ids form one conversation. Repeated rows count as duplicates. Texts are
    compared in full at any length. Extra columns are ignored; empty input produces empty output.
    """
    limit_arrow_batch_size(turns.sparkSession)
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256).substr(1, 32)
    )
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("message"),
    )
    indexed_rows = _add_faults_and_positions(rows)
    plans = materialize_as_parquet(_build_repair_plans(indexed_rows, segment_rows))
    metric_cols = "gaps", "blank", "duplicate", "truncated", "illegal", "cost"
    audit = F.array_join("pieces.letters", "").alias("audit")
    report = plans.select("conversation.conv_id", *metric_cols, audit, "n_turns")
    return RepairResult(_apply_edits(rows, indexed_rows, _steps(plans)), report)


def _add_faults_and_positions(rows: DataFrame) -> DataFrame:
    """Drop the text and add each row's `fault` (excluding duplicates) and global `position`.

    The text is included in the sort key only when it must break a tie with a different text.
    """
    keyed_rows = rows.withColumn("slot", F.struct("conversation", "turn", "role"))
    is_tied = (F.min(F.xxhash64("text")) < F.max(F.xxhash64("text"))).alias("is_tied")
    ties = keyed_rows.groupBy("slot").agg(is_tied).where("is_tied")

    trimmed = F.rtrim("text", F.lit(WHITESPACE))
    fault = (
        F.when(F.col("last") == "", BLANK)
        .when(F.col("last").isin(*SENTENCE_TERMINATORS), SOUND)
        .otherwise(TRUNCATED)
    )
    flagged_rows = (
        lookup(keyed_rows, ties, ["slot"], row_id=["message"])
        .withColumn("last", F.right(trimmed, F.lit(1)))
        .select(
            *(name for name in rows.columns if name != "text"),
            fault.alias("fault"),
            F.when(F.col("is_tied"), F.col("text")).alias("tiebreak"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    sort_keys = ["conversation", "turn", "role", "tiebreak", "copy"]
    return with_position(
        materialize_as_parquet(flagged_rows), sort_keys, few_groups=True
    )


def _build_repair_plans(indexed_rows: DataFrame, segment_rows: int) -> DataFrame:
    """Return each conversation's metrics, start position and audit, chunked into `pieces`."""
    first_occurrences = indexed_rows.groupBy("conversation", "message").agg(
        F.min("position").alias("position")
    )
    is_duplicate = F.col("is_original").isNull() & (F.col("fault") != BLANK)
    role_initial = F.left("role", F.lit(1))
    symbol = F.concat(
        F.when(role_initial.isin(*"sua"), role_initial).otherwise(OTHER_ROLE),
        F.when(is_duplicate, DUPLICATE).otherwise(F.col("fault")),
    )
    symbols = (
        indexed_rows.join(
            first_occurrences.selectExpr("position", "true AS is_original"),
            "position",
            "left",
        )
        .groupBy("conversation", F.expr(f"position div {segment_rows}"))
        .agg(
            F.min("position").alias("position"),
            F.concat_ws("", _collect_ordered(symbol)).alias("part"),
        )
        .groupBy("conversation")
        .agg(
            F.min("position").alias("start"),
            _collect_ordered(F.col("part")).alias("segments"),
        )
    )
    turn_span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1
    n_missing = F.coalesce(turn_span - F.count_distinct("turn"), F.lit(0)).try_cast(
        "long"
    )
    gaps = indexed_rows.groupBy("conversation").agg(n_missing.alias("gaps"))

    plan_type = to_arrow_type(StructType.fromDDL(_PLAN_SCHEMA))

    def plan_repairs(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _plan_conversation_repair(_runs(segments))
                for segments in batch.to_pylist()
            ],
            plan_type,
        )

    plans = symbols.withColumn(
        "plan", F.arrow_udf(plan_repairs, _PLAN_SCHEMA)("segments")
    )
    return plans.join(gaps, "conversation").select(
        "conversation", "start", "gaps", "plan.*"
    )


def _collect_ordered(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("position", value.alias("value"))))[
        "value"
    ]


def _runs(segments: list[str]) -> list[Run]:
    """Run-length encode the symbols, merging runs across segment boundaries."""
    run_matches = (
        match for segment in segments for match in _RUN_PATTERN.finditer(segment)
    )
    return [
        (symbol, sum(len(match[0]) for match in matches) // len(symbol))
        for symbol, matches in groupby(run_matches, lambda match: match[1])
    ]


def _plan_conversation_repair(runs: list[Run]) -> tuple:
    """Return one conversation's repair plan as a tuple matching `_PLAN_SCHEMA`."""
    fault_counts = Counter()
    for (_, fault), length in runs:
        fault_counts[fault] += length
    n_valid = sum(
        a[0] + b[0] in VALID_ROLE_TRANSITIONS for (a, _), (b, _) in pairwise(runs)
    )
    cost, audit = find_min_cost_edits(runs)

    chunks, n_rows, n_turns = [], 0, 0
    for start in range(0, len(audit), _AUDIT_CHUNK_SIZE):
        edit_codes = audit[start : start + _AUDIT_CHUNK_SIZE]
        chunks.append((edit_codes, n_rows, n_turns))
        n_rows += len(edit_codes) - edit_codes.count(INSERT)
        n_turns += len(edit_codes) - edit_codes.count(DELETE)
    n_invalid = n_rows - 1 - n_valid
    return (
        fault_counts[BLANK],
        fault_counts[DUPLICATE],
        fault_counts[TRUNCATED],
        n_invalid,
        cost,
        n_turns,
        chunks,
    )


def _steps(plans: DataFrame) -> DataFrame:
    """Return one row per output `turn`, with its `edit`, source `position` and target `speaker`."""

    def count_preceding_edits(exclude: str) -> Column:
        return F.length(F.replace(F.left("letters", "place"), F.lit(exclude)))

    turn = F.col("first_turn") + count_preceding_edits(exclude=DELETE)
    position = (
        F.col("start") + F.col("first_row") + count_preceding_edits(exclude=INSERT)
    )
    speaker = F.when((F.col("n_turns") - turn) % 2 == 0, "user").otherwise("assistant")
    return (
        plans.select("conversation", "start", "n_turns", F.inline("pieces"))
        .repartition("start", "first_row")
        .select("*", F.posexplode(F.split("letters", "")).alias("place", "edit"))
        .where(F.col("edit") != DELETE)
        .withColumns({"turn": turn, "position": position, "speaker": speaker})
        .select("conversation", "turn", "edit", "position", "speaker")
    )


def _apply_edits(
    rows: DataFrame, indexed_rows: DataFrame, edits: DataFrame
) -> DataFrame:
    messages = rows.drop("turn").dropDuplicates(["conversation", "message"])
    retained = (
        edits.where(F.col("edit") != INSERT)
        .join(indexed_rows.select("position", "message"), "position")
        .join(messages, ["conversation", "message"])
    )
    inserted = edits.where(F.col("edit") == INSERT)
    return retained.unionByName(inserted, allowMissingColumns=True).select(
        "conversation.conv_id",
        "turn",
        F.when(F.col("edit") == KEEP, F.col("role"))
        .otherwise(F.col("speaker"))
        .alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "edit",
    )
