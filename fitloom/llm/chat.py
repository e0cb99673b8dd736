"""Format conversations as training text with a loss mask, using only native Spark expressions."""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.columns import bind_once
from fitloom.llm.expressions import running_totals

TURNS_PER_SEGMENT = 256
_SPANS_SCHEMA = "array<struct<start:bigint,length:bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start role text_start text turn_end`.

    Consecutive rows with the same role are merged into one turn, separated by `text_break`.
    These four markers and the `reserved` strings are control strings. A control string within a
    role or text is escaped by inserting a backslash after its first character, even if it is
    already escaped. All other text is unchanged, and input text can never be parsed as a marker.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    text_break: str = "<|more|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self.control_strings
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        suffixes = "".join(control[1:] for control in controls)
        if any(
            a[0] in suffixes or a.startswith(b) for a, b in permutations(controls, 2)
        ):
            raise ValueError("control strings must not be able to overlap")

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.text_start,
            self.text_break,
            self.turn_end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opening(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opening() + r"\\", "$1")

    def _opening(self) -> str:
        """Return a regex that captures the first character of a control string, escaped or not."""
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})"
            for c in self.control_strings
        )
        return f"({'|'.join(patterns)})"


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format `turns (conv_id, turn, role, text)` as `(conv_id, text, loss_spans)` per conversation.

    `loss_spans` holds the zero-based `(start, length)`, in UTF-8 bytes, of each trained role's
    messages. Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept.
    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation.
    Extra columns are ignored, and empty input produces empty output.

    Only multi-segment conversations are shuffled a second time, as formatted text. If a
    conversation may be too large for a single value, store the result of `format_segments` instead.
    """
    segments = format_segments(turns, template, turns_per_segment)
    parts = F.sort_array(F.collect_list(F.struct("segment", "text", "loss_spans")))
    multi_segment = (
        segments.filter("n_segments > 1").groupBy("conv_id").agg(parts.alias("parts"))
    )
    single_segment = segments.filter("n_segments = 1").select(
        "conv_id", "text", "loss_spans"
    )
    return single_segment.unionByName(
        multi_segment.select("conv_id", *_concat_parts(F.col("parts")))
    )


def format_segments(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format conversations as segments: `(conv_id, segment, n_segments, text, loss_spans)`.

    A segment covers `turns_per_segment` turn numbers, which spreads a large conversation across
    tasks. Segments are numbered from 1 and concatenate to the text from `format_conversations`.
    """
    turn_bucket = F.floor(F.col("turn") / turns_per_segment)
    rows = turns.select(
        F.struct("conv_id", turn_bucket.alias("stretch")).alias("place"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    segments = (
        rows.groupBy("place")
        .agg(sorted_rows.alias("rows"))
        .join(_compute_segment_metadata(rows), "place")
    )
    parts = _render_turns(_merge_consecutive_roles(F.col("rows")), template)
    formatted = bind_once(
        parts, lambda bound_parts: F.struct(*_concat_parts(bound_parts))
    )
    return segments.select(
        "place.conv_id", "segment", "n_segments", F.inline(F.array(formatted))
    )


def parse_turns(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted conversation back into its ordered `(role, text)` rows."""

    def build_row(role: Column, message: Column) -> Column:
        role = template.unescape(role)
        message = template.unescape(message)
        return F.struct(role.alias("role"), message.alias("text"))

    def parse_turn(turn: Column) -> Column:
        role, body = (
            F.split(turn, re.escape(template.text_start))[index] for index in (0, 1)
        )
        texts = F.split(
            F.replace(body, F.lit(template.turn_end)), re.escape(template.text_break)
        )
        return bind_once(
            role,
            lambda name: F.transform(texts, lambda message: build_row(name, message)),
        )

    turns = F.filter(
        F.split(text, re.escape(template.turn_start)), lambda _, index: index > 0
    )
    return F.flatten(F.transform(turns, parse_turn))


def extract_loss_texts(
    text: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(raw: Column, span: Column) -> Column:
        return template.unescape(
            F.substr(raw, span["start"] + 1, span["length"]).cast("string")
        )

    return bind_once(
        text.cast("binary"),
        lambda raw: F.transform(spans, lambda span: extract_span(raw, span)),
    )


def _compute_segment_metadata(rows: DataFrame) -> DataFrame:
    """Compute each segment's number, the segment count and the preceding role, reading no text."""
    conversation_window = Window.partitionBy("place.conv_id")
    ordered_window = conversation_window.orderBy(
        F.col("place.stretch").asc_nulls_last()
    )
    last_rows = rows.groupBy("place").agg(F.max(F.struct("turn", "role")).alias("last"))
    return last_rows.select(
        "place",
        F.row_number().over(ordered_window).alias("segment"),
        F.count("*").over(conversation_window).alias("n_segments"),
        F.lag("last.role").over(ordered_window).alias("open_role"),
    )


def _merge_consecutive_roles(rows: Column) -> Column:
    """Merge each run of sorted rows with the same role into one `(role, texts)` struct."""

    def append_run_start(acc: Column, index: Column) -> Column:
        is_same_role = rows[index]["role"] == F.get(rows, index - 1)["role"]
        return F.when(is_same_role, acc).otherwise(F.array_append(acc, index))

    def build_run(start: Column, end: Column) -> Column:
        run_rows = F.slice(rows, start + 1, F.coalesce(end, F.size(rows)) - start)
        return F.struct(
            rows[start]["role"].alias("role"), run_rows["text"].alias("texts")
        )

    indexes = F.sequence(F.lit(0), F.size(rows) - 1)
    run_starts = F.aggregate(indexes, F.array().cast("array<int>"), append_run_start)
    return bind_once(
        run_starts,
        lambda starts: F.transform(
            starts, lambda start, i: build_run(start, F.get(starts, i + 1))
        ),
    )


def _render_turns(runs: Column, template: ChatTemplate) -> Column:
    """Render each message, prefixed with its template markers, as a `(text, loss_spans)` part."""
    open_role = F.col("open_role")
    empty_spans = F.array().cast(_SPANS_SCHEMA)

    def build_part(text: Column, spans: Column) -> Column:
        return F.struct(text.alias("text"), spans.alias("loss_spans"))

    def render_run(run: Column, run_index: Column) -> Column:
        prev_turn_end = F.when(
            (run_index > 0) | open_role.isNotNull(), template.turn_end
        ).otherwise("")
        role = template.escape(run["role"])
        header = F.concat(
            prev_turn_end, F.lit(template.turn_start), role, F.lit(template.text_start)
        )
        is_continuation = (run_index == 0) & (run["role"] == open_role)

        def render_message(text: Column, index: Column) -> Column:
            prefix = F.when(
                (index > 0) | is_continuation, template.text_break
            ).otherwise(header)
            span = F.array(F.struct(F.octet_length(prefix), F.octet_length(text))).cast(
                _SPANS_SCHEMA
            )
            is_trained_role = run["role"].isin(*template.trained_roles)
            return build_part(
                F.concat(prefix, text),
                F.when(is_trained_role, span).otherwise(empty_spans),
            )

        return F.transform(F.transform(run["texts"], template.escape), render_message)

    suffix = F.when(
        F.col("segment") == F.col("n_segments"), template.turn_end
    ).otherwise("")
    return F.array_append(
        F.flatten(F.transform(runs, render_run)), build_part(suffix, empty_spans)
    )


def _concat_parts(parts: Column) -> list[Column]:
    """Concatenate parts into `text` and `loss_spans` columns, adjusting the span offsets."""

    def shift_spans(part: Column, end: Column) -> Column:
        offset = end - F.octet_length(part["text"])
        return F.transform(
            part["loss_spans"],
            lambda span: span.withField("start", span["start"] + offset),
        )

    end_offsets = running_totals(
        F.transform(parts, lambda part: F.octet_length(part["text"]))
    )
    spans = F.flatten(F.zip_with(parts, end_offsets, shift_spans))
    return [F.array_join(parts["text"], "").alias("text"), spans.alias("loss_spans")]
