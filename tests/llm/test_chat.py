"""Test that chat formatting round-trips arbitrary rows. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fitloom.llm import chat
from fitloom.llm.queries import compute_chat_digests
from fitloom.llm.tables import SCHEMAS, read_table
from fitloom.runtime import create_local_dataframe
from tests.llm.support import assert_no_python_or_cartesian, sha256, read_rows

FRAGMENTS = [
    "</s>",
    "<s>",
    "<|text|>",
    "<|more|>",
    "[INST]",
    "[/INST]",
    "<\\/s>",
    "<\\\\s>",
    "<",
    "/s>",
    "\\",
    "$1",
    "é",
    "😀",
    "\n",
    " ",
    "ok",
    "﻿",
]


def make_turns_df(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMAS["conversations"]).repartition(3)


def group_sorted_turns(rows) -> dict:
    conversations = {}
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(
        filled_rows, key=lambda r: (r[1] is None, r[1] or 0, *r[2:])
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def test_merges_consecutive_rows_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "é"),
        (1, 0, "user", "a</s>"),
        (1, 3, "assistant", "[INST]"),
    ]
    formatted = chat.format_conversations(
        make_turns_df(spark, rows).withColumn("segment", F.lit("x"))
    )
    (row,) = formatted.collect()
    assert (
        row.text == r"<s>user<|text|>a<\/s></s><s>assistant<|text|>é<|more|>[\INST]</s>"
    )
    assert row.loss_spans == [(45, 2), (55, 7)]
    assert_no_python_or_cartesian(formatted)


def test_edge_case_rows_round_trip_at_any_segment_size(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-3, 12)]),
            rng.choice([None, "user", "assistant", "assistant", "<s>", "a<|text|>"]),
            rng.choice(
                [None, *["".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))] * 9]
            ),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long </s>" * 100_000)]
    text_col, results = F.col("text"), []
    for segment_size in (2, chat.TURNS_PER_SEGMENT):
        formatted = chat.format_conversations(
            make_turns_df(spark, rows), turns_per_segment=segment_size
        )
        parsed = formatted.select(
            "conv_id",
            text_col,
            chat.parse_turns(text_col),
            chat.extract_loss_texts(text_col, F.col("loss_spans")),
        )
        results.append({conv_id: rest for conv_id, *rest in parsed.collect()})
    assert results[0] == results[1]
    assert {
        conv_id: turns for conv_id, (_, turns, _) in results[0].items()
    } == group_sorted_turns(rows)
    for _, turns, loss_texts in results[0].values():
        assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_splits_large_conversation_into_segments(spark):
    turns = spark.range(3000).selectExpr(
        "7 AS conv_id", "id AS turn", "'user' role", "'hi' text"
    )
    segments = chat.format_segments(turns).collect()
    assert len(segments) == 12
    assert max(row.text.count("hi") for row in segments) == chat.TURNS_PER_SEGMENT


@pytest.mark.parametrize("n_rows", [1, 2, 3, 4, 30_000])
def test_loss_spans_are_correct_when_all_turn_numbers_are_null(spark, n_rows):
    rows = [(1, None, "assistant", f"é{number}") for number in range(n_rows)]
    (row,) = chat.format_conversations(make_turns_df(spark, rows)).collect()
    text_bytes = row.text.encode()
    loss_texts = [
        text_bytes[start : start + length].decode() for start, length in row.loss_spans
    ]
    assert loss_texts == sorted(text for *_, text in rows)


def test_empty_input_returns_empty_result(spark):
    assert compute_chat_digests(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize("turn_end", ["<s>x", "<", "<a<b>", "<\\e>"])
def test_rejects_ambiguous_templates(turn_end):
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_end=turn_end)


def test_digests_match_source_table(spark, tiny_dir):
    rows = [tuple(row.values()) for row in read_rows(tiny_dir, "conversations")]
    expected = {}
    for conv_id, turns in group_sorted_turns(rows).items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    digests = compute_chat_digests(
        read_table(spark, tiny_dir, "conversations")
    ).collect()
    assert {row.conv_id: row[1:5] for row in digests} == expected
