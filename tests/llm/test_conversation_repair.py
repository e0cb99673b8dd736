"""Test conversation repair against a brute-force search over edits. All conversations are synthetic."""

import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from fitloom.llm import role_edits
from fitloom.llm.conversation_repair import repair_conversations
from fitloom.llm.queries import compute_repair_digests
from fitloom.llm.tables import SCHEMAS
from fitloom.runtime import create_local_dataframe
from tests.llm.support import sha256

WHOLE = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def brute_force_repair(rows: list[tuple[str, str, str]]) -> tuple[int, str, tuple]:
    """Return the minimum-cost valid repair of `(role, text, fault)` rows, breaking ties by audit string."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, n_consumed, result = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if not BEGUN.fullmatch(initials) or (n_consumed, initials[-1:]) in visited:
            continue
        visited.add((n_consumed, initials[-1:]))
        if n_consumed == len(rows) and WHOLE.fullmatch(initials):
            return cost, audit, result
        edits = [(3, "I", 0, [(new_role, "")]) for new_role in ("user", "assistant")]
        for role, text, fault in rows[n_consumed : n_consumed + 1]:
            edits.append((4, "D", 1, []))
            if fault not in "bd":
                penalty = 3 * (fault == "t")
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (3 + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, step, added in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    n_consumed + step,
                    (*result, *added),
                ),
            )


def brute_force_digest(rows: list[tuple]) -> tuple:
    """Compute the expected digest columns for one conversation's `(turn, role, text)` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages = [row[1:] for row in rows]
    flagged_rows = []
    for position, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        faults = {
            "b": not last_char,
            "d": (role, text) in messages[:position],
            "t": last_char not in ".!?",
        }
        flagged_rows.append((role, text, next(filter(faults.get, faults), "-")))
    turns = {row[0] for row in rows} - {None}
    role_transitions = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(messages)]
    cost, audit, result = brute_force_repair(flagged_rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(sum(row[2] == fault for row in flagged_rows) for fault in "bdt"),
        sum(pair not in ("su", "ua", "au") for pair in role_transitions),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in result)),
    )


def assert_minimal_edits(symbols) -> None:
    runs = [(symbol, len(list(run))) for symbol, run in itertools.groupby(symbols)]
    expected = brute_force_repair([(initial, "", fault) for initial, fault in symbols])
    assert role_edits.find_min_cost_edits(runs) == expected[:2], symbols


@pytest.mark.parametrize("length", range(5))
def test_edits_match_brute_force_for_all_short_conversations(length):
    for symbols in itertools.product("s- u- a- ?- st ut at ub".split(), repeat=length):
        assert_minimal_edits(symbols)


def test_run_length_encoded_edits_match_brute_force():
    rng = random.Random(7)
    symbols = list(map("".join, itertools.product("sua?", "--tbd")))
    for _ in range(60):
        runs = [[symbol] * rng.randint(1, 23) for symbol in rng.choices(symbols, k=4)]
        assert_minimal_edits(list(itertools.chain(*runs)))


def test_very_long_run_needs_few_reconstruction_steps():
    misses_before = role_edits._reconstruct_edits.cache_info().misses
    assert role_edits.find_min_cost_edits([("u-", 3_000_000)]) == (
        4_500_000,
        "KR" * 1_500_000,
    )
    assert role_edits._reconstruct_edits.cache_info().misses - misses_before < 100


def test_segmented_conversations_match_brute_force(spark, many_partitions):
    rng = random.Random(8)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "", None]
    texts = [None, "", " \t", "Yes.", "No", "Whÿ?\n", " ", "long " * 20_000 + "!"]

    def random_row(turn_numbers: list) -> tuple:
        text = rng.choice([rng.choice(texts), f"Step {rng.random()}."])
        return rng.choice(turn_numbers), rng.choice(roles), text

    conversations = {
        n: [random_row([None, *range(-1, 9)]) for _ in range(n % 9)] for n in range(120)
    }
    conversations |= {
        None: [random_row([None])] * 3,
        500: [random_row(range(200)) for _ in range(240)],
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    conflicting_cols = dict.fromkeys(
        ["conversation", "position", "fault", "edit", "a.b"], F.lit("extra")
    )
    turns = create_local_dataframe(spark, rows, SCHEMAS["conversations"]).withColumns(
        conflicting_cols
    )
    actual = compute_repair_digests(
        turns, create_local_dataframe(spark, zip(conversations), "conv_id long")
    ).collect()
    expected = {
        conv_id: brute_force_digest(conv_rows)
        for conv_id, conv_rows in conversations.items()
    }
    assert (
        len(actual) == len(conversations)
        and {row[0]: row[1:] for row in actual} == expected
    )
    report = repair_conversations(turns, segment_rows=5).report.collect()
    assert all(row[1:8] == expected[row.conv_id][:7] for row in report)


def test_repaired_turns_are_renumbered_and_tagged_with_edits(spark):
    messages = [("system", "Be kind."), ("assistant", "Hi.")]
    messages += [("user", ""), ("user", "A?"), ("user", "B.")]
    rows = [(1, 10 * turn, *message) for turn, message in enumerate(messages)]
    turns = create_local_dataframe(spark, rows, SCHEMAS["conversations"])
    assert sorted(repair_conversations(turns).turns.collect()) == [
        (1, 0, "system", "Be kind.", "K"),
        (1, 1, "user", "", "I"),
        (1, 2, "assistant", "Hi.", "K"),
        (1, 3, "user", "A?", "K"),
        (1, 4, "assistant", "B.", "R"),
    ]
    assert [df.collect() for df in repair_conversations(turns.filter("false"))] == [
        [],
        [],
    ]
