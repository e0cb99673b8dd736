"""Tests for line deduplication against a brute-force reference, using synthetic lines."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from fitloom.llm import line_dedup, queries
from fitloom.llm.line_dedup import line_chunks, remove_repeated_lines
from tests.llm.support import (
    assert_no_python_or_cartesian,
    documents,
    random_words,
    read_rows,
)


def random_lines(seed: int, count: int) -> list[str]:
    words = random_words(seed, 8 * count)
    return [" ".join(words[start : start + 8]) for start in range(0, len(words), 8)]


def deduplicated_texts(docs, **options) -> dict:
    return dict(
        remove_repeated_lines(docs, **options).select("doc_id", "text").collect()
    )


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int = 2, min_bytes: int = 50
) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start, end in itertools.combinations(range(len(lines) + 1), 2):
            run = tuple(lines[start:end])
            if (
                run in seen
                and len(run) >= min_lines
                and len("".join(run).encode()) >= min_bytes
            ):
                removed.update(range(start, end))
            seen.add(run)
        result[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return result


def test_matches_brute_force_on_skewed_data(spark, tiny_dir, many_partitions):
    rng = random.Random(2)
    passage = random_lines(0, 12)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")]
    for doc_id in range(1000, 1300):
        lines = random_lines(doc_id, 8)
        offset = rng.randrange(9)
        shared = passage[rng.randrange(3) : rng.randrange(9, 13)]
        rows.append((doc_id, "\n".join(lines[:offset] + shared + lines[offset:])))
    docs = documents(spark, rows)
    actual = deduplicated_texts(docs)
    assert actual == brute_force_line_dedup(rows)
    after, before = (
        set("\n".join(texts.values()).split("\n")) for texts in (actual, dict(rows))
    )
    assert after >= before


def test_removes_duplicate_passage_at_any_offset(spark):
    passage = random_lines(0, 20)
    unique_lines = {offset: random_lines(offset + 1, 9) for offset in range(9)}
    rows = [
        (n, "\n".join(lines[:n] + passage + lines[n:]))
        for n, lines in unique_lines.items()
    ]
    expected = {n: "\n".join(lines) for n, lines in unique_lines.items()} | dict(
        rows[:1]
    )
    assert deduplicated_texts(documents(spark, rows)) == expected


def test_stored_documents_match_brute_force(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")]
    actual = queries.line_dedup(spark, tiny_dir).collect()
    assert {row.doc_id: row.text for row in actual} == brute_force_line_dedup(rows)
    assert all(row.n_chars == len(row.text) for row in actual)


def test_chunk_matching_alone_removes_interior_of_shifted_passage(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "short_runs", lambda text, *_: line_chunks(text.substr(1, 0))
    )
    passage = random_lines(0, 60)
    rows = [
        (n, "\n".join(random_lines(n + 1, n) + passage + random_lines(n + 11, 3)))
        for n in range(9)
    ]
    actual = deduplicated_texts(documents(spark, rows))
    assert all(
        set(actual[n].split("\n")).isdisjoint(passage[8:-8]) for n in range(1, 9)
    )


def test_runs_inside_removed_chunk_are_not_rehashed(spark):
    runs = line_dedup.short_runs(
        F.lit("\n".join(random_lines(0, 7))), F.lit([1, 2, 3]), 2, 50
    )
    assert spark.range(1).select(runs["start"]).first()[0] == [0, 4, 5]


def test_fully_removes_most_four_line_duplicates(spark):
    unique_lines = {n: random_lines(1000 + n, 6) for n in range(200)}
    rows = [
        (n, "\n".join(lines[:3] + random_lines(n // 2, 4) + lines[3:]))
        for n, lines in unique_lines.items()
    ]
    actual = deduplicated_texts(documents(spark, rows))
    assert all(actual[n] == text for n, text in rows[::2])
    assert sum(actual[n] == "\n".join(unique_lines[n]) for n in range(1, 200, 2)) >= 90


def test_fully_removes_all_two_and_three_line_duplicates(spark):
    unique_lines = {n: random_lines(1000 + n, 6) for n in range(200)}
    shared = {n: random_lines(n // 2, 2 + n // 100) for n in unique_lines}
    rows = [
        (n, "\n".join(lines[:3] + shared[n] + lines[3:]))
        for n, lines in unique_lines.items()
    ]
    expected = dict(rows) | {n: "\n".join(unique_lines[n]) for n in range(1, 200, 2)}
    assert deduplicated_texts(documents(spark, rows)) == expected


@pytest.mark.parametrize("per_line", [1, 2])
def test_fully_removes_long_passage_of_short_lines(spark, per_line):
    words = random_words(0, 60)
    passage = [
        " ".join(words[start : start + per_line]) for start in range(0, 60, per_line)
    ]
    unique_lines = {n: random_lines(n + 1, 4) for n in range(5)}
    rows = [
        (n, "\n".join(lines[:n] + passage + lines[n:]))
        for n, lines in unique_lines.items()
    ]
    expected = {n: "\n".join(lines) for n, lines in unique_lines.items()} | dict(
        rows[:1]
    )
    assert deduplicated_texts(documents(spark, rows)) == expected


@pytest.mark.parametrize("min_lines, min_bytes", [(2, 50), (3, 12), (2, 0)])
def test_respects_min_lines_and_min_bytes(spark, min_lines, min_bytes):
    rng = random.Random(3)
    choices = ["", "", "a", "0 a", "\u00e9" * 5, "b" * 17, "c" * 48]
    rows = [
        (n, "\n".join(rng.choices(choices, k=rng.randint(1, 30)))) for n in range(150)
    ]
    actual = deduplicated_texts(
        documents(spark, rows), min_lines=min_lines, min_bytes=min_bytes
    )
    assert actual == brute_force_line_dedup(rows, min_lines, min_bytes)


def test_removes_duplicate_spanning_many_empty_lines(spark):
    text = ("\n" * 10_000).join(["", "a" * 30, "b" * 30, ""])
    assert deduplicated_texts(documents(spark, [(1, text), (2, text)])) == {
        1: text,
        2: "",
    }


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    def colliding_line_chunks(text, min_lines):
        return F.transform(
            line_chunks(text, min_lines), lambda c: c.withField("hash", F.lit(0))
        )

    monkeypatch.setattr(line_dedup, "line_chunks", colliding_line_chunks)
    rows = [(n, "\n".join(random_lines(min(n, 2), 6))) for n in range(4)]
    assert deduplicated_texts(documents(spark, rows)) == dict(rows) | {3: ""}


def test_handles_edge_case_rows(spark):
    text = "\n".join(random_lines(1, 6))
    long_passage = random_lines(2, 20_000)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, "a\nb"),
        (5, "a\nb"),
    ]
    rows += [(6, "\n".join(long_passage * 2)), (7, "\n\n\n")]
    conflicting_columns = ("key", "box", "removed", "a.b", "n_removed_lines")
    result = remove_repeated_lines(documents(spark, rows, *conflicting_columns))
    assert_no_python_or_cartesian(result)
    assert result.columns == ["doc_id", "text", *conflicting_columns]
    actual = result.orderBy(F.asc_nulls_last("doc_id")).collect()
    assert [row.text for row in actual] == [
        text,
        text,
        None,
        "",
        "a\nb",
        "a\nb",
        "\n".join(long_passage),
        "\n\n\n",
        "",
    ]
    assert [row.n_removed_lines for row in actual] == [0, 0, 0, 0, 0, 0, 20_000, 0, 6]
    assert {row[2:6] for row in actual} == {("extra",) * 4}
    assert deduplicated_texts(documents(spark, [])) == {}
