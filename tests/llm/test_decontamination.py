"""Test that winnowing finds exactly the same matching windows as a brute-force comparison."""

import random
import re

import pytest

from fitloom.llm import decontamination
from fitloom.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from fitloom.llm.queries import measure_benchmark_contamination
from fitloom.llm.tables import SCHEMAS
from fitloom.operators.joins import LookupTable
from fitloom.runtime import create_local_dataframe
from tests.llm.support import (
    assert_no_python_or_cartesian,
    documents,
    random_words,
    sha256,
    read_rows,
)


def tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs, items) -> dict:
    windows = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(words[start : start + 10], set()).add(item_id)
    result = {}
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, windows)):
            for start in range(len(words) - size + 1):
                if item_ids := windows.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        result[doc_id] = (len(words), sorted(matched_positions), sorted(matched_ids))
    return result


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, SCHEMAS["benchmark"])


@pytest.mark.parametrize("gram_words", [2, 5])
def test_repetitive_texts_and_short_items(spark, gram_words):
    rng = random.Random(3)

    def random_text(count: int) -> str:
        word_weights = {"a ": 4, "A,": 3, "a\n": 2, "b_": 4, "É ": 1, "é ": 1}
        return "".join(rng.choices(list(word_weights), word_weights.values(), k=count))

    items = [(n, random_text(rng.randrange(6, 25))) for n in range(12)]
    items += [
        (20, "É É b"),
        (21, "rare"),
        (22, "?!"),
        (23, None),
        (None, "é é é é"),
        items[0],
    ]
    docs = [(n, random_text(rng.randrange(60))) for n in range(300)]
    docs += [
        (300, None),
        (301, ""),
        (302, "RARE"),
        (None, items[1][1]),
        (303, "a " * 40),
    ]
    overlap = compute_benchmark_overlap(
        documents(spark, docs, "words", "key"),
        make_benchmark_df(spark, items),
        gram_words=gram_words,
    )
    actual = {
        row.doc_id: (
            row.n_words,
            [n for span in row.spans for n in range(*span)],
            row.item_ids,
        )
        for row in overlap.collect()
    }
    assert actual == brute_force_contamination(docs, items)
    assert 20 < sum(bool(positions) for _, positions, _ in actual.values()) < 290
    assert_no_python_or_cartesian(overlap)


def test_drops_only_contaminated_rows(spark):
    item = random_words(1, 30)
    filler = random_words(2, 200_000)
    nine_word_match = " ".join(item[5:14])
    ten_word_match = " ".join(filler + item[5:15])
    docs = documents(
        spark,
        [
            (1, nine_word_match),
            (1, nine_word_match),
            (2, ten_word_match),
            (3, None),
            (1, ten_word_match),
        ],
        "box",
    )
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, " ".join(item))])
    )
    assert clean_docs.orderBy("doc_id").collect() == [
        (1, nine_word_match, "extra")
    ] * 2 + [(3, None, "extra")]


def test_finds_overlap_when_benchmark_is_too_large_to_broadcast(spark, monkeypatch):
    def shuffled_lookup(rows, table, on, row_id, how):
        return LookupTable(table, on, broadcast_bytes=0, rows_per_salt=10).attach(
            rows, row_id, how
        )

    monkeypatch.setattr(decontamination, "lookup", shuffled_lookup)
    item = " ".join(random_words(1, 12))
    docs = documents(spark, [(n, f"{n} {item}") for n in range(100)])
    overlap = compute_benchmark_overlap(docs, make_benchmark_df(spark, [(7, item)]))
    assert sorted(overlap.collect()) == [
        (n, 13, 12, [(1, 13)], [7]) for n in range(100)
    ]


def test_empty_tables(spark):
    docs, items = [(1, "one two")], [(1, "one")]
    overlap = compute_benchmark_overlap(
        documents(spark, docs), make_benchmark_df(spark, [])
    )
    assert overlap.collect() == [(1, 2, 0, [], [])]
    assert (
        compute_benchmark_overlap(
            documents(spark, []), make_benchmark_df(spark, items)
        ).collect()
        == []
    )


def test_digests_match_brute_force(spark, learning_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_rows(learning_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(learning_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            bool(positions),
        )
        for doc_id, (n_words, positions, ids) in sorted(
            brute_force_contamination(docs, items).items()
        )
    ]
    assert (
        sorted(measure_benchmark_contamination(spark, learning_dir).collect())
        == expected
    )
    assert any(row[-1] for row in expected)
