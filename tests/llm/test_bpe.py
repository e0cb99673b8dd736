"""Test the token automaton against rank-ordered BPE merges and the tokenizer against `tokenizers`."""

import itertools
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fitloom.llm import bpe
from fitloom.llm.batches import to_byte_buffer
from fitloom.llm.queries import compute_token_digests
from fitloom.llm.token_automaton import NONE, START_STATE, compile_merges
from fitloom.llm.word_splitting import build_character_class_table
from fitloom.runtime import create_local_dataframe
from tests.llm.support import documents, sha256, read_rows

FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "S",
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "\x00",
    "a",
    "é",
    "1",
    "٣",
    "!",
    "=",
    "😀",
    "語",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary))


def merge_by_rank(word: bytes, merges) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        for position in range(len(tokens)):
            if tokens[position : position + 2] == [left, right]:
                tokens[position : position + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_accepts_exactly_the_canonical_bpe_sequences(seed):
    rng = random.Random(seed)
    token_bytes = [bytes([n]) for n in range(256)]
    merges, active_tokens = [], list(b"ab")
    while len(merges) < 10:
        left, right = rng.choices(
            active_tokens,
            [1 / len(token_bytes[token]) ** 2 for token in active_tokens],
            k=2,
        )
        if token_bytes[left] + token_bytes[right] not in token_bytes:
            merges.append((left, right, len(token_bytes)))
            active_tokens.append(len(token_bytes))
            token_bytes.append(token_bytes[left] + token_bytes[right])
    automaton = compile_merges(token_bytes, merges)

    paths = np.array(list(itertools.product(active_tokens, repeat=3)))
    words = [b"".join(token_bytes[token] for token in path) for path in paths]
    expected = [merge_by_rank(word, merges) for word in words]
    states = np.full(len(paths), START_STATE)
    accepted = np.ones(len(paths), bool)
    for tokens in paths.T:
        states = automaton.step(states, tokens)
        accepted &= states != NONE
    assert accepted.tolist() == [
        path == canonical for path, canonical in zip(paths.tolist(), expected)
    ]
    tokens, offsets = automaton.encode(*to_byte_buffer(pa.array(words)))
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == expected


def test_edge_case_texts_match_reference_tokenizer(vocabulary, library):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    texts += [symbol * count for symbol in "a=-. 0\n" for count in range(70)]
    code_points = [*range(0x3000), *range(0xE000, 0x40000, 11)]
    texts += [f"{chr(point)}'s 1{chr(point)} {chr(point)}a" for point in code_points]
    automaton, _, special_tokens = bpe.load_vocabulary(
        json.loads(vocabulary.read_bytes())
    )
    encoded = bpe.encode_texts(
        pa.array(texts), automaton, build_character_class_table(), special_tokens
    )
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [
        text
        for text, ids, reference in zip(texts, encoded.to_pylist(), expected)
        if ids != reference.ids
    ] == []


def test_edge_case_rows_round_trip(spark, library):
    tokenizer = bpe.BpeTokenizer(spark)
    rows = [
        (1, None),
        (2, ""),
        (None, "twice"),
        (None, "twice"),
        (3, "é word " * 200_000),
    ]
    rows += [(4, "x" * 20_000)]
    encoded = documents(spark, rows, "ids").withColumn("ids", tokenizer.encode("text"))
    decoded = encoded.select("text", tokenizer.decode("ids")).collect()
    assert len(decoded) == len(rows)
    assert all((text or "") == decoded_text for text, decoded_text in decoded)
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []

    invalid_rows = [([127, 64, 99_999, 50_256],), ([None, -1, 64],), (None,)]
    texts = (
        create_local_dataframe(spark, invalid_rows, "ids array<int>")
        .select(tokenizer.decode("ids"))
        .collect()
    )
    assert texts == [
        (library.decode(invalid_rows[0][0], skip_special_tokens=False),),
        ("a",),
        ("",),
    ]


def test_rejects_non_byte_level_tokenizer(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            json.loads(vocabulary.with_name("word_bpe_49k.json").read_bytes())
        )


def test_digests_match_reference_tokenizer(spark, tiny_dir, library):
    expected = []
    for row in read_rows(tiny_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert sorted(compute_token_digests(spark, tiny_dir).collect()) == sorted(expected)


def test_very_long_words_match_reference_tokenizer(spark, library):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("etaoinshr", k=200_000)),
        "a" * 50_001 + " and a few words" * 9,
    ]
    docs = documents(spark, list(enumerate(texts))).orderBy("doc_id")
    actual = docs.select(bpe.BpeTokenizer(spark).encode("text")).collect()
    assert [row[0] for row in actual] == [library.encode(text).ids for text in texts]
