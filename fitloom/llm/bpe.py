"""Byte-level BPE encoding and decoding of text columns with a compiled token automaton."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.batches import (
    limit_arrow_batch_size,
    from_byte_buffer,
    to_byte_buffer,
    ranges,
)
from fitloom.llm.token_automaton import TokenAutomaton, compile_merges
from fitloom.llm.word_splitting import build_character_class_table, find_word_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a JSON file in the `tokenizers` library's format.

    `path` defaults to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory. The automaton is
    compiled once and broadcast; its size depends only on the vocabulary. Encoding and decoding
    never shuffle, truncate or pad. Rows are processed independently, so duplicate rows, extra
    columns and empty DataFrames need no special handling.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        limit_arrow_batch_size(spark)
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        automaton, token_bytes, self.special_tokens = load_vocabulary(
            json.loads(file.read_bytes())
        )
        self._tables = spark.sparkContext.broadcast(
            (vars(automaton), build_character_class_table())
        )
        self._labels = spark.sparkContext.broadcast(token_bytes)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Nulls count as empty; special tokens map to their own ids."""
        tables = self._tables
        special_tokens = self.special_tokens

        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            transitions, char_classes = tables.value
            automaton = TokenAutomaton(**transitions)
            return (
                encode_texts(texts, automaton, char_classes, special_tokens)
                for texts in batches
            )

        # Mark the UDF nondeterministic so Spark reuses the ids instead of re-encoding per use.
        return F.arrow_udf(bpe_encode, "array<int>").asNondeterministic()(
            F.make_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        token_bytes_broadcast = self._labels

        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_bytes = pa.array(token_bytes_broadcast.value, pa.large_binary())
            return (decode_ids(id_lists, token_bytes) for id_lists in batches)

        return F.arrow_udf(bpe_decode, "string")(ids)


def load_vocabulary(spec: dict) -> tuple[TokenAutomaton, list[bytes], dict[str, int]]:
    """Return the automaton, per-token bytes and special token ids of a parsed tokenizer file."""
    _validate_byte_level_spec(spec)
    vocab = spec["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    token_bytes = [b""] * (max((vocab | special_tokens).values()) + 1)
    for token, token_id in (vocab | special_tokens).items():
        token_bytes[token_id] = (
            token.encode()
            if token in special_tokens
            else bytes(map(char_to_byte.get, token))
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return compile_merges(token_bytes, merges), token_bytes, special_tokens


def encode_texts(
    texts: pa.Array,
    automaton: TokenAutomaton,
    char_classes: np.ndarray,
    special_tokens: dict[str, int],
) -> pa.ListArray:
    """Split a batch into words, and run each distinct word through the automaton once."""
    data, offsets = to_byte_buffer(texts)
    word_offsets, special_words, special_ids = find_word_offsets(
        data, offsets, char_classes, special_tokens
    )
    words = from_byte_buffer(data, word_offsets).dictionary_encode()
    tokens, token_offsets = automaton.encode(*to_byte_buffer(words.dictionary))

    word_ids = words.indices.to_numpy()
    n_tokens = np.diff(token_offsets)[word_ids]
    n_tokens[special_words] = 1
    ids = tokens[ranges(token_offsets[word_ids], n_tokens)[1]]
    word_starts = np.concatenate([[0], np.cumsum(n_tokens)])
    ids[word_starts[special_words]] = special_ids
    return pa.ListArray.from_arrays(
        word_starts[word_offsets.searchsorted(offsets)].astype(np.int32), ids
    )


def decode_ids(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids by concatenating the tokens' bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    known_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    data, offsets = to_byte_buffer(token_bytes.take(known_ids))
    row_offsets = np.concatenate(
        [[0], np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
    )
    texts = from_byte_buffer(data, offsets[row_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; the rest use U+0100+."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, model_options),
        *(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
