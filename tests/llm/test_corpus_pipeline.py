"""Test that each pipeline stage handles the injected test documents and retains clean ones."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fitloom.llm.bpe import DEFAULT_VOCABULARY
from fitloom.llm.tables import SCHEMAS, read_table
from fitloom.runtime import create_local_dataframe, materialize_as_parquet
from tests.llm.support import read_rows


def test_each_stage_handles_injected_documents(spark, tiny_dir):
    stored_rows = read_rows(tiny_dir, "documents")
    english_words = " ".join(
        row["text"] for row in stored_rows if row["lang"] == "en"
    ).split()[::-1]
    lines = [" ".join(english_words[start : start + 12]) for start in range(0, 240, 12)]
    paragraph = " ".join(english_words[1000::2] * 3)
    benchmark_text = read_rows(tiny_dir, "benchmark")[0]["text"]
    injected_texts = {
        1001: None,
        1002: "",
        1003: "12345 !?",
        1004: "\n".join(lines[:18]),
        1005: "\n".join([*lines[18:], *lines[:18]]),
        1006: paragraph,
        1007: f"{paragraph} again",
        1008: f"{' '.join(english_words[500:700])} {benchmark_text}",
        1009: "\n".join(lines[:18]),
        1010: "\n".join(
            f"{' '.join(english_words[n::997][:20])} {n}" for n in range(3000)
        ),
        None: " ".join(english_words[800:900]),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    docs = read_table(spark, tiny_dir, "documents").union(
        create_local_dataframe(spark, [*rows, rows[3]], SCHEMAS["documents"])
    )
    docs = docs.withColumns(
        dict.fromkeys(["score", "key", "n_removed_lines"], F.lit("extra"))
    )
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_parquet(stage(spark, docs, tiny_dir))
        stage_outputs[name] = (
            docs.filter("NOT doc_id <=> least(doc_id, 1000)")
            .orderBy("doc_id")
            .collect()
        )

    ids = {
        name: [row.doc_id for row in output_rows]
        for name, output_rows in stage_outputs.items()
    }
    assert ids["language_id"] == [None, 1004, 1004, 1005, 1006, 1007, 1008, 1009, 1010]
    assert ids["line_dedup"] == [None, 1004, 1004, 1005, 1006, 1007, 1008, 1010]
    deduped_doc = stage_outputs["line_dedup"][3]
    assert (deduped_doc.text, deduped_doc.n_chars) == (
        "\n".join(lines[18:]),
        len(deduped_doc.text),
    )
    assert ids["simhash_near_dedup"] == [None, 1004, 1005, 1006, 1008, 1010]
    assert (
        ids["benchmark_decontamination"]
        == ids["bpe_encoding"]
        == [None, 1004, 1005, 1006, 1010]
    )
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    assert (
        stage_outputs["bpe_encoding"][2].token_ids
        == reference_tokenizer.encode(deduped_doc.text).ids
    )
    assert (
        stage_outputs["bpe_encoding"][4].token_ids
        == reference_tokenizer.encode(injected_texts[1010]).ids
    )
    assert (
        docs.filter("lossless AND score = 'extra'").count()
        == docs.count()
        > 0.8 * len(stored_rows)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_accept_all_null_row(spark, tiny_dir, name, stage):
    docs = create_local_dataframe(spark, [(None,) * 5], SCHEMAS["documents"])
    assert len(stage(spark, docs, tiny_dir).collect()) == 1, name


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, tiny_dir
):
    texts = ["A plain sentence.", "12345", "", None]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs = create_local_dataframe(spark, rows, SCHEMAS["documents"])
    assert (
        corpus_pipeline.filter_by_language(spark, docs, tiny_dir).collect() == rows[:1]
    )


def test_empty_tables_return_empty_result(spark, tmp_path):
    for table in ("documents", "benchmark"):
        create_local_dataframe(spark, [], SCHEMAS[table]).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
