"""Test the GRU's gradients and language identification on held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitloom.llm import language_id
from fitloom.llm.byte_gru import PAD, ByteGru
from fitloom.llm.queries import identify_document_languages
from fitloom.runtime import create_local_dataframe
from tests.llm.support import documents, random_words, write_mislabelled_copy, read_rows

# Two synthetic languages: one in Latin script and one in Greek script.
LATIN_TO_GREEK = str.maketrans("abcdefghijklmnop", "αβγδεζηθικλμνξοπ")


def random_latin_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(random_latin_text(n, 30), "la") for n in range(200)] + [
        (None, "xx"),
        ("12", "xx"),
        ("a", None),
    ]
    rows += [
        (random_latin_text(n, 30).translate(LATIN_TO_GREEK), "el") for n in range(10)
    ]
    config = language_id.LanguageTrainingConfig(max_documents=40, n_steps=40)
    docs = create_local_dataframe(spark, rows, "text string, lang string")
    return language_id.train_language_model(docs, config)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(6)
    network = ByteGru(
        *(w.astype(float) for w in vars(ByteGru.random(3, 2, rng)).values())
    )
    windows = rng.integers(4, size=(7, 3))
    classes = np.array([0, 1, 1])
    windows[4:, 0] = PAD

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, classes, range(3)][windows != PAD]
        ).mean()

    for name, gradient in vars(network.gradients(windows, classes)).items():
        weights = getattr(network, name)
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=2e-3
        ), name


def test_probabilities_match_reference_gru():
    network = ByteGru.random(4, 3, np.random.default_rng(8))
    text = list("naïve".encode())

    def compute_hidden_states(direction: int, byte_values: list[int]) -> np.ndarray:
        states = [np.zeros(4)]
        for byte in byte_values:
            input_proj = network.inputs[:, direction * (PAD + 1) + byte]
            hidden_proj = states[-1] @ network.recurrent[:, direction]
            update_gate, reset_gate = 1 / (
                1 + np.exp(-input_proj[:2] - hidden_proj[:2])
            )
            states.append(
                update_gate * states[-1]
                + (1 - update_gate)
                * np.tanh(input_proj[2] + reset_gate * hidden_proj[2])
            )
        return np.array(states[1:])

    forward_states = compute_hidden_states(0, text)
    backward_states = compute_hidden_states(1, text[::-1])[::-1]
    exp_logits = np.exp(
        forward_states @ network.output[0].T
        + backward_states @ network.output[1].T
        + network.bias.T
    )
    actual = network.probabilities(np.array(text)[:, None])[:, :, 0]
    np.testing.assert_allclose(
        actual, exp_logits / exp_logits.sum(axis=1, keepdims=True), atol=1e-6
    )


def test_padding_does_not_affect_probabilities():
    network = ByteGru.random(4, 3, np.random.default_rng(7))
    text = np.array([[5], [9], [200]])
    padded = network.probabilities(np.vstack([text, [[PAD]] * 4]))
    np.testing.assert_allclose(padded[:3], network.probabilities(text), atol=1e-6)
    assert not padded[3:].any()


def test_document_probabilities_use_all_bytes_of_long_text(model):
    head = random_latin_text(1, 10_000)
    tail = random_latin_text(2, 30_000).translate(LATIN_TO_GREEK)
    ((greek_probability, _),) = model.document_probabilities(pa.array([head + tail]))
    assert model.languages == ["el", "la"]
    assert greek_probability == pytest.approx(
        len(tail.encode()) / len((head + tail).encode()), abs=0.02
    )


def test_predicts_one_label_per_byte(model):
    head = random_latin_text(3, 50).encode()
    tail = random_latin_text(4, 50).translate(LATIN_TO_GREEK).encode()
    empty_labels, mixed_labels = model.byte_labels(
        pa.array([b"", head + tail])
    ).to_pylist()
    assert empty_labels == [] and len(mixed_labels) == len(head + tail)
    assert np.mean(np.equal(mixed_labels, [1] * len(head) + [0] * len(tail))) > 0.95


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? 😀"),
        (None, "ABC DEF"),
        (4, "αβγ δε"),
        (4, "αβγ δε"),
    ]
    docs = documents(spark, rows, "score", "lang_pred")
    predictions = language_id.identify_language(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "la",
        "und",
        "und",
        "und",
        "el",
        "el",
    ]
    assert [row.score == 0 for row in predictions] == [
        row.lang_pred == "und" for row in predictions
    ]
    filtered_rows = (
        language_id.filter_by_language_score(docs, model).orderBy("doc_id").collect()
    )
    assert filtered_rows == [(*row, "extra", "extra") for row in rows[3:]]


def test_predicts_undetermined_without_training_data(spark):
    empty_docs = documents(spark, []).withColumn("lang", F.lit("la"))
    empty_model = language_id.train_language_model(empty_docs)
    assert language_id.identify_language(empty_docs, empty_model).collect() == []
    predictions = language_id.identify_language(
        documents(spark, [(1, "abc")]), empty_model
    )
    assert predictions.collect() == [(1, "abc", "und", 0)]


def test_accuracy_on_held_out_documents(spark, learning_dir):
    ground_truth = pd.DataFrame(read_rows(learning_dir, "documents"))
    predictions = (
        identify_document_languages(spark, learning_dir).toPandas().merge(ground_truth)
    )
    assert (
        len(predictions) == len(ground_truth) and predictions.score.between(0, 1).all()
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_held_out_labels_do_not_leak_into_predictions(spark, tiny_dir, tmp_path):
    mislabelled_dir = write_mislabelled_copy(
        tiny_dir, tmp_path, "documents", 5, 0, lang="xx"
    )
    before, after = (
        sorted(identify_document_languages(spark, data_dir).collect())
        for data_dir in (tiny_dir, mislabelled_dir)
    )
    assert [row.lang_pred for row in after] == [row.lang_pred for row in before]
    assert [row.score for row in after] == pytest.approx([row.score for row in before])
