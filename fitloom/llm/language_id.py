"""Language identification with a byte-level bidirectional GRU."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.batches import limit_arrow_batch_size, to_byte_buffer, ranges
from fitloom.llm.byte_gru import PAD, ByteGru
from fitloom.runtime import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MIN_SCORE = 0.5
_WINDOWS_PER_BATCH = 512
_MIXED_WINDOW_FRACTION = 0.25


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters and sampling limits for training the language model.

    Up to `max_documents` are sampled by hash, balanced across languages where the data allows.
    Each contributes an excerpt of at most `excerpt_bytes`. Increase `n_units` and `n_steps` with
    the number of languages. `window_bytes` is the network's maximum sequence length.
    """

    max_documents: int = 8192
    excerpt_bytes: int = 1024
    window_bytes: int = 128
    n_units: int = 16
    n_steps: int = 300
    batch_windows: int = 32
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGru
    window_bytes: int

    def document_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes (zero if empty)."""
        data, offsets = to_byte_buffer(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, byte_probs in self._label_windows(data, offsets):
            np.add.at(totals, text_indices, byte_probs.sum(axis=0).T)
        return np.minimum(totals / np.maximum(np.diff(offsets), 1)[:, None], 1)

    def byte_labels(self, texts: pa.Array) -> pa.ListArray:
        """Return the most likely language of each byte of each text, as a `languages` index."""
        data, offsets = to_byte_buffer(texts)
        labels = [np.empty(0, np.intp)]
        for _, byte_probs in self._label_windows(data, offsets):
            labels.append(byte_probs.argmax(axis=1).T[byte_probs.any(axis=1).T])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.concatenate(labels)
        )

    def _label_windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `(text indices, per-byte probabilities)` for each batch of windows, in text order.

        Each text is split into equal-length windows so that long and short texts can share a batch.
        """
        sizes = np.diff(offsets)
        n_windows = -(-sizes // self.window_bytes)
        text_indices, window_indices = ranges(np.zeros_like(sizes), n_windows)
        starts, ends = (
            offsets[text_indices]
            + boundary * sizes[text_indices] // n_windows[text_indices]
            for boundary in (window_indices, window_indices + 1)
        )
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _build_byte_windows(data, starts[batch], ends[batch])
            yield text_indices[batch], self.network.probabilities(windows)


def train_language_model(
    docs: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train on labelled rows that contain a letter. With none, the model has no languages."""
    excerpts = _sample_excerpts(docs, config, text_col, label_col)
    languages = sorted(set(excerpts["language"].to_pylist()))
    rng = np.random.default_rng(config.seed)
    network = ByteGru.random(config.n_units, len(languages), rng)
    if len(languages) > 1:
        lr_schedule = config.learning_rate * np.linspace(
            1, 0, config.n_steps, endpoint=False
        )
        network.fit(
            _iter_training_batches(excerpts, languages, config, rng), lr_schedule
        )
    return LanguageModel(languages, network, config.window_bytes)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language (`lang_pred`) and its probability (`score`) for each full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties resolve to the first language in sort order. No shuffle is needed. Duplicate
    rows and other columns are preserved, but existing `lang_pred` and `score` columns are
    overwritten. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    prediction = _predict_language(model, text_col)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows, unmodified, whose language is identified with a score of at least `min_score`.

    A model with no languages cannot score texts, so all rows that contain a letter are kept.
    """
    if not model.languages:
        return docs.filter(_has_letter(text_col))
    limit_arrow_batch_size(docs.sparkSession)
    score = _predict_language(model, text_col)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _predict_language(model: LanguageModel, text_col: str) -> Column:
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(labels)))
        if model.languages:
            scores[:, 1:] = model.document_probabilities(texts)
        fields = [labels.take(scores.argmax(axis=1)), pa.array(scores.max(axis=1))]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    predict_udf = F.arrow_udf(predict_batch, "language string, score double")
    return predict_udf(F.when(_has_letter(text_col), F.col(text_col)))


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _sample_excerpts(
    docs: DataFrame, config: LanguageTrainingConfig, text_col: str, label_col: str
) -> pa.Table:
    """Sample `(language, excerpt)` training rows, in an order that depends only on content."""
    labelled = docs.filter(F.col(label_col).isNotNull() & _has_letter(text_col)).select(
        F.col(label_col).cast("string").alias("language"),
        F.col(text_col).cast("binary").alias("bytes"),
    )
    counts = collect_at_most(
        labelled.groupBy("language").count(), MAX_LANGUAGES, "languages"
    )
    count_map = F.create_map(*(F.lit(value) for row in counts for value in row))
    text_hash = F.xxhash64(F.lit(config.seed), "bytes")
    # Approximate the text's rank in a random permutation of the texts in its language.
    rank = (
        F.pmod(text_hash, F.lit(2**40))
        / 2**40
        * count_map.cast("map<string,long>")[F.col("language")]
    )
    max_offset = F.greatest(F.length("bytes") - config.excerpt_bytes, F.lit(0))
    excerpt = F.substr(
        "bytes", F.pmod(text_hash, max_offset + 1) + 1, F.lit(config.excerpt_bytes)
    )
    sampled = labelled.select(
        rank.alias("place"), "language", excerpt.alias("excerpt")
    ).filter(F.col("place") < config.max_documents / max(len(counts), 1))
    return (
        sampled.distinct()
        .orderBy(sampled.columns)
        .limit(config.max_documents)
        .toArrow()
    )


def _iter_training_batches(
    excerpts: pa.Table,
    languages: list[str],
    config: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows with per-byte labels.

    For data augmentation, some batches use shorter windows and some windows splice two texts.
    """
    data, offsets = to_byte_buffer(excerpts["excerpt"].combine_chunks())
    classes = np.array(
        [languages.index(name) for name in excerpts["language"].to_pylist()]
    )
    sampling_probs = 1 / np.bincount(classes)[classes] / len(languages)
    while True:
        length_divisor = int(rng.choice([1, 2, 4, 8]))
        sampled = rng.choice(
            len(classes), config.batch_windows * length_divisor, p=sampling_probs
        )
        excerpt_sizes = offsets[sampled + 1] - offsets[sampled]
        sizes = np.minimum(excerpt_sizes, max(config.window_bytes // length_divisor, 1))
        starts = offsets[sampled] + rng.integers(excerpt_sizes - sizes + 1)
        windows = _build_byte_windows(data, starts, starts + sizes)
        indices = np.arange(len(sampled))
        splice_pos = np.where(
            rng.random(len(indices)) < _MIXED_WINDOW_FRACTION,
            rng.integers(sizes),
            len(windows),
        )
        source_indices = np.where(
            np.arange(len(windows))[:, None] > splice_pos, np.roll(indices, 1), indices
        )
        yield np.take_along_axis(windows, source_indices, axis=1), classes[sampled][
            source_indices
        ]


def _build_byte_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one padded column per byte range, lowercasing ASCII so that its case is ignored."""
    positions = starts + np.arange((ends - starts).max())[:, None]
    byte_values = np.frombuffer(
        data.take(positions, mode="clip").tobytes().lower(), np.uint8
    )
    return np.where(
        positions < ends, byte_values.reshape(positions.shape), np.int16(PAD)
    )
