"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Identity terms tend to co-occur with abuse in labelled data, so a standard classifier learns to flag
the terms themselves. Each labelled sentence with an identity term is paired with a copy that uses
another term from the same group, and any score difference is penalised (Garg et al., 2019).

The features are log counts of words and word prefixes. Their weights are non-negative, so benign
words cannot offset toxic ones; only the length feature can lower a text's score.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.batches import limit_arrow_batch_size
from fitloom.llm.paired_logistic import SparseMatrix, fit_paired_logistic, sigmoid
from fitloom.runtime import (
    materialize,
    create_local_dataframe,
    ensure_parallelism,
    materialize_as_parquet,
)

# English identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "straight", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    ("transgender", "cisgender", "trans", "nonbinary", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("she", "he"),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
PREFIX_LENGTHS = (4, 5)
THRESHOLD = 0.3
_TYPICAL_WORDS = 256
_HASH_RANGE = 2**30
# An oversized sample is downsampled to this fraction of the largest size estimated to fit.
_DOWNSAMPLING_MARGIN = 0.95
_SENTENCE_END_PATTERN = r"[.!?\n]+"
_SPARSE_VECTOR_SCHEMA = "struct<columns:array<long>,values:array<double>>"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training sample limits and the strengths of the L1 and counterfactual penalties.

    At most `max_examples` labels are sampled by hash, or fewer if their examples and counterfactual
    pairs would exceed `max_entries` sparse entries. Training uses every pair in that sample, and
    every term that is over-represented in its toxic texts with a z-score of at least `min_z`.
    Setting `counterfactual_weight` to 0 gives a standard classifier.
    """

    max_examples: int = 40_000
    max_entries: int = 2_000_000
    min_z: float = 2.5
    l1: float = 0.5
    counterfactual_weight: float = 1.0
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight per term, then one for length. Prefix terms end in `*`."""

    terms: list[str]
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = _features(texts, self.terms)
        weighted_sums = np.bincount(
            features.rows, features.values * self.weights[features.columns], len(texts)
        )
        return sigmoid(self.intercept + weighted_sums)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 1 or 0 in `labels`.

    Rows with a null id, text or label are ignored. Texts are deduplicated and count as toxic if any
    duplicate is labelled toxic. With no examples or only one class, every text gets the same score.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sampled_df = _sample_labeled_examples(
        docs, labels, config.max_examples, id_col, text_col, label_col
    )
    examples_df, terms, pairs = _limit_training_sample(sampled_df, config)
    vectorize_udf = F.arrow_udf(
        lambda texts: _to_sparse_vectors(_features(texts, terms), len(texts)),
        _SPARSE_VECTOR_SCHEMA,
    )
    training_df = examples_df.select(
        F.xxhash64("text").alias("order"),
        "label",
        vectorize_udf("text").alias("vector"),
    )
    training_table = training_df.toArrow().sort_by("order")

    weights, intercept = fit_paired_logistic(
        _from_sparse_vectors(
            [*training_table["vector"].chunks, *pairs["vector"].chunks]
        ),
        len(terms) + 1,
        training_table["label"].to_numpy(),
        config.counterfactual_weight * pairs["count"].to_numpy(),
        config.l1,
    )
    nonzero_columns = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        [terms[column] for column in nonzero_columns],
        weights[[*nonzero_columns, -1]],
        intercept,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and `predicted` (1 if `score >= threshold`).

    Null texts are scored as empty strings. No shuffle is needed: duplicate rows and other columns
    pass through, except that existing `score` and `predicted` columns are overwritten. Empty input
    gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    score_udf = F.arrow_udf(lambda texts: pa.array(model.scores(texts)), "double")
    scored_df = docs.withColumn("score", score_udf(F.make_valid_utf8(text_col)))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def swap_identity_terms(
    sentences: list[str], groups: tuple[tuple[str, ...], ...]
) -> list[str]:
    """Lowercase the sentences and swap each identity term for one from its group, chosen by hash."""
    alternatives = {
        term: [t for t in group if t != term] for group in groups for term in group
    }
    pattern = re.compile(_build_term_pattern(groups))

    def swap_terms(sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())
        return pattern.sub(
            lambda m: alternatives[m[0]][sentence_hash % len(alternatives[m[0]])],
            sentence,
        )

    return [swap_terms(sentence.lower()) for sentence in sentences]


def _build_term_pattern(groups: tuple[tuple[str, ...], ...]) -> str:
    terms = "|".join(
        re.escape(term) for group in groups if len(set(group)) > 1 for term in group
    )
    return rf"\b(?:{terms or '(?!)'})\b"


def _sample_labeled_examples(
    docs: DataFrame,
    labels: DataFrame,
    limit: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    hash_ordered_df = (
        labels_df.filter("label IN (0, 1)")
        .distinct()
        .orderBy(F.xxhash64("id"), "label")
    )
    sampled_df = hash_ordered_df.limit(limit)
    texts_df = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).dropna()
    grouped_by_text = texts_df.join(F.broadcast(sampled_df), "id").groupBy(
        F.make_valid_utf8("text").alias("text")
    )
    return ensure_parallelism(
        materialize_as_parquet(grouped_by_text.agg(F.max("label").alias("label")))
    )


def _limit_training_sample(
    sampled_df: DataFrame, config: ToxicityTrainingConfig
) -> tuple[DataFrame, list[str], pa.Table]:
    """Downsample to fit `max_entries` and return the examples with all their terms and pairs."""
    fraction = 1.0
    while True:
        examples_df = sampled_df.filter(
            F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)) < fraction * _HASH_RANGE
        )
        candidates_df = materialize(_select_candidate_terms(examples_df, config))
        n_entries = candidates_df.agg(F.sum("n")).first()[0] or 0
        if n_entries <= config.max_entries:
            terms = [row.term for row in sorted(candidates_df.collect(), reverse=True)]
            pairs_df = materialize(
                _build_counterfactual_pairs(examples_df, terms, config)
            )
            n_entries += pairs_df.agg(F.sum(F.size("vector.columns"))).first()[0] or 0
            if n_entries <= config.max_entries:
                return examples_df, terms, pairs_df.toArrow().sort_by("order")
        fraction *= _DOWNSAMPLING_MARGIN * config.max_entries / n_entries


def _select_candidate_terms(
    examples_df: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Return `(z, term, n)` for terms with `z >= min_z`, where `n` is the document frequency."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, terms, _ = _count_terms(batch["text"])
            is_toxic = batch["label"].to_numpy()[counts.rows] == 1
            n, n_toxic = (
                np.bincount(columns, minlength=len(terms))
                for columns in (counts.columns, counts.columns[is_toxic])
            )
            yield pa.record_batch({"term": terms, "n": n, "n_toxic": n_toxic})

    base_rate = examples_df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return create_local_dataframe(
            examples_df.sparkSession, [], "z double, term string, n long"
        )
    grouped_by_term = examples_df.mapInArrow(
        count_doc_frequencies, "term string, n long, n_toxic long"
    ).groupBy("term")
    n, n_toxic = F.sum("n"), F.sum("n_toxic")
    z_score = F.when(
        n_toxic > 1, (n_toxic - n * base_rate) / F.sqrt(n * base_rate * (1 - base_rate))
    )
    term_stats_df = grouped_by_term.agg(z_score.alias("z"), n.alias("n"))
    return term_stats_df.filter(F.col("z") >= config.min_z).select("z", "term", "n")


def _build_counterfactual_pairs(
    examples_df: DataFrame, terms: list[str], config: ToxicityTrainingConfig
) -> DataFrame:
    """Return feature deltas between original and swapped sentences as `(vector, count, order)`."""

    def compute_deltas(sentences: pa.Array) -> pa.Array:
        swapped = swap_identity_terms(sentences.to_pylist(), config.identity_terms)
        matrices = _features(sentences, terms), _features(
            pa.array(swapped, pa.string()), terms
        )
        flat_indices = np.concatenate(
            [matrix.rows * (len(terms) + 1) + matrix.columns for matrix in matrices]
        )
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        delta = np.bincount(
            inverse, np.concatenate([matrices[0].values, -matrices[1].values])
        )
        delta_matrix = SparseMatrix(
            *np.divmod(flat_indices[delta != 0], len(terms) + 1), delta[delta != 0]
        )
        return _to_sparse_vectors(delta_matrix, len(sentences))

    sentences_df = examples_df.select(
        F.explode(F.split(F.lower("text"), _SENTENCE_END_PATTERN)).alias("text")
    )
    mentions_df = sentences_df.filter(
        F.col("text").rlike(_build_term_pattern(config.identity_terms))
    )
    deltas_df = mentions_df.select(
        F.arrow_udf(compute_deltas, _SPARSE_VECTOR_SCHEMA)("text").alias("vector")
    )
    return deltas_df.groupBy("vector").count().withColumn("order", F.xxhash64("vector"))


def _count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseMatrix, pa.Array, np.ndarray]:
    """Return the document-term matrix, its terms (inferred if None), and each text's word count."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    words = pc.utf8_split_whitespace(
        pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN\s]+", " ")
    )
    encoded_words = words.flatten().dictionary_encode()
    distinct_words = encoded_words.dictionary
    lengths = pc.utf8_length(encoded_words.dictionary)
    word_forms = [pc.if_else(pc.greater(lengths, 0), distinct_words, None)]
    for prefix_length in PREFIX_LENGTHS:
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, prefix_length), "*", ""
        )
        word_forms.append(
            pc.if_else(pc.greater_equal(lengths, prefix_length), prefixes, None)
        )

    if terms is None:
        encoded_terms = pa.concat_arrays(word_forms).dictionary_encode()
        terms = encoded_terms.dictionary
        term_ids = encoded_terms.indices
    else:
        term_ids = pc.index_in(pa.concat_arrays(word_forms), terms)
    term_ids_by_form = term_ids.fill_null(-1).to_numpy().reshape(len(word_forms), -1)
    columns = term_ids_by_form[:, encoded_words.indices.to_numpy()]
    rows = words.value_parent_indices().to_numpy()
    n_columns = len(terms) + 1
    flat_indices, counts = np.unique(
        (rows * n_columns + columns)[columns >= 0], return_counts=True
    )
    return (
        SparseMatrix(*np.divmod(flat_indices, n_columns), counts),
        terms,
        words.value_lengths().to_numpy(),
    )


def _features(texts: pa.Array, terms: list[str]) -> SparseMatrix:
    counts, _, n_words = _count_terms(texts, pa.array(terms, pa.string()))
    return SparseMatrix(
        np.concatenate([counts.rows, np.arange(len(texts))]),
        np.concatenate([counts.columns, np.full(len(texts), len(terms))]),
        np.concatenate([np.log1p(counts.values), -np.log1p(n_words / _TYPICAL_WORDS)]),
    )


def _to_sparse_vectors(matrix: SparseMatrix, n_rows: int) -> pa.StructArray:
    order = np.argsort(matrix.rows, kind="stable")
    offsets = matrix.rows[order].searchsorted(np.arange(n_rows + 1)).astype(np.int32)
    fields = {"columns": matrix.columns, "values": matrix.values}
    list_arrays = [
        pa.ListArray.from_arrays(offsets, field[order]) for field in fields.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(fields))


def _from_sparse_vectors(chunks: list[pa.StructArray]) -> SparseMatrix:
    """Convert `_to_sparse_vectors` outputs back to one matrix, stacking the chunks vertically."""
    if not chunks:
        return SparseMatrix(np.empty(0, int), np.empty(0, int), np.empty(0))
    columns, values = pa.concat_arrays(chunks).flatten()
    coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    return SparseMatrix(*(arr.to_numpy() for arr in coo_arrays))
