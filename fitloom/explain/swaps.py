"""Measure how a text classifier's predictions change under counterfactual term substitution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import with_pushdown_barrier, literal
from fitloom.functions.numbers import sigmoid
from fitloom.functions.text import terms
from fitloom.models.text import TextClassifier
from fitloom.runtime import collect_at_most

# Each document is scored against every glossary term, so the glossary must stay small.
MAX_GLOSSARY_TERMS = 10_000


def get_glossary_weights(
    model: TextClassifier, glossary_df: DataFrame, term_col: str
) -> dict[str, float]:
    """Return the weight of each distinct term in `term_col`, or 0 if unseen during training."""
    terms_df = glossary_df.select(F.explode(terms(term_col)).alias("term")).distinct()
    weights_df = model.weights.attach(terms_df, ["term"]).select(
        "term", F.zeroifnull("weight")
    )
    return dict(
        sorted(collect_at_most(weights_df, MAX_GLOSSARY_TERMS, "glossary terms"))
    )


def score_term_swaps(
    model: TextClassifier,
    documents: DataFrame,
    id_col: str,
    text_col: str,
    glossary_weights: dict[str, float],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score each document that mentions a glossary term once per `replacement` term.

    `glossary_weights` comes from `get_glossary_weights`. `swapped_probability` is the document's
    `probability` after all `n_mentions` are replaced, and `flipped` is true if the predicted class
    changes. Log-odds are additive over terms, so the swapped text is never built. Documents without
    a mention are filtered out before the weight lookup.
    """
    is_mention = F.col("term").isin(list(glossary_weights))
    weight = F.zeroifnull("weight")
    tokenized_df = documents.select(
        id_col, *keep, with_pushdown_barrier(terms(text_col)).alias("_terms")
    )
    matched_df = tokenized_df.filter(
        F.exists("_terms", lambda term: term.isin(list(glossary_weights)))
    )
    occurrences_df = matched_df.select(id_col, *keep, F.explode("_terms").alias("term"))
    doc_weights_df = (
        model.weights.attach(occurrences_df, [id_col])
        .groupBy(id_col, *keep)
        .agg(
            F.count_if(is_mention).alias("n_mentions"),
            F.sum(weight).alias("_all"),
            F.sum(F.when(is_mention, 0.0).otherwise(weight)).alias("_others"),
        )
    )
    replacements = F.explode(literal(glossary_weights, "map<string,double>")).alias(
        "replacement", "_weight"
    )
    original_prob = sigmoid(F.col("_all") + model.intercept)
    swapped_prob = sigmoid(
        F.col("_others") + F.col("n_mentions") * F.col("_weight") + model.intercept
    )
    return doc_weights_df.select("*", replacements).select(
        id_col,
        "replacement",
        *keep,
        "n_mentions",
        original_prob.alias("probability"),
        swapped_prob.alias("swapped_probability"),
        ((original_prob > 0.5) != (swapped_prob > 0.5)).alias("flipped"),
    )
