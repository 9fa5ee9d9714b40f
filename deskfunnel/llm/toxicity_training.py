"""Toxicity model training on labelled documents: terms, weights and logistic coefficients."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expm1,
    length,
    log1p,
    row_number,
    xxhash64,
)

from deskfunnel.llm.arrays import MISSING
from deskfunnel.llm.columns import text_or_empty
from deskfunnel.llm.lexicon import Lexicon
from deskfunnel.llm.tasks import map_slices
from deskfunnel.llm.toxicity import (
    Term,
    ToxicityModel,
    build_logistic_features,
    logistic,
    score_toxicity,
)
from deskfunnel.llm.words import word_lists
from deskfunnel.sources.scratch import staged

MAX_EXAMPLES = 200_000
# Size limits for the model, which is collected and broadcast. Words with the most support are kept.
MAX_TERMS = 20_000
MAX_NEIGHBOURS = 200_000
MAX_TERM_LENGTH = 40

# Number of top-weighted words that each toxic text contributes as candidate terms.
_NOMINATIONS_PER_TEXT = 3
# Smoothing pseudocount added to each word's number of non-toxic texts.
_UNCERTAINTY_PENALTY = 1.5
_GRID_STEPS = 20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labelled ids are used, sampled by hash. Labels with a null id or value
    are skipped, an id or text with conflicting labels is treated as toxic, and texts are
    deduplicated. Without toxic examples, the model has no terms and flags nothing as toxic.
    """
    sampled_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts_df = docs.select(doc_id, text_or_empty(text)).toDF("doc_id", "text")
    labelled_df = (
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic"))
    )
    with staged(labelled_df.toDF("text", "toxic"), "examples") as examples_df:
        with staged(_build_vocabulary(examples_df), "vocabulary") as vocabulary_df:
            weights = _select_toxic_terms(examples_df, vocabulary_df)
            base_rate = examples_df.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
            model = _fit_misspelling_weights(weights, vocabulary_df, base_rate)
        return replace(model, curve=_fit_logistic_regression(examples_df, model))


def _distinct_words(examples_df: DataFrame) -> Column:
    words = map_slices(
        examples_df.sparkSession, word_lists, col("text"), pa.list_(pa.string())
    )
    return explode(array_distinct(words)).alias("word")


def _build_vocabulary(examples_df: DataFrame) -> DataFrame:
    """Return each `word` with its document frequency in `toxic` and `clean` texts."""
    return (
        examples_df.select("toxic", _distinct_words(examples_df))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )


def _select_toxic_terms(
    examples_df: DataFrame, vocabulary_df: DataFrame
) -> dict[str, float]:
    """Map selected terms to the smoothed toxic rate of the texts containing them, highest first.

    Many benign words occur only in toxic texts, by chance or because of near-duplicates. Abusive
    terms have more support than these, so each text contributes only its top-weighted words.
    """
    weight = col("toxic") / (col("toxic") + col("clean") + _UNCERTAINTY_PENALTY)
    candidates_df = vocabulary_df.select("word", weight.alias("weight")).filter(
        (col("weight") > 0.5) & (length("word") <= MAX_TERM_LENGTH)
    )
    sort_keys = desc("weight"), "word"
    top_terms_df = (
        examples_df.filter("toxic")
        .withColumn("example", xxhash64("text"))
        .select("example", _distinct_words(examples_df))
        .join(candidates_df, "word")
        .withColumn(
            "rank", row_number().over(Window.partitionBy("example").orderBy(*sort_keys))
        )
        .filter(col("rank") <= _NOMINATIONS_PER_TEXT)
    )
    return dict(
        top_terms_df.select("word", "weight")
        .distinct()
        .orderBy(*sort_keys)
        .take(MAX_TERMS)
    )


def _fit_misspelling_weights(
    weights: dict[str, float], vocabulary_df: DataFrame, base_rate: float
) -> ToxicityModel:
    """Fit each term's misspelling weight from the toxic rates of similarly spelled known words.

    A term with benign neighbours gets zero, and one with no known neighbours keeps the default.
    """
    lexicon = Lexicon(list(weights))
    match_fn = partial(_match_misspellings, lexicon)
    matched_terms = map_slices(
        vocabulary_df.sparkSession, match_fn, col("word"), pa.list_(pa.int32())
    )
    doc_frequency = col("toxic") + col("clean")
    neighbours = (
        vocabulary_df.select("*", explode(matched_terms).alias("term"))
        .orderBy(desc(doc_frequency), "word")
        .limit(MAX_NEIGHBOURS)
        .select("word", "term", (col("toxic") / doc_frequency).alias("share"))
        .toArrow()
    )
    term_ids = neighbours["term"].to_numpy()
    toxic_rates = neighbours["share"].to_numpy()
    excess_toxicity = np.bincount(term_ids, toxic_rates - base_rate, len(weights))
    multipliers = (excess_toxicity + Term.misspelled_weight) / (
        np.bincount(term_ids, None, len(weights)) + 1
    )
    terms = [
        Term(word, weight, weight * float(multiplier))
        for (word, weight), multiplier in zip(
            weights.items(), multipliers.clip(0, 1).round(2)
        )
    ]
    return ToxicityModel(
        terms, frozenset(neighbours["word"].filter(toxic_rates < 0.5).to_pylist())
    )


def _match_misspellings(lexicon: Lexicon, words: pa.Array) -> pa.Array:
    term_ids, distances = lexicon.nearest(words.to_numpy(False))
    term_ids[distances == 0] = MISSING
    return pa.array(
        [[] if term_id == MISSING else [term_id] for term_id in term_ids],
        pa.list_(pa.int32()),
    )


def _fit_logistic_regression(
    examples_df: DataFrame, model: ToxicityModel
) -> tuple[float, float, float]:
    """Fit a logistic regression on counts aggregated into a bounded number of log-scale bins.

    The default coefficients act as a prior, and more evidence is never allowed to lower a score.
    """
    bin_cols = [
        expm1(F.round(log1p(name) * _GRID_STEPS) / _GRID_STEPS).alias(name)
        for name in ("evidence", "density")
    ]
    by_bin = score_toxicity(examples_df, model).groupBy(*bin_cols)
    bin_counts = by_bin.agg(count_if("toxic"), count("*")).toArrow()
    bin_counts = bin_counts.sort_by(
        [("evidence", "ascending"), ("density", "ascending")]
    )
    evidence, density, n_toxic, n_texts = (
        column.to_numpy() for column in bin_counts.columns
    )

    features = build_logistic_features(evidence, density)
    prior = np.array(model.curve)
    coefs = prior.copy()
    lower_bounds = (-np.inf, 0, 0)
    for _ in range(500):
        for i, feature in enumerate(features.T):
            probs = logistic(features @ coefs)
            gradient = feature @ (n_toxic - n_texts * probs) - (coefs - prior)[i]
            curvature = feature**2 @ (n_texts * probs * (1 - probs)) + 1
            coefs[i] = max(
                coefs[i] + np.clip(gradient / curvature, -1, 1), lower_bounds[i]
            )
    return tuple(coefs.round(6).tolist())
