"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each term match adds evidence. It is upweighted if directed at someone, and heavily downweighted if
quoted or in reported speech. A logistic function maps a text's evidence to its score.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskfunnel.llm.arrays import MISSING
from deskfunnel.llm.columns import (
    pack_rows,
    text_or_empty,
    unpack_rows,
    with_struct_fields,
)
from deskfunnel.llm.lexicon import MASK_CHARS, Lexicon
from deskfunnel.llm.tasks import map_slices
from deskfunnel.llm.words import Words, split_words

THRESHOLD = 0.3

# Words that signal reported speech or the mention of a word, and second-person words. Both sets
# cover English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote writes called calling quoted quote word words term slur insult "
    "sagte schrieb nannte zitat wort dit écrit traité citation mot "
    "dijo escribió llamó cita palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir bist tu toi vous tú usted eres".split()
)

_HIT_TYPE = pa.struct(
    [
        ("word", pa.string()),
        ("term", pa.string()),
        ("place", pa.int64()),
        ("weight", pa.float64()),
    ]
)
_RESULT_TYPE = pa.struct(
    [
        ("score", pa.float64()),
        ("evidence", pa.float64()),
        ("density", pa.float64()),
        ("hits", pa.list_(_HIT_TYPE)),
    ]
)
# An apostrophe between two letters is not treated as a quotation mark.
_QUOTE_MARK = re.compile(
    r"""(?P<opening>[«„]|(?<![\w.,!?])["'“‘](?=\S|\Z))|[»”]|["'“’](?!\w)"""
)


@dataclass(frozen=True)
class Term:
    """A lowercase lexicon word with its weights for exact and misspelled matches."""

    word: str
    weight: float = 1.0
    misspelled_weight: float = 0.8


@dataclass(frozen=True)
class ContextWeights:
    """Weight multipliers based on a context window of `reach` words on either side of a term."""

    reach: int = 8
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 1.5
    reporting_words: frozenset[str] = REPORTING_WORDS
    addressing_words: frozenset[str] = SECOND_PERSON_WORDS

    def factor(self, left_context: str, right_context: str) -> float:
        """Return a term's weight multiplier given its lowercase left and right context."""
        left_quotes = [match["opening"] for match in _QUOTE_MARK.finditer(left_context)]
        right_quotes = [
            match["opening"] for match in _QUOTE_MARK.finditer(f"_{right_context}")
        ]
        is_quoted = bool(
            left_quotes and left_quotes[-1] and right_quotes and not right_quotes[0]
        )

        left_words = set(re.findall(r"\w+", re.split(r"[.!?\n]", left_context)[-1]))
        right_words = set(re.findall(r"\w+", re.split(r"[.!?\n]", right_context)[0]))
        is_reported = not self.reporting_words.isdisjoint(left_words)
        if is_quoted or is_reported:
            return self.quoted**is_quoted * self.reported**is_reported
        return (
            1.0
            if self.addressing_words.isdisjoint(left_words | right_words)
            else self.addressed
        )


class _Match(NamedTuple):
    """A term match spanning words `first` to `last`, with its weight before context adjustment."""

    first: int
    last: int
    term: str
    weight: float


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon. Build one with `of_words` or train one with `train_toxicity_model`."""

    terms: Sequence[Term]
    # Allowlist of benign words that resemble a term and must not be matched as misspellings.
    innocent: frozenset[str] = frozenset()
    context: ContextWeights = ContextWeights()
    # Coefficients for `build_logistic_features`. By default, one hit of weight 1 scores 0.7.
    curve: tuple[float, float, float] = (-4.0, 7.0, 0.0)

    @classmethod
    def of_words(
        cls, words: Iterable[str], innocent: Iterable[str] = ()
    ) -> "ToxicityModel":
        """Build a model that weights all the given words equally."""
        return cls(
            [Term(word.lower()) for word in words], frozenset(map(str.lower, innocent))
        )

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the score, evidence, density and hits for each text."""
        words = split_words(texts)
        hits = [[] for _ in range(len(texts))]
        evidence = np.zeros(len(texts))
        for first, last, term, weight in sorted(
            [*self._spelled_out(words), *self._masked(words)]
        ):
            text_index = words.owner(first)
            matched_text = words.written(first, last)
            weight *= self.context.factor(
                *words.around(first, last, self.context.reach)
            )
            hits[text_index].append(
                (matched_text, term, first - words.offsets[text_index], weight)
            )
            evidence[text_index] += weight

        density = 100 * evidence / np.maximum(np.diff(words.offsets), 1)
        score = logistic(build_logistic_features(evidence, density) @ self.curve).round(
            9
        )
        columns = [score, evidence, density, pa.array(hits, pa.list_(_HIT_TYPE))]
        return pa.StructArray.from_arrays(columns, type=_RESULT_TYPE)

    def _spelled_out(self, words: Words) -> Iterator[_Match]:
        """Yield a match for each word that is a term or a misspelling of one."""
        encoded = words.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(False)
        word_ids = encoded.indices.to_numpy()
        term_ids, distances = self._lexicon.nearest(vocabulary)
        term_ids[
            [i for i in np.flatnonzero(distances > 0) if vocabulary[i] in self.innocent]
        ] = MISSING
        positions = np.flatnonzero(term_ids[word_ids] != MISSING)
        for position, word_id in zip(positions, word_ids[positions]):
            term = self.terms[term_ids[word_id]]
            if weight := term.misspelled_weight if distances[word_id] else term.weight:
                yield _Match(position, position, term.word, weight)

    def _masked(self, words: Words) -> Iterator[_Match]:
        """Yield matches for terms with masked inner letters. Other letters must match exactly."""
        spans = words.joined_by(MASK_CHARS)
        term_ids, distances = self._lexicon.nearest(
            words.written(*span) for span in spans
        )
        for i in np.flatnonzero(distances == 0):
            term = self.terms[term_ids[i]]
            yield _Match(*spans[i], term.word, term.weight)

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon([term.word for term in self.terms])


def build_logistic_features(evidence: np.ndarray, density: np.ndarray) -> np.ndarray:
    """Build a feature matrix with one row per text: intercept, log1p(evidence), log1p(density)."""
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1, and the `hits`, `evidence` and `density` columns that explain it.

    Each hit contains the `word` as written, the matched `term`, its word index (`place`) and its
    `weight`. Evidence is the sum of the weights, and density is evidence per 100 words. Null and
    empty texts score the same as any text without hits. Duplicate rows and other columns are
    preserved, but existing columns with these four names are replaced. No shuffle is required.
    """
    result = map_slices(
        docs.sparkSession, model.assess, text_or_empty(text), _RESULT_TYPE
    )
    return with_struct_fields(docs, result, _RESULT_TYPE.names)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    scored_df = score_toxicity(pack_rows(docs, text=col(text)), model)
    return unpack_rows(scored_df.filter(col("score") < threshold))
