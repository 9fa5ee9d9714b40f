"""Language identification with hyperdimensional n-gram profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram vector is the element-wise product of
its letter vectors, each rotated by its position. A profile is the sum of all n-gram vectors in a
text or in a language's training data, and profiles are compared by cosine similarity
(Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016).
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from deskfunnel.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    to_byte_buffer,
    lengths_to_offsets,
)
from deskfunnel.llm.columns import text_or_empty, with_struct_fields
from deskfunnel.llm.tasks import map_slices, prepare_workers, iter_slices
from deskfunnel.llm.words import LETTERS, split_words

UNDETERMINED = "und"
# Caps the number of prototypes, since they are collected to the driver and broadcast.
MAX_LANGUAGES = 2_000

_RESULT_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
# Bundling multiplies a (profiles x n-grams) matrix by an (n-grams x dimensions) matrix. These
# limits keep both small, even for very long texts.
_SLICE_BYTES = 1 << 17
_SLICE_ROWS = 128
_LETTERS_AT_ONCE = 1 << 18
_NGRAM_BATCH_SIZE = 128


@dataclass(frozen=True)
class ProfileSpace:
    """Profile vector space. `dimensions` must be a multiple of 8; `seed` fixes letter vectors."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def bundle(self, texts: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Return one profile per group, where `groups[i]` is the zero-based group of text i."""
        joined = pc.binary_join(split_words(texts, LETTERS).by_text(), " ")
        padded = pc.binary_join_element_wise(
            " " * max(1, self.gram_length - 2), joined, " ", ""
        )
        letters = code_points(to_byte_buffer(padded)[0])
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())

        profiles = np.zeros((groups.max() + 1, self.dimensions))
        for start in range(0, len(letters), _LETTERS_AT_ONCE):
            end = start + _LETTERS_AT_ONCE + self.gram_length - 1
            text_ids = np.repeat(
                np.arange(len(texts)), np.diff(offsets.clip(start, end))
            )
            profiles += self._sum_vectors(
                *self._count_grams(letters[start:end], text_ids, groups)
            )
        return profiles

    def _count_grams(
        self, letters: np.ndarray, text_ids: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams as rows of code points, and their counts per group."""
        end_text_ids = text_ids[self.gram_length - 1 :]
        starts = np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)
        hashes = np.zeros(len(end_text_ids), np.uint64)
        for pos in range(self.gram_length):
            hashes = hashes * GOLDEN_RATIO_64 + letters[pos : pos + len(hashes)]
        encoded = pc.dictionary_encode(pa.array(hashes[starts]))
        codes = encoded.indices.to_numpy()
        shape = (groups.max() + 1, len(encoded.dictionary))

        ngram_starts = np.zeros(shape[1], np.int64)
        ngram_starts[codes] = starts
        counts = np.bincount(
            groups[text_ids[starts]] * shape[1] + codes, minlength=np.prod(shape)
        )
        return letters[
            ngram_starts[:, None] + np.arange(self.gram_length)
        ], counts.reshape(shape)

    def _sum_vectors(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        alphabet, char_ids = np.unique(ngrams, return_inverse=True)
        rotated = self._placed_letters(alphabet)
        weights = counts.astype(np.float32)
        # Vectors are bit-packed with 1 representing -1, so their element-wise product is an XOR.
        neg_counts = np.zeros((len(counts), self.dimensions), np.float32)
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            packed = np.bitwise_xor.reduce(
                rotated[np.arange(self.gram_length), char_ids[batch]], 1
            )
            neg_counts += weights[:, batch] @ np.unpackbits(packed, axis=1).astype(
                np.float32
            )
        return counts.sum(axis=1, keepdims=True) - 2 * neg_counts

    def _placed_letters(self, alphabet: np.ndarray) -> np.ndarray:
        """Return each letter's bit-packed vector, rotated for each n-gram position."""
        width = self.dimensions // 8
        raw = [
            hashlib.shake_128(b"%d:%d" % (self.seed, code)).digest(width)
            for code in alphabet
        ]
        vectors = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, width)
        return np.stack(
            [np.roll(vectors, pos, axis=1) for pos in range(self.gram_length)]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one unit-norm prototype per language, sorted by language name."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language and its cosine similarity to that prototype."""
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            cosines = (
                _l2_normalise(self.space.bundle(texts, np.arange(len(texts))))
                @ self.prototypes.T
            )
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            lang_ids[has_letters] = cosines[has_letters].argmax(axis=1)
            scores[has_letters] = cosines[has_letters].max(axis=1).clip(0, 1).round(6)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], type=_RESULT_TYPE)


def train_language_model(
    docs: DataFrame,
    space: ProfileSpace = ProfileSpace(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train one prototype per language from its texts, skipping rows with a null language.

    Each task pre-aggregates to one vector per language, so language skew does not affect the
    shuffle. The sums are integers, so the model does not depend on partitioning.
    """
    train_df = docs.select(col(lang).cast("string"), text_or_empty(text)).toDF(
        "lang", "text"
    )
    train_df = train_df.dropna(subset="lang")
    labels = sorted(
        row.lang for row in train_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], rows=_SLICE_ROWS):
                groups = batch["lang"][row_slice].dictionary_encode()
                profiles = space.bundle(
                    batch["text"][row_slice], groups.indices.to_numpy()
                )
                for label, profile in zip(groups.dictionary.to_pylist(), profiles):
                    sums[label] += profile.astype(np.int64)
        if sums:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

    prepare_workers(docs.sparkSession)
    totals = (
        train_df.mapInArrow(aggregate_partition, "lang string, profile array<long>")
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = np.zeros((len(labels), space.dimensions))
    lang_ids = pc.index_in(totals["lang"], pa.array(labels, pa.string())).to_numpy()
    sums[lang_ids, totals["dimension"].to_numpy()] = totals["value"].to_numpy()
    return LanguageModel(space, tuple(labels), _l2_normalise(sums))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the language of the nearest prototype, and `score`, its cosine similarity.

    Null texts and texts without letters get `und` and 0, as do all texts if the model is empty.
    Negative similarities are clipped to 0, and ties are broken by language name. Duplicate rows and
    other columns are preserved; existing output columns are overwritten. Requires no shuffle.
    """
    prediction = map_slices(
        docs.sparkSession,
        model.predict,
        text_or_empty(text),
        _RESULT_TYPE,
        _SLICE_BYTES,
        _SLICE_ROWS,
    )
    return with_struct_fields(docs, prediction, _RESULT_TYPE.names)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
