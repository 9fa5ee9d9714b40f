"""Test language identification against reference n-gram profiles and on held-out texts."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col

from deskfunnel.llm import corpus, language, queries
from deskfunnel.llm.language import (
    ProfileSpace,
    identify_languages,
    train_language_model,
)
from tests.llm.texts import collect_sorted_by_id, make_documents, check_edge_case_rows

ENGLISH = "the weather is fine and the children are playing in the garden"
RUSSIAN = "погода хорошая и дети играют в саду"


@pytest.fixture(scope="module")
def model(spark):
    texts = [ENGLISH, RUSSIAN, None, "unlabelled"]
    languages = ["en", "ru", "en", None]
    return train_language_model(make_documents(spark, texts, lang=languages))


def reference_profile(text: str, space: ProfileSpace) -> np.ndarray:
    def encode_letter(letter: str, offset: int) -> np.ndarray:
        hasher = hashlib.shake_128(f"{space.seed}:{ord(letter)}".encode())
        digest = hasher.digest(space.dimensions // 8)
        return np.roll(
            1 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)).astype(int),
            8 * offset,
        )

    length = space.gram_length
    padded = (
        " " * max(1, length - 2)
        + " ".join(regex.findall(r"\p{L}+", text.lower()))
        + " "
    )
    profile = np.zeros(space.dimensions)
    for start in range(len(padded) - length + 1):
        letter_vectors = [
            encode_letter(padded[start + offset], offset) for offset in range(length)
        ]
        profile += np.prod(letter_vectors, axis=0)
    return profile


@pytest.mark.parametrize("at_once", [1, 7, 10_000])
@pytest.mark.parametrize("gram_length", [2, 3, 4])
def test_profiles_are_sums_of_bound_and_rotated_letter_vectors(
    monkeypatch, gram_length, at_once
):
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", at_once)
    space = ProfileSpace(dimensions=256, gram_length=gram_length, seed=5)
    texts = [ENGLISH * 3, "", "A", "12, 3!", f"{RUSSIAN}. ÉTÉ 日本語"]
    profiles = space.bundle(pa.array(texts), np.arange(len(texts)))
    assert profiles.tolist() == [
        reference_profile(text, space).tolist() for text in texts
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir)
    rows = (
        predictions_df.join(corpus.read_documents(spark, sample_dir), "doc_id")
        .filter("held_out")
        .collect()
    )

    assert 200 < len(rows) < 300
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.99
    assert all(0 <= row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        make_documents(spark, ["12 + 3 🙂", "\u0301", "дети", ENGLISH]), model
    )
    assert collect_sorted_by_id(predictions_df, "lang_pred") == [
        "und",
        "und",
        "ru",
        "en",
    ]
    assert collect_sorted_by_id(predictions_df, "score")[::3] == [0.0, 1.0]


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = f"{ENGLISH} " * 3_000 + f"{RUSSIAN} " * 20_000
    actual = check_edge_case_rows(
        spark, lambda docs: identify_languages(docs, model), "lang_pred", long_text
    )
    assert actual == {"null": "und", "empty": "und", "long": "ru"}


def test_ties_break_alphabetically_and_training_is_partition_independent(spark):
    docs = make_documents(spark, [ENGLISH, RUSSIAN] * 2, lang=["b", "a", "a", "b"])
    coalesced_model = train_language_model(docs.coalesce(1))
    repartitioned_model = train_language_model(docs.repartition(4))

    assert (coalesced_model.prototypes == repartitioned_model.prototypes).all()
    assert (
        collect_sorted_by_id(identify_languages(docs, coalesced_model), "lang_pred")
        == ["a"] * 4
    )


def test_predicts_undetermined_without_labels_and_rejects_too_many_labels(
    spark, monkeypatch
):
    docs = make_documents(spark, [ENGLISH, RUSSIAN], lang=[None, None])
    assert collect_sorted_by_id(
        identify_languages(docs, train_language_model(docs)), "lang_pred"
    ) == ["und", "und"]

    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(docs.withColumn("lang", col("doc_id")))
