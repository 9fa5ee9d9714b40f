"""Test BPE encoding, decoding and token counting against the `tokenizers` library."""

import hashlib
import json
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskfunnel.llm import bpe, corpus, queries
from deskfunnel.llm.merges import SHORT_WORD_LENGTH
from deskfunnel.llm.token_counts import TokenCounter, count_tokens, frequent_pretokens
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents,
    check_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    "the",
    "aaa",
]
FRAGMENTS += [*" \t\n\x0b\x1c\x85\xa0\u2028\u3000\0!1½ΣİǅẞÉ日🙂"]
FRAGMENTS += ["  ", "e\u0301", "\U0001e900", "\ua7cb"]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
TEXTS = st.lists(TEXT, min_size=1)


def encode_with_library(reference, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, derandomize=True, max_examples=200)
@given(TEXTS)
def test_encode_matches_reference(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        reference, texts
    )


def test_encode_matches_reference_across_unicode_range(tokenizer_pair):
    tokenizer, reference = tokenizer_pair
    code_points = [
        *range(0x600),
        *range(0x600, 0xD800, 13),
        *range(0xE000, sys.maxunicode, 211),
    ]
    texts = [f"a{char}B {char}{char}1 {char}\u0301!" for char in map(chr, code_points)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        reference, texts
    )


def test_merges_match_reference_for_short_and_long_words(tokenizer_pair):
    tokenizer, reference = tokenizer_pair
    lengths = [SHORT_WORD_LENGTH - 1, SHORT_WORD_LENGTH, SHORT_WORD_LENGTH + 1, 5_000]
    patterns = ["a", "!", "thereinthe", "é"]
    texts = [(pattern * length)[:length] for pattern in patterns for length in lengths]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_library(
        reference, texts
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(49_000, 51_000)), min_size=1)
)
def test_decode_matches_reference(tokenizer_pair, id_lists):
    tokenizer, reference = tokenizer_pair
    decoded = tokenizer.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == reference.decode_batch(id_lists, skip_special_tokens=False)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer_pair):
    id_lists = [(0, None), (1, [None, -1, 0, 10**6])]
    df = spark.createDataFrame(id_lists, "doc_id int, ids array<int>")
    assert collect_sorted_by_id(
        bpe.decode(df, tokenizer_pair[0], "ids"), "decoded"
    ) == ["", "!"]


def test_rejects_unsupported_pre_tokenizer(tokenizer_pair, tmp_path):
    spec = json.loads(tokenizer_pair[1].to_str()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="unsupported pre-tokenizer"):
        bpe.BpeTokenizer(tmp_path / "other.json")


@pytest.mark.parametrize(
    ("frequent", "cache_entries"), [([], 0), (["the", "!"], 3), ([], 99)]
)
def test_counts_are_independent_of_cache_tier(tokenizer_pair, frequent, cache_entries):
    tokenizer, reference = tokenizer_pair
    counter = TokenCounter(tokenizer, pa.array(frequent, pa.string()), cache_entries)
    texts = ["", " ".join(FRAGMENTS), generate_text(0, 20), "x" * 999, "the the!"]
    for _ in range(2):
        counts = counter.count(pa.array(texts)).to_pylist()
        assert counts == list(map(len, encode_with_library(reference, texts)))


def test_encodes_only_pretokens_missing_from_both_cache_tiers(
    spark, tokenizer_pair, monkeypatch
):
    tokenizer, encoded = tokenizer_pair[0], []
    docs = make_documents(spark, ["often", "often", "rarely"])
    frequent = frequent_pretokens(docs, tokenizer, entries=2)[:1]
    counter = TokenCounter(tokenizer, frequent)
    original_encode = tokenizer.encode_pretokens

    def encode_spy(pretokens):
        encoded.extend(pretokens.to_pylist())
        return original_encode(pretokens)

    monkeypatch.setattr(tokenizer, "encode_pretokens", encode_spy)
    for _ in range(2):
        counter.count(pa.array(["often", "rarely", "rarely"]))
    assert encoded == ["rarely"]


def test_handles_edge_case_rows_and_long_text(spark, tokenizer_pair):
    tokenizer, reference = tokenizer_pair
    long_text = "A made-up sentence, été. " * 90_000
    (ids,) = encode_with_library(reference, [long_text])

    def round_trip(docs):
        return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)

    decoded = check_edge_case_rows(spark, round_trip, "decoded", long_text)
    assert decoded == {"null": "", "empty": "", "long": reference.decode(ids, False)}
    counts = check_edge_case_rows(
        spark, lambda docs: count_tokens(docs, tokenizer), "n_tokens", long_text
    )
    assert counts == {"null": 0, "empty": 0, "long": len(ids)}


def test_token_queries_match_reference(spark, sample_dir, tokenizer_pair):
    reference = tokenizer_pair[1]
    texts = collect_sorted_by_id(corpus.read_documents(spark, sample_dir), "text")
    encoded = encode_with_library(reference, texts)
    if reference.decoder is None:
        result = queries.token_round_trip(spark, sample_dir)
        expected = [
            (
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(reference.decode(ids, False)),
            )
            for ids in encoded
        ]
    else:
        result = queries.token_counts(spark, sample_dir)
        counts = map(len, encoded)
        expected = [
            (len(text.encode()), count, count > 1024)
            for text, count in zip(texts, counts)
        ]
    assert [row[1:] for row in sorted(result.collect())] == expected
