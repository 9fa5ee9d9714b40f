"""Test the secret scanner against Python's `re`. All credentials here are fake."""

import hashlib
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskfunnel.llm import corpus, queries
from deskfunnel.llm.automaton import compile_anchored, compile_start_finder
from deskfunnel.llm.secret_scan import RULES, SecretRule, SecretScanner, find_secrets
from tests.llm.texts import collect_sorted_by_id, make_documents, check_edge_case_rows

SCANNER = SecretScanner(RULES)
PREFIX_SCANNER = SecretScanner([replace(rule, with_lead=True) for rule in RULES])
SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
# Regex equivalents of the base rules: (kind, pattern, secret capture group, minimum length).
REFERENCE_RULES = [
    (
        "assign",
        rf"""(?ai)({SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
FRAGMENTS = "token SeCret api_key passwd AKIA ABCDEF12 0123456789abcdef ſecret".split()
FRAGMENTS += ["token=", "=", ":", " ", '"', "'", "\n", "é", "🙂", "x", " " * 300]


def plain_spans(text: str, whole: bool = False) -> list[tuple]:
    spans = [
        (match.start(0 if whole else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def scan(*texts: str, scanner: SecretScanner = SCANNER) -> list[list[tuple]]:
    spans_per_text = scanner.scan(pa.array(texts, pa.string())).to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_scanner_matches_regex_reference(texts):
    assert scan(*texts) == list(map(plain_spans, texts))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_spans_with_prefix_equal_full_regex_matches(texts):
    assert scan(*texts, scanner=PREFIX_SCANNER) == [
        plain_spans(text, whole=True) for text in texts
    ]


def test_short_matches_consume_input_and_matches_do_not_span_documents():
    assert scan("token=secret = abcdefghij") == [[]]
    assert scan("token=", "abcdefghij", "0" * 16, "0" * 16) == [[], [], [], []]


@pytest.mark.parametrize(
    ("kind", "lead", "secret"),
    [
        ("github_token", "", "ghp_" + "Z" * 36),
        ("slack_token", "", "xoxb-" + "Z" * 20),
        ("google_key", "", "AIza" + "Z" * 35),
        ("stripe_key", "", "sk_live_" + "Z" * 16),
        ("jwt", "", "eyJZZ.eyJZZ.ZZ"),
        ("bearer", "Bearer  ", "Z" * 20),
        ("private_key", "PRIVATE KEY-----\n", "Z" * 30 + "\nZZ=="),
    ],
)
def test_detects_additional_secret_formats(kind, lead, secret):
    start = len(f"é {lead}")
    assert scan(f"é {lead}{secret}\n-") == [[(kind, start, start + len(secret))]]


@pytest.mark.parametrize(
    "pattern", [r"(a|b)*abb", r"a{2,4}(?i:B)?", r"(a*b?)+c", r"[^a]\d*|(ab){2,}", ""]
)
@settings(deadline=None, derandomize=True, max_examples=25)
@given(st.text("abBc1", max_size=9))
def test_automata_match_regex_reference(pattern, text):
    offsets = range(len(text) + 1)
    data = text.encode()
    ends = [end for end in offsets if re.fullmatch(pattern, text[:end])]
    assert compile_anchored(pattern).match_ends(memoryview(data), 0) == ends

    finder = compile_start_finder([pattern])
    starts = finder.accepts[finder.states(np.frombuffer(data[::-1], np.uint8))[::-1], 0]
    assert starts.tolist() == [
        bool(re.match(pattern, text[start:])) for start in offsets[:-1]
    ]


def test_automata_are_minimal():
    assert len(compile_anchored("(a|b)*abb").moves) == 5
    assert (
        len(compile_anchored("a|aa|aaa+").moves)
        == len(compile_anchored("a+").moves)
        == 3
    )


@pytest.mark.parametrize("value", [r"\bkey", r"(a)\1", "a*"])
def test_rejects_unsupported_rule_patterns(value):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", value)])


def test_handles_edge_case_rows_and_secret_longer_than_slice(spark):
    actual = check_edge_case_rows(
        spark, find_secrets, "secrets", "é token:" + "ab" * 600_000
    )
    spans = [{"kind": kind, "start": 8, "end": 1_200_008} for kind in ("assign", "hex")]
    assert actual == {"null": [], "empty": [], "long": spans}


def test_leaked_secrets_counts_and_hashes_spans(spark, sample_dir):
    result = queries.leaked_secrets(spark, sample_dir).orderBy("doc_id").collect()
    for row, text in zip(
        result,
        collect_sorted_by_id(corpus.read_documents(spark, sample_dir), "text"),
        strict=True,
    ):
        spans = plain_spans(text, whole=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [serialized.count(kind) for kind in ("assign", "access", "hex")]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert any(row.spans for row in result)


def test_leaked_secrets_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ('é🙂 Api_Key" : "ZZZZZZZZ"', (1, 0, 0), "assign:3:23", ""),
        ("password = ZZZZZZZ", (0, 0, 0), "", ""),
        ("token=" + "0" * 32, (1, 0, 1), "assign:0:38,hex:6:38", ""),
        ("secret:AKIA" + "Z" * 12, (1, 1, 0), "assign:0:23,access:7:23", ""),
        ("0" * 31 + "apikey=ZZZZZZZZ", (1, 0, 1), "hex:0:32,assign:31:46", ""),
        (
            "passwd=ZZZZZZZZ Bearer " + "Z" * 20,
            (1, 0, 0),
            "assign:0:15",
            ",bearer:23:43",
        ),
        (None, (0, 0, 0), "", ""),
    ]
    docs = make_documents(spark, [text for text, *_ in cases])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    result = queries.leaked_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[1:] for row in result] == [
        (
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for _, counts, base_spans, extra_spans in cases
    ]
