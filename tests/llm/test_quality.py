"""Test text statistics against plain Python and SQL, and boilerplate removal on synthetic hosts."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from deskfunnel.llm import quality, queries
from deskfunnel.llm.quality import QualityRules, judge_quality, text_statistics
from deskfunnel.specs import spec_sql
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents,
    check_edge_case_rows,
    generate_text,
    with_passthrough_columns,
)


def plain_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.mark.parametrize(
    "start_bits", [31, 62], ids=["usual hashes", "colliding hashes"]
)
def test_statistics_match_python_reference(spark, monkeypatch, start_bits):
    monkeypatch.setattr(quality, "_START_BITS", start_bits)
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "ab ",
        "a\n",
        "\n",
        " \n",
        "\r\n",
        "\x0b",
        "\xa0",
        "#",
        "<é>",
        "🙂 ",
    ]
    fragments += ["\t", "\f", "\x1c"]
    texts = ["".join(rng.choices(fragments, k=length % 40)) for length in range(400)]
    rows = sorted(text_statistics(make_documents(spark, texts)).collect())
    assert [row[2:] for row in rows] == list(map(plain_statistics, texts))


def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_documents(spark):
    rules = QualityRules(
        min_words=3, max_line_docs=3, max_line_share=0.5, min_line_docs=3
    )
    body = [generate_text(seed, 10) for seed in range(20)]
    cases = [
        # Four documents on one host share a footer, ignoring case, punctuation and digits.
        ("a", f"{body[0]}\n---\nCopyright 2024", f"{body[0]}\n---", True),
        ("a", f"COPYRIGHT: 7\n{body[1]}\n---\ncopyright 1", f"{body[1]}\n---", True),
        ("a", f"{body[2]}\n---\n\nCopyright 2025", f"{body[2]}\n---\n", True),
        ("a", "so it is\n---\nCopyright 2024", "so it is\n---", False),
        # The same line is rare on another host, and repeats in one document count once.
        (
            "b",
            f"{body[3]}" + "\nCopyright2024" * 3,
            f"{body[3]}" + "\nCopyright2024" * 3,
            True,
        ),
        # Exact duplicates count as one document.
        *[("b", body[4], body[4], True)] * 5,
        # A line in 3 of 4 null-host documents exceeds max_line_share; 3 of 7 on host "c" does not.
        *[(None, f"{text}\nmenu", text, True) for text in body[5:8]],
        (None, "too short", "too short", False),
        *[("c", f"{text}\nmenu", f"{text}\nmenu", True) for text in body[8:11]],
        *[("c", text, text, True) for text in body[11:15]],
    ]
    hosts, texts, expected_texts, expected_kept = zip(*cases)
    result = (
        judge_quality(make_documents(spark, texts, source=hosts), rules)
        .toArrow()
        .sort_by("doc_id")
    )

    assert tuple(result["clean_text"].to_pylist()) == expected_texts
    assert tuple(result["kept"].to_pylist()) == expected_kept
    assert result["n_removed_lines"].to_pylist()[:5] == [1, 2, 1, 1, 0]


def test_salts_hot_host_line_and_page_keys_without_python_udfs(
    spark, small_salts, shuffled_joins, capsys
):
    bodies = [generate_text(min(seed, 60), 60) for seed in range(90)]
    docs = make_documents(
        spark, [f"{body}\nmenu" for body in bodies], source=["a"] * 90
    )
    result_df = judge_quality(with_passthrough_columns(docs, "copies").repartition(4))

    assert collect_sorted_by_id(result_df, "clean_text") == bodies
    assert set(collect_sorted_rows(result_df.select("kept", "copies", "_salt"))) == {
        (True, "copies", "_salt")
    }
    result_df.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(page_#\d+, salt", plan)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_handles_edge_case_rows_and_long_multiline_text(spark):
    long_text = "\n".join(
        [*generate_text(0, 50_000).split(), *["again and again"] * 40_000]
    )
    actual = check_edge_case_rows(spark, judge_quality, "n_repeat_words", long_text)
    assert actual == {"null": 0, "empty": 0, "long": 120_000}


def test_query_matches_sql_spec_and_uses_no_python_udfs(spark, sample_dir, capsys):
    result_df = queries.quality_verdicts(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(spec_sql("quality_verdicts")))

    assert result_df.columns == expected.column_names
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
