"""Test greedy tiling against brute force, and contamination detection on synthetic benchmarks."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskfunnel.llm import corpus, queries
from deskfunnel.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    detect_contamination,
)
from deskfunnel.llm.tiling import greedy_tiles
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents,
    check_edge_case_rows,
    generate_text,
    with_passthrough_columns,
)

BENCHMARK_ITEM = generate_text(100, 24).split()
TOKEN_LISTS = st.lists(st.integers(1, 3), max_size=25)


def items(spark, *texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def reference_greedy_tiling(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos: int, text_pos: int) -> int:
        pairs = [*zip(pattern[pattern_pos:], text[text_pos:]), (None, None)]
        return next(
            i for i, (left, right) in enumerate(pairs) if left is None or left != right
        )

    while True:
        matches = [
            (-match_length(a, b), a, b)
            for a in range(len(pattern))
            for b in range(len(text))
        ]
        neg_length, pattern_pos, text_pos = min(matches, default=(0, 0, 0))
        if (length := -neg_length) < min_match:
            return tiles
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length
        tiles.append((pattern_pos, text_pos, length))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    tiles = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == reference_greedy_tiling(pattern, text, min_match)


@pytest.mark.parametrize("block_bytes", [10**6, 60])
def test_seeding_and_blockwise_search_find_all_pairs(spark, block_bytes):
    rng = random.Random(0)
    rule = ContaminationRule(min_match=3, min_coverage=0.6)
    samples = [rng.choices("abc", k=rng.randrange(20)) for _ in range(33)]
    patterns, texts = samples[:8], samples[8:]
    texts += texts[:3]

    def find_expected_leaks(text):
        for item_id, pattern in enumerate(patterns):
            tiles = reference_greedy_tiling(pattern, text, rule.min_match)
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(pattern)) >= 0.6
            ):
                yield item_id, coverage, tiles

    docs = with_passthrough_columns(
        make_documents(spark, list(map(" ".join, texts))), "found"
    )
    result_df = detect_contamination(
        docs, items(spark, *map(" ".join, patterns)), rule, block_bytes
    )
    expected = [list(find_expected_leaks(text)) for text in texts]
    assert [row.leaks for row in sorted(result_df.collect())] == expected
    assert any(expected) and not all(expected)


def test_flags_reordered_and_edited_passages_but_not_fragments(spark):
    def wrap_in_filler(*words):
        return " ".join([generate_text(1, 30), *words, generate_text(2, 30)])

    texts = [
        wrap_in_filler(
            *BENCHMARK_ITEM[16:], "so", *BENCHMARK_ITEM[8:16], *BENCHMARK_ITEM[:8]
        ),
        wrap_in_filler(", ".join(BENCHMARK_ITEM).upper()),
        wrap_in_filler(
            *[word if i % 6 < 5 else "other" for i, word in enumerate(BENCHMARK_ITEM)]
        ),
        wrap_in_filler(*BENCHMARK_ITEM[:12]),
        wrap_in_filler(*BENCHMARK_ITEM[:11] * 3),
        wrap_in_filler(*reversed(BENCHMARK_ITEM)),
    ]
    docs = with_passthrough_columns(
        make_documents(spark, texts), "leaks", "contaminated"
    )
    benchmark = items(spark, " ".join(BENCHMARK_ITEM), None, "", generate_text(1, 3))
    leaks_per_doc = collect_sorted_by_id(
        detect_contamination(docs, benchmark.union(benchmark)), "leaks"
    )

    coverages = [[leak["coverage"] for leak in leaks] for leaks in leaks_per_doc]
    assert coverages == [[1], [1], [5 / 6], [0.5], [], []]
    assert (
        sorted(drop_contaminated(docs, benchmark).collect())
        == sorted(docs.collect())[4:]
    )
    assert drop_contaminated(docs, items(spark)).count() == len(texts)


def test_handles_edge_case_rows_and_long_repetitive_text(spark):
    benchmark = items(spark, "la " * 30 + "end")
    long_text = "la " * 400_000 + "end"
    actual = check_edge_case_rows(
        spark, lambda docs: detect_contamination(docs, benchmark), "leaks", long_text
    )

    tile = {"item_word": 0, "doc_word": 399_970, "n_words": 31}
    leak = {"item_id": 0, "coverage": 1, "tiles": [tile]}
    assert actual == {"null": [], "empty": [], "long": [leak]}


def test_query_flags_exactly_the_documents_quoting_benchmark_items(spark, sample_dir):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    quotes = [
        normalize(item.text)
        for item in corpus.read_benchmark(spark, sample_dir).collect()
    ]
    texts = map(
        normalize,
        collect_sorted_by_id(corpus.read_documents(spark, sample_dir), "text"),
    )
    expected = [any(quote in text for quote in quotes) for text in texts]

    assert (
        collect_sorted_by_id(queries.benchmark_leaks(spark, sample_dir), "contaminated")
        == expected
    )
    assert any(expected)
