"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from deskfunnel.llm import corpus, queries
from deskfunnel.llm.covering import covering_masks, find_near_duplicate_edges
from deskfunnel.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    near_duplicate_groups,
)
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents,
    generate_text,
    with_passthrough_columns,
)

UINT64_MASK = 2**64 - 1


def plain_fingerprint(text: str) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority = [
        "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in zip(*hashes)
    ]
    return int("".join(majority) or "0", 2)


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node index in each node's connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def find_near_duplicate_pairs(hashes: list[int], radius: int):
    pairs = combinations(range(len(hashes)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) & UINT64_MASK).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "A\x0bB",
        "a b c d",
        "É\u00a0x \x1cy Z z z z z",
        generate_text(1, 300),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_simhash(text.encode()) & UINT64_MASK == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for free_bits in (-1, ~covering_masks(3)[0]):
        masks = covering_masks(radius, free_bits)
        bits = [1 << position for position in range(64) if free_bits >> position & 1]
        assert len(masks) == 2 ** (radius + 1) - 1
        for differing_bits in map(sum, combinations(bits, radius)):
            assert any(not mask & differing_bits for mask in masks)


@pytest.mark.parametrize("bucket_limit", [2048, 8])
def test_components_match_brute_force_even_with_oversized_buckets(spark, bucket_limit):
    rng = random.Random(0)

    def flip_bits(base, positions, max_flips):
        return base ^ sum(
            1 << i for i in rng.sample(positions, rng.randint(0, max_flips))
        )

    samples = [flip_bits(-1, range(63), 6) for _ in range(300)]
    samples += [flip_bits(0, range(0, 63, 5), 9) for _ in range(150)]
    hashes = sorted(set(samples))
    df = spark.createDataFrame([(value,) for value in hashes], "fingerprint long")
    edges = [
        map(hashes.index, edge)
        for edge in find_near_duplicate_edges(df, 3, bucket_limit).collect()
    ]

    expected = find_connected_components(
        len(hashes), find_near_duplicate_pairs(hashes, 3)
    )
    assert find_connected_components(len(hashes), edges) == expected
    assert 20 < len(set(expected)) < len(hashes) - 100


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    hashes = list(
        map(
            plain_fingerprint,
            collect_sorted_by_id(corpus.read_documents(spark, sample_dir), "text"),
        )
    )
    groups = find_connected_components(
        len(hashes), find_near_duplicate_pairs(hashes, 3)
    )
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", group) for doc_id, group in enumerate(groups)
    ]

    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == expected
    assert len(set(groups)) < len(hashes)


def test_near_duplicate_grouping_is_transitive(spark, dense_sample):
    words = generate_text(0, 1_300).split()
    texts = [" ".join(words[offset : offset + 1_000]) for offset in range(300)]
    hashes = list(map(plain_fingerprint, texts))
    groups = find_connected_components(
        len(hashes), find_near_duplicate_pairs(hashes, 3)
    )

    assert (
        collect_sorted_by_id(
            near_duplicate_groups(make_documents(spark, texts)), "component_id"
        )
        == groups
    )
    assert any(
        (hashes[doc_id] ^ hashes[group]).bit_count() > 6
        for doc_id, group in enumerate(groups)
    )


@pytest.fixture
def odd_docs(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (5, None),
        (4, " "),
        (None, ""),
        (2, long_text),
        (1, f"{long_text} end"),
        (None, "one"),
    ]
    rows += [(7, "repeated row")] * 40 + [(7, "same id, other text")]
    ids, texts = zip(*rows)
    return with_passthrough_columns(
        make_documents(spark, texts, ids), "fingerprint", "component_id", "count"
    )


def test_edge_case_rows_are_grouped_by_text(odd_docs, dense_sample):
    groups = collect_sorted_rows(near_duplicate_groups(odd_docs).drop("fingerprint"))
    assert groups == [
        (1, 1),
        (2, 1),
        (4, 4),
        (5, 4),
        *[(7, 7)] * 41,
        (None, 4),
        (None, None),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "label")) == [
        (id_, "label") for id_ in (1, 4, 7, 7, None)
    ]


def test_empty_input_returns_no_groups(spark):
    groups = near_duplicate_groups(make_documents(spark, []))
    assert groups.isEmpty() and groups.columns == [
        "doc_id",
        "fingerprint",
        "component_id",
    ]
