"""Near-duplicate detection with SimHash fingerprints (Charikar 2002; Manku et al. 2007).

Texts are scanned once to compute fingerprints. All later steps operate on distinct fingerprints,
so any number of exact duplicates costs the same as a single document.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from deskfunnel.llm.arrays import as_bytes
from deskfunnel.llm.columns import pack_rows, text_or_empty, unpack_rows
from deskfunnel.llm.covering import find_near_duplicate_edges
from deskfunnel.llm.tasks import map_slices
from deskfunnel.operators.components import connected_components
from deskfunnel.operators.keyed import broadcast_if_small, keep_latest
from deskfunnel.operators.skew import salted_join
from deskfunnel.sources.scratch import materialize, staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a long: the bits set in more than half of the shingles' XXH64 hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Every occurrence of a shingle
    counts. Text shorter than `shingle_words` words forms one shingle; text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    `max_distance`. Null and empty texts have fingerprint 0, which is treated like any other. Ids
    need not be unique: duplicate rows are preserved, rows that share an id are each grouped by
    their own text, and a group with only null ids has a null `component_id`. Other columns are
    ignored, and empty input produces empty output.
    """
    grouped_df = _with_min_group_label(
        docs, col(doc_id), text, shingle_words, max_distance
    )
    return grouped_df.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a content
    hash, so the result is deterministic.
    """
    label = struct(
        isnull(doc_id).alias("anonymous"),
        col(doc_id).alias("id"),
        xxhash64(text_or_empty(text)).alias("content"),
    )
    label_counts_df = (
        _with_min_group_label(docs, label, text, shingle_words, max_distance)
        .groupBy("label", (col("label") == col("first")).alias("stays"))
        .count()
    )
    duplicate_labels_df = materialize(
        label_counts_df.filter(~col("stays") | (col("count") > 1)), "copies"
    )
    packed_df = pack_rows(docs, label=label)
    deduplicated_df = packed_df.join(
        broadcast_if_small(duplicate_labels_df), "label", "left_anti"
    )
    tied_labels_df = duplicate_labels_df.filter("stays")
    if not tied_labels_df.isEmpty():
        tied_rows_df = packed_df.join(
            broadcast_if_small(tied_labels_df), "label", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            keep_latest(tied_rows_df, ["label"], xxhash64(to_json("row")))
        )
    return unpack_rows(deduplicated_df)


def _with_min_group_label(
    docs: DataFrame, label: Column, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `label` and `fingerprint`, with its group's minimum label as `first`."""
    simhash_fn = partial(_fingerprint_slice, shingle_words)
    fingerprint_col = map_slices(
        docs.sparkSession, simhash_fn, text_or_empty(text), pa.int64()
    )
    fingerprints_df = materialize(
        docs.select(label, fingerprint_col).toDF("label", "fingerprint"), "fingerprints"
    )

    with staged(
        fingerprints_df.groupBy("fingerprint").agg(F.min("label").alias("first")),
        "nodes",
    ) as nodes_df:
        edges_df = find_near_duplicate_edges(
            nodes_df.select("fingerprint"), max_distance
        )
        components_df = connected_components(edges_df).withColumnRenamed(
            "node", "fingerprint"
        )
        by_component = components_df.join(nodes_df, "fingerprint").groupBy("component")
        min_labels_df = by_component.agg(F.min("first").alias("of_group"))
        connected_nodes_df = salted_join(
            components_df, min_labels_df, ["component"], spread_by="fingerprint"
        )
        group_labels_df = nodes_df.join(
            connected_nodes_df, "fingerprint", "left"
        ).select("fingerprint", coalesce("of_group", "first").alias("first"))
        group_labels_df = materialize(group_labels_df, "groups")
    joined_df = salted_join(
        fingerprints_df, group_labels_df, ["fingerprint"], spread_by="label"
    )
    return joined_df.select("label", "fingerprint", "first")


def _fingerprint_slice(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [compute_simhash(text, shingle_words) for text in as_bytes(texts)], pa.int64()
    )
