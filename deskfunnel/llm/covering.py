"""Connect all 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing.

For radius r, each bit is assigned a non-zero binary vector of length r + 1. Each such vector v
defines a mask: the bits whose vectors have an odd dot product with v. Any r vectors are orthogonal
to some v, so two fingerprints that differ in at most r bits agree on all bits of some mask and share
its bucket (Pagh, "Locality-sensitive hashing without false negatives", 2016).
"""

import json
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    size,
    sort_array,
)

from deskfunnel.llm.tasks import map_slices
from deskfunnel.operators.keyed import broadcast_if_small
from deskfunnel.sources.scratch import materialize

BUCKET_LIMIT = 2048

_BUCKET_KEYS = ["mask", "key"]
_SLICE_MEMBERS = 1 << 16
_EDGES_TYPE = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def covering_masks(radius: int, free_bits: int = -1) -> list[int]:
    """Build masks over `free_bits` such that any `radius` of those bits are excluded by some mask."""
    # Unit vectors come first, so that no mask is empty as long as more than `radius` bits are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bits = [
        bit
        for bit in [*(1 << shift for shift in range(63)), -(1 << 63)]
        if free_bits & bit
    ]
    return [
        sum(
            bit
            for bit, vector in zip(bits, cycle(vectors))
            if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint`s that span the near-duplicate clusters.

    The connected components are the same as for all pairs within `radius`, but a bucket emits at
    most one edge per member. Near-duplicates skew bucket sizes, so buckets with more than
    `bucket_limit` members are not collected. Their members already agree on the mask and are
    re-bucketed on the remaining bits until all buckets fit. This introduces no false negatives.
    """
    if bucket_limit < 2**radius:
        raise ValueError("buckets cannot be split below 2 ** radius members")
    edge_dfs, masks = [], [0]
    members = _assign_buckets(fingerprints.withColumn("mask", lit(0)), masks, radius)
    while True:
        bucket_sizes = members.groupBy(*_BUCKET_KEYS).count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > bucket_limit), "crowded-buckets"
        )
        # Safe to collect: the number of masks depends on the radius and depth, not the data size.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(
                DataFrame.union, edge_dfs, _build_bucket_edges(members, radius)
            ).distinct()
        oversized = broadcast_if_small(oversized)
        edge_dfs.append(
            _build_bucket_edges(
                members.join(oversized, _BUCKET_KEYS, "left_anti"), radius
            )
        )
        rebucketed = _assign_buckets(
            members.join(oversized, _BUCKET_KEYS, "left_semi"), masks, radius
        )
        members = materialize(rebucketed.distinct(), "finer-buckets")


def _assign_buckets(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each fingerprint to the buckets that cover the bits outside its current `mask`."""
    masks_by_parent = {
        mask: [mask | extra for extra in covering_masks(radius, ~mask)]
        for mask in masks
    }
    mask_lookup = from_json(
        lit(json.dumps(masks_by_parent)), "map<string, array<long>>"
    )
    child_masks = mask_lookup[col("mask").cast("string")]
    exploded = df.select("fingerprint", explode(child_masks).alias("mask"))
    return exploded.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))


def _build_bucket_edges(members: DataFrame, radius: int) -> DataFrame:
    # Nearly all buckets have one member, so partial aggregation before the shuffle would not help.
    buckets = (
        members.repartition(*_BUCKET_KEYS)
        .groupBy(*_BUCKET_KEYS)
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    find_edges = partial(_find_slice_edges, radius)
    edges = map_slices(
        members.sparkSession,
        find_edges,
        sort_array("members"),
        _EDGES_TYPE,
        _SLICE_MEMBERS,
    )
    return buckets.select(inline(edges))


def _find_slice_edges(radius: int, buckets: pa.ListArray) -> pa.Array:
    return pa.array(
        [_find_spanning_edges(radius, bucket.values.to_numpy()) for bucket in buckets],
        _EDGES_TYPE,
    )


def _find_spanning_edges(radius: int, unvisited: np.ndarray) -> list[tuple[int, int]]:
    """Connect each member to the first one in its connected component of pairs within `radius`."""
    edges = []
    while len(unvisited) > 1:
        component, unvisited = [int(unvisited[0])], unvisited[1:]
        for member in component:
            within_radius = (
                np.bitwise_count((unvisited ^ member).view(np.uint64)) <= radius
            )
            component.extend(unvisited[within_radius].tolist())
            unvisited = unvisited[~within_radius]
        edges += [(component[0], member) for member in component[1:]]
    return edges
