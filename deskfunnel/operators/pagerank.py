"""Weighted PageRank, run to convergence.

Given the damped transition matrix A, the ranks solve x = 1 + Ax, normalized to sum to 1.
Normalization also accounts for dangling nodes, so no iteration needs a global sum.

Plain iteration takes over a hundred passes over the edges. However, x = b + Ax has the same
solution as x = (b + Ab) + A²x, which needs half as many iterations, and a graph of small teams
stays sparse when squared. The matrix is therefore squared while the cost, computed up front from
node degrees, is within budget, and then the remaining iterations are run. Graphs with a
high-degree hub are never squared.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deskfunnel.operators.skew import Salting
from deskfunnel.sources.scratch import cached, materialize, successive

# Limits on two-hop paths when squaring the matrix: per original edge, and through any single node.
PATHS_PER_EDGE = 64
PATHS_PER_NODE = 1_000_000

_CHECKPOINT_INTERVAL = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute `weight_in`, `weight_out` and `score` per `node` from `source`, `target`, `weight`.

    `tolerance` bounds the residual as a fraction of the total rank.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    edges = materialize(edges, "edges")
    nodes = materialize(_weighted_degrees(edges, col("weight")), "nodes")
    damped_weight = damping * col("weight") / col("weight_out")
    links = edges.join(nodes.withColumnRenamed("node", "source"), "source")
    ranks = nodes.select("node", lit(1.0).alias("rank"))

    max_paths = PATHS_PER_EDGE * edges.count()
    max_iterations = (
        math.ceil(math.log(tolerance, damping)) if max_paths and damping else 0
    )
    with successive("links") as checkpoint_links, successive(
        "ranks"
    ) as checkpoint_ranks:
        links = checkpoint_links(
            links.select("source", "target", damped_weight.alias("share"))
        )
        while max_iterations > _CHECKPOINT_INTERVAL and _can_square_matrix(
            links, max_paths
        ):
            ranks = checkpoint_ranks(
                _add_contributions(ranks, links.join(_as_source_ranks(ranks), "source"))
            )
            links = checkpoint_links(_square(links))
            max_iterations //= 2
        ranks = _iterate_ranks(ranks, links, max_iterations, tolerance)

    score = col("rank") / ranks.agg(F.sum("rank")).scalar()
    return nodes.join(ranks.select("node", score.alias("score")), "node")


def _weighted_degrees(edges: DataFrame, weight: Column) -> DataFrame:
    incoming = edges.select("target", weight, lit(0)).toDF(
        "node", "weight_in", "weight_out"
    )
    by_node = incoming.union(edges.select("source", lit(0), weight)).groupBy("node")
    return by_node.agg(
        F.sum("weight_in").alias("weight_in"), F.sum("weight_out").alias("weight_out")
    )


def _can_square_matrix(links: DataFrame, max_paths: int) -> bool:
    path_count = col("weight_in").cast("double") * col("weight_out")
    total, max_per_node = (
        _weighted_degrees(links, lit(1))
        .agg(F.sum(path_count), F.max(path_count))
        .first()
    )
    return (total or 0) <= max_paths and (max_per_node or 0) <= PATHS_PER_NODE


def _square(links: DataFrame) -> DataFrame:
    paths = links.toDF("source", "via", "first").join(
        links.toDF("via", "target", "second"), "via"
    )
    two_hop_weight = F.sum(col("first") * col("second"))
    return paths.groupBy("source", "target").agg(two_hop_weight.alias("share"))


def _iterate_ranks(
    base: DataFrame, links: DataFrame, max_iterations: int, tolerance: float
) -> DataFrame:
    """Iterate x = base + links · x until convergence or `max_iterations` is reached."""
    salting = Salting(links, ["source"])
    ranks = base
    # Partition and cache the links once, so each join only shuffles the ranks.
    salted_links = salting.scatter(links, "target").repartition(*salting.join_keys)
    with cached(salted_links) as cached_links, successive("ranks") as checkpoint:
        for remaining in range(max_iterations, 0, -_CHECKPOINT_INTERVAL):
            previous = ranks.toDF("node", "was")
            for _ in range(min(remaining, _CHECKPOINT_INTERVAL)):
                source_ranks = salting.replicate(_as_source_ranks(ranks)).hint(
                    "shuffle_hash"
                )
                ranks = _add_contributions(
                    base, cached_links.join(source_ranks, salting.join_keys)
                )
            joined = checkpoint(ranks.join(previous, "node"))
            ranks = joined.drop("was")
            if joined.agg(F.max(col("rank") / col("was") - 1)).first()[0] <= tolerance:
                break
        return materialize(ranks, "ranks")


def _as_source_ranks(ranks: DataFrame) -> DataFrame:
    return ranks.withColumnRenamed("node", "source")


def _add_contributions(base: DataFrame, links_with_ranks: DataFrame) -> DataFrame:
    """Add incoming rank contributions to `base`. Each link must include its source's `rank`."""
    contributions = links_with_ranks.select("target", col("share") * col("rank"))
    return base.union(contributions).groupBy("node").agg(F.sum("rank").alias("rank"))
