"""Connected components by randomised contraction.

Each iteration ranks the nodes by a reseeded hash and merges every node into its leader, the
lowest-ranked of itself and its neighbours. On average this removes a constant fraction of the
nodes for any topology, so even a long chain takes only O(log n) iterations over a shrinking edge
set (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from deskfunnel.operators.counted import SkewAwareTable
from deskfunnel.operators.skew import salted_join
from deskfunnel.sources.scratch import materialize, staged, successive


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node`, given undirected edges (`a`, `b`) with no self-loops.

    Each component is labelled with one of its node ids. Every iteration recomputes node degrees
    and salts the joins on high-degree nodes, including those created by earlier contractions.
    """
    with successive("edges") as checkpoint, ExitStack() as stack:
        edges = checkpoint(edges.select("a", "b"))
        leader_tables: list[SkewAwareTable] = []
        while not leader_tables or not edges.isEmpty():
            leaders = stack.enter_context(
                staged(_select_leaders(edges, len(leader_tables)), "leaders")
            )
            leader_tables.append(SkewAwareTable(leaders, ["node"], "degree"))
            edges = checkpoint(_contract_edges(edges, leader_tables[-1]))

        # Propagate labels in reverse, so each join is only as large as that iteration's graph.
        components = leader_tables.pop().table.select("node", "leader")
        for leader_table in reversed(leader_tables):
            components = _propagate_labels(
                leader_table, components.toDF("leader", "final")
            )
        return materialize(components.toDF("node", "component"), "components")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("id"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("bid")
    )
    leader = F.min("bid")["id"].alias("leader")
    return candidates.groupBy("node").agg(leader, count("*").alias("degree"))


def _contract_edges(edges: DataFrame, leaders: SkewAwareTable) -> DataFrame:
    # Each step replaces the first endpoint with its leader and swaps the endpoints.
    endpoints = "other", "leader"
    for _ in endpoints:
        edges = leaders.join_to(edges.toDF("node", "other")).select(*endpoints)
    return (
        edges.filter(col("other") != col("leader"))
        .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .distinct()
    )


def _propagate_labels(leaders: SkewAwareTable, labels: DataFrame) -> DataFrame:
    """Assign each node its leader's `final` label. Only high-degree leaders can skew the join."""
    if leaders.has_hot_keys:
        joined = salted_join(
            leaders.table, labels, ["leader"], spread_by="node", how="left"
        )
    else:
        joined = leaders.table.join(labels, "leader", "left")
    return joined.select("node", coalesce("final", "leader"))
