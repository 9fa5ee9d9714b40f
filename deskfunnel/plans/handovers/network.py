"""Handover graph metrics. A handover is a log row that changes from one responsible user to another."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
)

from deskfunnel.operators.components import connected_components
from deskfunnel.operators.pagerank import pagerank
from deskfunnel.operators.skew import salted_join
from deskfunnel.sources.scratch import materialize

_USER_PAIR_COLUMNS = ["from_user", "to_user"]


def find_handovers(logs: DataFrame) -> DataFrame:
    """Return `from_user`, `to_user` and `order_id` for every handover."""
    from_user = col("old_resp_user_id")
    to_user = col("new_resp_user_id")
    return (
        logs.filter(from_user != to_user)
        .select(from_user, to_user, "order_id")
        .toDF(*_USER_PAIR_COLUMNS, "order_id")
    )


def handover_pairs(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Count handovers per directed user pair, with the reverse count and both departments."""
    by_pair = find_handovers(logs).groupBy(*_USER_PAIR_COLUMNS)
    pairs = by_pair.agg(
        count("*").alias("handovers"),
        count_distinct("order_id").alias("distinct_orders"),
    )
    two_way_total = F.sum("handovers").over(
        Window.partitionBy(least(*_USER_PAIR_COLUMNS), greatest(*_USER_PAIR_COLUMNS))
    )
    roles = users.select("id", "role_name")
    return (
        pairs.withColumn("handovers_back", two_way_total - col("handovers"))
        .join(roles.toDF("from_user", "from_role"), "from_user", "left")
        .join(roles.toDF("to_user", "to_role"), "to_user", "left")
        .select(
            *_USER_PAIR_COLUMNS,
            "from_role",
            "to_role",
            "handovers",
            "distinct_orders",
            "handovers_back"
        )
    )


def handover_teams(logs: DataFrame) -> DataFrame:
    """Assign users to teams, defined as the connected components of the two-way handover graph.

    The team id is its smallest member id. A user with no two-way partner forms a team of one.
    """
    is_ascending = col("from_user") < col("to_user")
    by_pair = find_handovers(logs).groupBy(
        least(*_USER_PAIR_COLUMNS).alias("a"), greatest(*_USER_PAIR_COLUMNS).alias("b")
    )
    edges = materialize(
        by_pair.agg((F.min(is_ascending) != F.max(is_ascending)).alias("mutual")),
        "contacts",
    )
    nodes = (
        edges.select(explode(array("a", "b")).alias("node"), "mutual")
        .groupBy("node")
        .agg(count_if("mutual").alias("partners"))
    )
    labeled_nodes = nodes.join(
        connected_components(edges.filter("mutual")), "node", "left"
    )
    component_id = coalesce("component", "node")
    members = materialize(labeled_nodes.withColumn("component", component_id), "teams")
    teams = members.groupBy("component").agg(
        F.min("node").alias("team_id"), count("*").alias("team_size")
    )
    return salted_join(members, teams, ["component"], spread_by="node").select(
        col("node").alias("user_key"), "team_id", "team_size", "partners"
    )


def handover_rank(logs: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank on the handover graph. High scores show where responsibility accumulates."""
    edges = (
        find_handovers(logs)
        .groupBy(*_USER_PAIR_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    return pagerank(edges, damping).toDF(
        "user_key", "handovers_in", "handovers_out", "score"
    )
