"""Handover queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.plans.handovers import network, stranded
from deskfunnel.sources import inputs
from deskfunnel.sources.warehouse import Warehouse


def handover_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order handovers per directed user pair, with both users' departments."""
    logs = inputs.stored_logs(spark, data_dir)
    users = inputs.stored_users(spark, data_dir)
    return network.handover_pairs(logs, users)


def handover_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agents into teams connected by two-way handovers."""
    return network.handover_teams(inputs.stored_logs(spark, data_dir))


def handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agents by PageRank on the handover graph to find bottlenecks."""
    return network.handover_rank(inputs.stored_logs(spark, data_dir))


def reassign_stranded_leads(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Write a proposed reassignment for each pending lead owned by a banned user."""
    logs = inputs.stored_logs(spark, data_dir)
    user_records = inputs.read_exported_users(spark, data_dir)
    reassignments = stranded.reassign_stranded_leads(logs, user_records, funnel)
    return Warehouse.temporary(spark).publish("reassignments", reassignments)
