"""Detection of orders that loop between two statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.kpis import kpi_aggregates
from deskfunnel.functions.moves import LOG_ORDER
from deskfunnel.operators.histories import first_transition, filter_history_rows
from deskfunnel.operators.sequences import Sequences, previous_row, running_sum

MIN_LOOP_LENGTH = 3


def status_loops(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Return one row per status loop, with the KPIs that it inflates.

    A loop is a run of transitions in which each reverses the previous one. Loops are caused by
    conflicting automation rules or by agents gaming their KPIs.
    """
    history = filter_history_rows(logs)
    by_order = Sequences(history, ["order_id"], LOG_ORDER)
    with_previous = by_order.scan(
        history, before=previous_row("old_status_id", "new_status_id")
    )
    old = col("old_status_id")
    new = col("new_status_id")
    is_reversal = (old == col("before.new_status_id")) & (
        new == col("before.old_status_id")
    )
    with_run_id = by_order.scan(
        with_previous, run=running_sum(when(is_reversal & (old != new), 0).otherwise(1))
    )
    runs = with_run_id.groupBy("order_id", "run").agg(
        first_transition(lit(True), old, new).alias("first"),
        F.max("created_at").alias("ended_at"),
        count("*").alias("moves"),
        count_distinct("user_id").alias("agents"),
        *kpi_aggregates(funnel, "total_orders", "approved"),
    )
    return runs.filter(col("moves") >= MIN_LOOP_LENGTH).select(
        col("first.id").alias("first_id"),
        "order_id",
        col("first.old_status_id").alias("from_status_id"),
        col("first.new_status_id").alias("to_status_id"),
        col("first.created_at").alias("started_at"),
        "ended_at",
        "moves",
        "agents",
        "total_orders",
        "approved",
    )
