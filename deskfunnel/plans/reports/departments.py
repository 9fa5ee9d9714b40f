"""KPIs by department. Logs are aggregated per agent before the department lookup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    when,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions import kpis
from deskfunnel.functions.ids import matching_number
from deskfunnel.functions.moves import is_approval, log_date
from deskfunnel.functions.times import week_start
from deskfunnel.operators.as_of import coarsen_event_times, join_as_of
from deskfunnel.operators.histories import filter_history_rows
from deskfunnel.operators.report import group_by_agent
from deskfunnel.operators.users import join_users, get_valid_users
from deskfunnel.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
_SKETCH_PRECISION = 14


def department_rollup(
    logs: DataFrame, users: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Roll up funnel KPIs to agent, department and company level, identified by `row_level`."""
    agent_totals = join_users(group_by_agent(logs, funnel), users)
    row_level = (
        when(grouping("role_name") == 1, "company")
        .when(grouping("user_id") == 1, "department")
        .otherwise("agent")
    )
    rollup_totals = agent_totals.rollup("role_name", "user_id").agg(
        row_level.alias("row_level"),
        *kpis.sum_columns(*kpis.SALES_AGGREGATES, "shipped", "bought", "talk_seconds"),
    )
    return rollup_totals.select(
        "row_level",
        "role_name",
        "user_id",
        "total_orders",
        "approved",
        kpis.approval_pct(),
        kpis.avg_check(funnel),
        kpis.approved_revenue(funnel),
        kpis.buyout_pct(),
        kpis.talk_minutes(funnel),
    )


def department_kpis_as_of(
    logs: DataFrame, user_records: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute KPIs by each agent's department as of the latest export before each transition.

    When an agent transfers, their earlier work stays attributed to the previous department.
    """
    user_history = get_valid_users(user_records).withColumn(
        "user_id", matching_number(col("id"))
    )
    grouped_logs = coarsen_event_times(logs, user_records, "created_at").groupBy(
        "user_id", "created_at"
    )
    partial_totals = materialize(
        grouped_logs.agg(*kpis.kpi_aggregates(funnel, *kpis.SALES_AGGREGATES)),
        "moments",
    )
    joined = join_as_of(
        partial_totals, user_history, "user_id", "created_at", col("role_name")
    )
    agent_department_totals = joined.groupBy(
        "user_id", col("known").alias("role_name")
    ).agg(*kpis.sum_columns(*kpis.SALES_AGGREGATES))
    department_totals = agent_department_totals.groupBy("role_name").agg(
        count("user_id").alias("agents"), *kpis.sum_columns(*kpis.SALES_AGGREGATES)
    )
    transitions, *sales_metrics = kpis.sales_metrics(funnel)
    return department_totals.select("role_name", transitions, "agents", *sales_metrics)


def top_agents(
    logs: DataFrame, users: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, places: int = 3
) -> DataFrame:
    """Return the top `places` directory users by approved revenue per department and week."""
    approvals = logs.filter(is_approval(funnel) & col("created_at").isNotNull())
    weekly_totals = group_by_agent(
        approvals, funnel, week_start(col("created_at")).alias("week_start")
    )
    agent_totals = join_users(weekly_totals, users, "inner").select(
        "*", kpis.approved_revenue(funnel)
    )
    # Spark applies the top-N limit within each task before the shuffle for this window.
    rank_window = Window.partitionBy("week_start", "role_name").orderBy(
        desc("approved_revenue"), "user_id"
    )
    ranked = agent_totals.withColumn("place_no", row_number().over(rank_window))
    return ranked.filter(col("place_no") <= places).select(
        "week_start",
        "role_name",
        "place_no",
        "user_id",
        "first_name",
        "last_name",
        "approved",
        "approved_revenue",
    )


def approx_orders_touched(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate each department's distinct order count per day, per week and overall.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. The log is scanned
    once to build a sketch per agent and day, and those sketches are merged for each period.
    """
    agent_sketches = (
        filter_history_rows(logs)
        .groupBy("user_id", log_date())
        .agg(
            count("*").alias("transitions"),
            hll_sketch_agg("order_id", _SKETCH_PRECISION).alias("orders"),
        )
    )
    merge_aggs = [
        *kpis.sum_columns("transitions"),
        hll_union_agg("orders").alias("orders"),
    ]
    daily_sketches = (
        join_users(agent_sketches, users)
        .groupBy("role_name", "log_date")
        .agg(*merge_aggs)
    )
    period_starts = {
        "day": col("log_date"),
        "week": week_start(col("log_date")),
        "all": lit(None).cast("date"),
    }
    period_sketches = daily_sketches.withColumns(period_starts).unpivot(
        ["role_name", "transitions", "orders"],
        list(period_starts),
        "period_kind",
        "period_start",
    )
    return (
        period_sketches.groupBy("role_name", "period_kind", "period_start")
        .agg(*merge_aggs)
        .withColumn("distinct_orders", hll_sketch_estimate("orders"))
        .drop("orders")
    )
