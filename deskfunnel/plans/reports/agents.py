"""Detailed per-agent metrics that supplement the agent report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions import kpis
from deskfunnel.functions.arithmetic import to_major_units
from deskfunnel.functions.carts import first_id
from deskfunnel.functions.moves import LOG_ORDER, enters_status, is_approval, log_date
from deskfunnel.operators.report import group_by_agent
from deskfunnel.operators.skew import salted_join
from deskfunnel.sources.scratch import materialize


def agent_rolling_week(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Compute rolling 7-day KPIs per agent and active day, with the prior 7 days' revenue.

    The windows span calendar days and run over daily totals, so even a shared login contributes
    only one row per day.
    """
    valid_logs = logs.dropna(subset=["user_id", "created_at"])
    daily_totals = group_by_agent(valid_logs, funnel, log_date()).fillna(
        {"approved_total": 0.0}
    )
    agent_window = Window.partitionBy("user_id").orderBy(unix_date("log_date"))
    current_week = agent_window.rangeBetween(-6, 0)
    prior_week = agent_window.rangeBetween(-13, -7)
    rolling_totals = daily_totals.select(
        "user_id",
        "log_date",
        count("*").over(current_week).cast("int").alias("active_days"),
        F.sum("approved_total").over(prior_week).alias("previous_total"),
        *[F.sum(name).over(current_week).alias(name) for name in kpis.SALES_AGGREGATES],
    )
    return rolling_totals.select(
        "user_id",
        "log_date",
        "active_days",
        "total_orders",
        "approved",
        kpis.approval_pct(),
        kpis.approved_revenue(funnel),
        to_major_units(col("previous_total"), funnel).alias("previous_revenue"),
    )


def avg_check_first_row(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Compare the correct and legacy average order value to explain why older reports differ.

    The legacy metric divides the cart total of a single row, here the agent's earliest, by the
    number of approvals.
    """
    first_row = F.min(struct(isnull("created_at"), *LOG_ORDER, "cart_total"))
    agents = logs.groupBy("user_id").agg(
        *kpis.kpi_aggregates(funnel), first_row.alias("first")
    )
    return agents.select(
        "user_id",
        "approved",
        col("first.id").alias("first_id"),
        kpis.per_approval(col("first.cart_total"), funnel).alias("legacy_avg_check"),
        kpis.avg_check(funnel, keep_unknown=True),
    )


def agent_approval_lift(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Compare each agent's approvals with the number expected from their product mix.

    A decision is a call that ends approved, rejected or trashed. Its baseline is the approval
    rate across all decisions for its cart's main product. A `lift` above 1 beats that baseline,
    so agents are not penalized for receiving harder leads.
    """
    is_decision = enters_status(funnel.approved, funnel.rejected, funnel.trash)
    product = coalesce(first_id(col("new_category_id")), lit("")).alias("product")
    decisions = logs.filter((col("old_status_id") == funnel.in_call) & is_decision)
    decision_counts = decisions.groupBy("user_id", product).agg(
        count("*").alias("decisions"), *kpis.kpi_aggregates(funnel, "approved")
    )
    product_mix = materialize(decision_counts, "product-mixes")
    rates = product_mix.groupBy("product").agg(
        (F.sum("approved") / F.sum("decisions")).alias("rate")
    )
    expected_approvals = F.sum(col("decisions") * col("rate"))
    by_agent = salted_join(
        product_mix, rates, ["product"], spread_by="user_id"
    ).groupBy("user_id")
    return by_agent.agg(
        *kpis.sum_columns("decisions", "approved"),
        expected_approvals.alias("expected_approved"),
        try_divide(F.sum("approved"), expected_approvals).alias("lift"),
    )


def approx_agent_quantiles(
    logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 of each agent's call durations and approved totals.

    The estimates come from mergeable sketches. Each is an observed value whose rank is off by at
    most `rank_error` times the group size. Counts, minima and maxima are exact.
    """
    metrics = logs.select(
        "user_id",
        when(col("duration") > 0, col("duration").cast("double")).alias("talk_seconds"),
        when(is_approval(funnel), col("cart_total")).alias("approved_total"),
    )
    unpivoted = metrics.unpivot("user_id", None, "metric", "value").dropna(
        subset="value"
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "value", list(quantiles.values()), round(1 / rank_error)
    )
    return unpivoted.groupBy("user_id", "metric").agg(
        count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max("value").alias("max_value"),
    )


def call_review_sample(
    logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, picks: int = 3, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `picks` calls per agent and outcome for call quality review.

    The calls with the smallest hashes of seed and id are selected, so the sample is independent
    of row order. Spark applies the limit in each task before the shuffle, so a high-volume
    agent's calls never all end up in one partition.
    """
    outcome = (
        when(is_approval(funnel), "approved")
        .when(enters_status(funnel.rejected), "rejected")
        .when(enters_status(funnel.trash), "trash")
    )
    keys = ["user_id", "outcome"]
    calls = (
        logs.filter(col("duration") > 0)
        .withColumn("outcome", outcome)
        .dropna(subset=keys)
    )
    sample_window = Window.partitionBy(*keys).orderBy(xxhash64(lit(seed), "id"), "id")
    ranked_calls = calls.withColumn("pick_no", row_number().over(sample_window))
    call_counts = calls.groupBy(*keys).agg(count("*").alias("calls"))
    return (
        ranked_calls.filter(col("pick_no") <= picks)
        .join(call_counts, keys)
        .select(*keys, "pick_no", "calls", "id", "order_id", "duration")
    )
