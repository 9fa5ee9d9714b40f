"""Order-level funnel metrics, as opposed to the transition counts in the agent report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.arithmetic import money_sum, percentage
from deskfunnel.functions.moves import (
    enters_status,
    is_acceptance,
    is_approval,
    leaves_statuses,
)
from deskfunnel.operators.histories import (
    first_transition,
    follows,
    last_transition,
    filter_history_rows,
    precedes,
)
from deskfunnel.operators.skew import aggregate_in_steps


def order_summary(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Return one row per order with its current state and when it first reached each milestone."""

    def first_timestamp(condition: Column) -> Column:
        return F.min(when(condition, col("created_at")))

    latest = last_transition(lit(True), "new_status_id", "user_id", "cart_total")
    by_order = filter_history_rows(logs).groupBy("order_id")
    return by_order.agg(
        count("*").alias("transitions"),
        count_distinct("user_id").alias("agents"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        latest["new_status_id"].alias("status_id"),
        latest["user_id"].alias("user_id"),
        latest["cart_total"].alias("cart_total"),
        first_timestamp(is_acceptance(funnel)).alias("accepted_at"),
        first_timestamp(is_approval(funnel)).alias("approved_at"),
        first_timestamp(enters_status(funnel.shipped)).alias("shipped_at"),
        first_timestamp(enters_status(funnel.bought)).alias("bought_at"),
        F.sum("duration").alias("talk_seconds"),
    )


def cohort_funnel(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Count accepted, approved, shipped and bought orders by date of first acceptance.

    Each stage must follow the previous one, so counts never increase along the funnel.
    """
    orders = aggregate_in_steps(
        filter_history_rows(logs).filter(
            is_acceptance(funnel) | _is_sale_stage(funnel)
        ),
        "order_id",
        {"acceptance": first_transition(is_acceptance(funnel))},
        {"approval": first_transition(is_approval(funnel) & follows("acceptance"))},
        *_fulfilment_steps(funnel),
    )
    cohort_date = col("acceptance.created_at").cast("date").alias("cohort_date")
    by_cohort = orders.dropna(subset="acceptance").groupBy(cohort_date)
    return by_cohort.agg(
        count("*").alias("accepted"),
        count("approval").alias("approved"),
        count("shipment").alias("shipped"),
        count("purchase").alias("bought"),
        money_sum(col("purchase.cart_total"), funnel).alias("bought_revenue"),
    )


def approver_buyout(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Count shipped and bought orders per agent, attributing each order to its last approver."""
    orders = aggregate_in_steps(
        filter_history_rows(logs).filter(_is_sale_stage(funnel)),
        "order_id",
        {"approval": last_transition(is_approval(funnel), "user_id", "cart_total")},
        *_fulfilment_steps(funnel),
    )
    bought_value = when(col("purchase").isNotNull(), col("approval.cart_total"))
    by_approver = orders.dropna(subset="approval").groupBy("approval.user_id")
    return by_approver.agg(
        count("*").alias("approved_orders"),
        count("shipment").alias("shipped_orders"),
        count("purchase").alias("bought_orders"),
        money_sum(bought_value, funnel).alias("bought_revenue"),
        percentage(count("purchase"), count("shipment")).alias("buyout_pct"),
    )


def reopened_orders(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Return orders reopened from rejected or trash, with subsequent talk time and outcomes."""
    is_reopening = leaves_statuses([funnel.rejected, funnel.trash])
    orders = aggregate_in_steps(
        filter_history_rows(logs),
        "order_id",
        {"first": first_transition(is_reopening, "user_id", "old_status_id")},
        {
            "reopenings": count_if(is_reopening),
            "approved_after": count_if(is_approval(funnel) & follows("first")) > 0,
            "bought_after": count_if(enters_status(funnel.bought) & follows("first"))
            > 0,
            "talk_seconds": F.sum(when(~precedes("first"), col("duration"))),
        },
    )
    return orders.dropna(subset="first").select(
        "order_id",
        "reopenings",
        col("first.created_at").alias("reopened_at"),
        col("first.user_id").alias("reopened_by"),
        col("first.old_status_id").alias("from_status_id"),
        "approved_after",
        "bought_after",
        coalesce("talk_seconds", lit(0)).alias("talk_seconds_after"),
    )


def _is_sale_stage(funnel: Funnel) -> Column:
    return is_approval(funnel) | enters_status(funnel.shipped, funnel.bought)


def _fulfilment_steps(funnel: Funnel) -> list[dict[str, Column]]:
    """Return aggregation steps for the first shipment after `approval` and the next purchase."""
    return [
        {
            "shipment": first_transition(
                enters_status(funnel.shipped) & follows("approval")
            )
        },
        {
            "purchase": first_transition(
                enters_status(funnel.bought) & follows("shipment"), "cart_total"
            )
        },
    ]
