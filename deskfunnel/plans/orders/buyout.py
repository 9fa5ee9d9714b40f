"""Survival analysis of the time from shipment to buyout or return."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    product,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.carts import distinct_ids
from deskfunnel.functions.moves import enters_status
from deskfunnel.functions.times import interval_literal
from deskfunnel.operators.histories import (
    first_transition,
    follows,
    filter_history_rows,
)
from deskfunnel.operators.skew import aggregate_in_steps


def buyout_curve(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Estimate cumulative buyout and return rates by category and days since shipping.

    Uses the Aalen-Johansen estimator for competing risks. Shipments still in transit are
    right-censored at their current age, so recent shipments do not bias the rates downwards.
    """
    end_status = col("ending")
    by_category_age = _get_first_shipments(logs, funnel).groupBy(
        "category_id", "age_days"
    )
    counts = by_category_age.agg(
        count_if(end_status == funnel.bought).alias("bought"),
        count_if(end_status == funnel.returned).alias("returned"),
        count_if(end_status.isNull()).alias("still_open"),
    )
    # Each window partition has one row per day of age, regardless of the category's shipment count.
    age_window = Window.partitionBy("category_id").orderBy("age_days")
    settled = col("bought") + col("returned")
    at_risk_window = age_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    preceding_window = age_window.rowsBetween(Window.unboundedPreceding, -1)
    survival = coalesce(
        product(1 - settled / col("at_risk")).over(preceding_window), lit(1.0)
    )
    weighted = counts.withColumn(
        "at_risk", F.sum(settled + col("still_open")).over(at_risk_window)
    )
    weighted = weighted.withColumn("weight", survival / col("at_risk"))
    cumulative_shares = [
        F.sum(col("weight") * col(outcome)).over(age_window).alias(f"{outcome}_share")
        for outcome in ("bought", "returned")
    ]
    return weighted.select(
        "category_id",
        "age_days",
        "at_risk",
        "bought",
        "returned",
        "still_open",
        *cumulative_shares,
    )


def _get_first_shipments(logs: DataFrame, funnel: Funnel) -> DataFrame:
    """Return each order's first shipment, one row per category, with its `ending` status and age.

    Age is measured up to settlement, or up to the end of the log if the shipment is still open.
    """
    history = filter_history_rows(logs)
    is_shipment = enters_status(funnel.shipped)
    is_settlement = enters_status(funnel.bought, funnel.returned)
    orders = aggregate_in_steps(
        history.filter(is_shipment | is_settlement),
        "order_id",
        {"shipment": first_transition(is_shipment, "new_category_id")},
        {"end": first_transition(is_settlement & follows("shipment"), "new_status_id")},
    )
    end_time = coalesce("end.created_at", history.agg(F.max("created_at")).scalar())
    age = call_function(
        "div",
        end_time - col("shipment.created_at"),
        interval_literal(timedelta(days=1)),
    )
    return orders.select(
        explode(distinct_ids(col("shipment.new_category_id"))).alias("category_id"),
        age.cast("int").alias("age_days"),
        col("end.new_status_id").alias("ending"),
    )
