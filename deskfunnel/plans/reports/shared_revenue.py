"""Revenue attribution across all agents who talked to the customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.arithmetic import to_major_units
from deskfunnel.functions.moves import is_approval
from deskfunnel.operators.histories import follows, last_transition, filter_history_rows
from deskfunnel.operators.report import label_report
from deskfunnel.operators.sequences import Sequences, key_total
from deskfunnel.operators.skew import salted_join
from deskfunnel.operators.users import join_users
from deskfunnel.sources.scratch import materialize
from deskfunnel.sources.warehouse import Warehouse


def shared_revenue(
    logs: DataFrame, users: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute each agent's own sales and talk-time-weighted share of all sales.

    An order's sale is its last approval. Revenue is allocated in proportion to talk time up to
    and including that transition. With no talk time, it is attributed entirely to the seller.
    """
    contributors = materialize(
        _get_sale_contributors(filter_history_rows(logs), funnel), "parts"
    )
    contributors = Sequences(contributors, ["order_id"], ["user_id"]).scan(
        contributors, total=key_total(col("talk"))
    )
    is_seller = col("sold")
    revenue = col("revenue")
    share = coalesce(try_divide("talk", "total"), lit(1.0))
    agent_totals = contributors.groupBy("user_id").agg(
        count_if(is_seller).alias("sales"),
        F.sum(when(is_seller, revenue).otherwise(0.0)).alias("sales_revenue"),
        count_if(~is_seller).alias("assists"),
        F.sum(share * revenue).alias("shared_revenue"),
    )
    metric_columns = agent_totals.drop("user_id").columns
    joined = join_users(agent_totals, users)
    return joined.select(
        "role_name", "user_id", "first_name", "last_name", *metric_columns
    )


def write_shared_revenue(
    warehouse: Warehouse,
    funnel: Funnel = DEFAULT_FUNNEL,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Write `shared_revenue` with optional `labels`; return it with its original column names."""
    report = shared_revenue(warehouse.read_logs(), warehouse.read_users(), funnel)
    labelled = label_report(report, labels or report.columns)
    return warehouse.publish("shared_revenue", labelled).toDF(*report.columns)


def _get_sale_contributors(history: DataFrame, funnel: Funnel) -> DataFrame:
    """Return one row per sale and contributor: the seller or a user with earlier talk time."""
    is_approved = is_approval(funnel)
    last_approval = last_transition(is_approved, "cart_total").alias("sale")
    sales = history.filter(is_approved).groupBy("order_id").agg(last_approval)
    has_talk_time = col("duration") > 0
    is_sale = col("id") == col("sale.id")
    transitions = salted_join(
        history.filter(has_talk_time | is_approved), sales, ["order_id"], "id"
    )
    revenue = to_major_units(zeroifnull("sale.cart_total"), funnel).alias("revenue")
    return (
        transitions.filter(~follows("sale") & (has_talk_time | is_sale))
        .groupBy("order_id", "user_id", revenue)
        .agg(
            bool_or(is_sale).alias("sold"),
            F.sum(when(has_talk_time, col("duration")).otherwise(0.0)).alias("talk"),
        )
    )
