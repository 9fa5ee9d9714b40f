"""Funnel metrics by product category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_union,
    col,
    explode,
    size,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions import kpis
from deskfunnel.functions.arithmetic import conditional_value
from deskfunnel.functions.carts import decode_id_list, distinct_ids

_CART_METRICS = (
    "total_orders",
    "approved",
    "approved_total",
    "rejected",
    "shipped",
    "bought",
)


def cart_category_lines(logs: DataFrame) -> DataFrame:
    """Explode each log row into one row per category in either cart, with old and new item counts."""
    carts = logs.select(
        "id",
        "order_id",
        decode_id_list(col("old_category_id")).alias("old_cart"),
        decode_id_list(col("new_category_id")).alias("new_cart"),
    )

    def count_category_items(cart: str) -> Column:
        return size(cart) - size(array_remove(cart, col("category_id")))

    lines = carts.withColumn(
        "category_id", explode(array_union("old_cart", "new_cart"))
    )
    return lines.select(
        "id",
        "category_id",
        "order_id",
        count_category_items("old_cart").alias("old_items"),
        count_category_items("new_cart").alias("new_items"),
    )


def category_kpis(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Compute funnel KPIs per category.

    A status change and its full total count toward every category in its new cart. Rows are
    pre-aggregated by encoded category list, so each distinct list is decoded only once.
    """
    cart = col("new_category_id")
    cart_metrics = logs.groupBy(cart).agg(*kpis.kpi_aggregates(funnel, *_CART_METRICS))
    has_addon = array_contains(decode_id_list(cart), funnel.addon_category)
    category_metrics = (
        cart_metrics.withColumn(
            "approved_with_addon", conditional_value(has_addon, col("approved"))
        )
        .withColumn("category_id", explode(distinct_ids(cart)))
        .groupBy("category_id")
        .agg(*kpis.sum_columns(*_CART_METRICS, "approved_with_addon"))
    )
    return category_metrics.select(
        "category_id",
        "total_orders",
        "approved",
        kpis.approval_pct(),
        "rejected",
        "approved_with_addon",
        kpis.approved_revenue(funnel),
        kpis.buyout_pct(),
    )
