"""Market basket analysis and per-agent upsell metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    count_if,
    max_by,
    size,
    when,
)

from deskfunnel.config import DEFAULT_FUNNEL, HUMAN, Funnel
from deskfunnel.functions.arithmetic import money_sum
from deskfunnel.functions.carts import category_ids, distinct_ids
from deskfunnel.functions.moves import is_approval, log_sort_key
from deskfunnel.operators.entries import filter_order_updates, flatten_logs
from deskfunnel.operators.histories import filter_history_rows
from deskfunnel.operators.itemsets import mine_association_rules
from deskfunnel.operators.keyed import keep_latest


def approx_frequent_carts(
    logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, min_share: float = 0.01
) -> DataFrame:
    """Return the category sets that account for at least `min_share` of approvals with a cart.

    Each task shuffles only one count per distinct list, which is cheap enough that no approximate
    sketch is needed and the results are exact.
    """
    cart_counts = logs.filter(is_approval(funnel)).groupBy("new_category_id").count()
    mix_counts = (
        cart_counts.groupBy(
            array_join(distinct_ids(col("new_category_id")), ",").alias("cart_mix")
        )
        .agg(F.sum("count").alias("approvals"))
        .filter(col("cart_mix") != "")
    )
    with_total = mix_counts.withColumn(
        "all_approvals", mix_counts.agg(F.sum("approvals")).scalar()
    )
    return with_total.filter(col("approvals") / col("all_approvals") >= min_share)


def cross_sell_rules(
    logs: DataFrame,
    funnel: Funnel = DEFAULT_FUNNEL,
    min_support: float = 0.005,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Mine association rules from each order's latest approved cart.

    Each rule recommends a category given an antecedent of one or two other categories.
    """
    approvals = filter_history_rows(logs).filter(is_approval(funnel))
    items = distinct_ids(max_by("new_category_id", log_sort_key()))
    baskets = (
        approvals.groupBy("order_id")
        .agg(items.alias("items"))
        .filter(size("items") > 0)
    )
    rules = mine_association_rules(
        baskets, min_support, min_confidence, max_antecedent=2
    )
    return rules.withColumn("antecedent", array_join("antecedent", ","))


def upsell_by_agent(entries: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Per performer, count edits that add, remove or keep the add-on, and sum cart value changes.

    The report's cross-sell count cannot distinguish these cases. This reads the feed rather than
    the log because edits that do not change the status also count.
    """

    def contains_addon(snapshot: str) -> Column:
        return array_contains(category_ids(col(snapshot)), funnel.addon_category)

    change_columns = {
        "had": contains_addon("old_order"),
        "has": contains_addon("new_order"),
        "rise": col("new_order.cart.total") - col("old_order.cart.total"),
    }
    updates = filter_order_updates(entries, [HUMAN]).withColumns(change_columns)
    edits = flatten_logs(updates, "arrival", *change_columns)
    had_addon = col("had")
    has_addon = col("has")
    value_delta = col("rise")
    by_performer = keep_latest(edits).groupBy("user_id")
    return by_performer.agg(
        count("*").alias("edits"),
        count_if(has_addon & ~had_addon).alias("addon_added"),
        count_if(had_addon & ~has_addon).alias("addon_removed"),
        count_if(had_addon & has_addon).alias("addon_kept"),
        money_sum(when(value_delta > 0, value_delta), funnel).alias("value_added"),
        money_sum(when(value_delta < 0, -value_delta), funnel).alias("value_removed"),
    )
