"""Dwell times and daily backlog per order status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    isnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.arithmetic import conditional_value, money_sum
from deskfunnel.functions.moves import log_date
from deskfunnel.functions.times import seconds_between
from deskfunnel.operators.histories import (
    last_transition,
    filter_history_rows,
    scan_histories,
)
from deskfunnel.operators.quantiles import percentile, build_ranked_histogram
from deskfunnel.operators.sequences import next_row


def status_dwell_times(logs: DataFrame) -> DataFrame:
    """Compute the number of stays and the exact dwell time distribution per status.

    Only closed stays have a dwell time. A stay is open if the order has no later row, and broken
    if its next row starts from a different status.
    """
    history = scan_histories(logs, next=next_row("created_at", "old_status_id"))
    is_closed = col("next.old_status_id") == col("new_status_id")
    dwell_seconds = seconds_between(col("created_at"), col("next.created_at"))
    stays = history.dropna(subset="new_status_id").select(
        col("new_status_id").alias("status_id"),
        when(is_closed, dwell_seconds).alias("seconds"),
        isnull("next").alias("is_open"),
    )
    count_aggs = count("*").alias("stays"), count_if("is_open").alias("open")
    histogram = build_ranked_histogram(stays, ["status_id"], "seconds", *count_aggs)
    frequency = col("frequency")
    return histogram.groupBy("status_id").agg(
        F.sum(frequency).alias("closed_stays"),
        F.sum("open").alias("open_stays"),
        F.sum(col("stays") - frequency - col("open")).alias("broken_stays"),
        try_divide(F.sum(frequency * col("seconds")), F.sum(frequency)).alias(
            "mean_seconds"
        ),
        percentile("seconds", 50).alias("median_seconds"),
        percentile("seconds", 90).alias("p90_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def daily_backlog(
    logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, stale_days: int = 3
) -> DataFrame:
    """Compute the end-of-day order count, cart value and stale order count per status.

    Orders with the same status and date range are aggregated before the range is exploded into
    days, so the cost does not scale with orders times days.
    """
    history = filter_history_rows(logs)
    closing_state = last_transition(lit(True), "new_status_id", "cart_total")
    order_days = history.groupBy("order_id", log_date()).agg(
        closing_state.alias("closing")
    )
    # Each window partition has at most one row per day, however long the order's history is.
    next_log_date = lead("log_date").over(
        Window.partitionBy("order_id").orderBy("log_date")
    )
    date_ranges = (
        order_days.withColumn("until", date_sub(next_log_date, 1))
        .groupBy(
            col("closing.new_status_id").alias("status_id"),
            col("log_date").alias("since"),
            "until",
        )
        .agg(count("*").alias("orders"), F.sum("closing.cart_total").alias("total"))
    )
    max_log_date = history.agg(F.max(log_date())).scalar()
    days = explode(sequence("since", coalesce("until", max_log_date)))
    is_stale = datediff("log_date", "since") >= stale_days
    by_day_and_status = date_ranges.withColumn("log_date", days).groupBy(
        "log_date", "status_id"
    )
    return by_day_and_status.agg(
        F.sum("orders").alias("order_count"),
        money_sum(col("total"), funnel).alias("cart_value"),
        F.sum(conditional_value(is_stale, col("orders"))).alias("stale_orders"),
    )
