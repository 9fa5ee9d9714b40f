"""Audit feed checks: load outcomes, arrival latency and consistency with the stored log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from deskfunnel.config import BOTH_FEEDS, DateWindow
from deskfunnel.functions.entries import (
    entry_time,
    has_id_and_valid_time,
    is_order_update,
    is_in_window_or_undated,
    may_change_status,
)
from deskfunnel.functions.moves import log_date
from deskfunnel.functions.times import seconds_between
from deskfunnel.operators.entries import get_latest_transitions, select_nested_fields
from deskfunnel.operators.quantiles import percentile, build_ranked_histogram
from deskfunnel.operators.runtime_filter import runtime_filter
from deskfunnel.schemas import ENTRY_KEYS, STORED_LOGS
from deskfunnel.sources.scratch import materialize


def count_delivery_outcomes(entries: DataFrame, window: DateWindow) -> DataFrame:
    """Count deliveries by performer type and outcome (`fate`) for a load of the given window.

    Each delivery has exactly one outcome, so the counts sum to the feed total. For `loaded`,
    `entries` become log rows and the remaining `deliveries` are superseded by a later one.
    """
    skip_reason = (
        when(~is_order_update().eqNullSafe(True), "no_order_update")
        .when(
            ~col("performer_type").isin(*BOTH_FEEDS).eqNullSafe(True), "other_performer"
        )
        .when(~may_change_status(), "status_unchanged")
        .when(~is_in_window_or_undated(window).eqNullSafe(True), "outside_window")
    )
    extra_cols = "performer_type", "arrival.source_id", skip_reason.alias("passed_over")
    outcome = coalesce("passed_over", "fault", lit("loaded")).alias("fate")
    by_id = select_nested_fields(entries, *extra_cols).groupBy(
        "performer_type", outcome, "id"
    )
    return (
        by_id.agg(count_distinct("source_id").alias("deliveries"))
        .groupBy("performer_type", "fate")
        .agg(F.sum("deliveries").alias("deliveries"), count("id").alias("entries"))
    )


def redelivery_conflicts(entries: DataFrame) -> DataFrame:
    """Count versions per redelivered id and flag changes between its first and last delivery."""
    tracked_fields = {
        "time_revised": col("created_at"),
        "status_revised": col("new_order.status.id"),
        "total_revised": col("new_order.cart.total"),
        "duration_revised": col("duration"),
    }
    # Duplicate ids are rare, and a two-column scan finds them. Their payloads are compared by
    # SHA-256 digest to avoid shuffling the snapshots.
    with_id = entries.dropna(subset="id")
    is_duplicate = (F.min("arrival.source_id") < F.max("arrival.source_id")).alias(
        "repeats"
    )
    duplicates = materialize(
        with_id.groupBy("id").agg(is_duplicate).filter("repeats"), "repeated"
    )
    payload = to_json(struct("entity_type", "performer_type", *ENTRY_KEYS))
    deliveries = with_id.select(
        "id",
        "arrival",
        unhex(sha2(payload, 256)).alias("digest"),
        *[value.alias(flag) for flag, value in tracked_fields.items()],
    )
    delivery = struct("arrival", *tracked_fields)
    by_id = deliveries.join(duplicates.select("id"), "id").distinct().groupBy("id")
    delivery_stats = by_id.agg(
        count("*").alias("deliveries"),
        count_distinct("digest").alias("versions"),
        F.min(delivery).alias("first"),
        F.max(delivery).alias("last"),
    )
    return delivery_stats.filter(col("deliveries") > 1).select(
        "id",
        "deliveries",
        "versions",
        col("first.arrival.at").alias("first_received_at"),
        col("last.arrival.at").alias("last_received_at"),
        *[_differs("first", "last", flag).alias(flag) for flag in tracked_fields],
    )


def reconcile_feed_with_logs(entries: DataFrame, logs: DataFrame) -> DataFrame:
    """Dry-run a backfill, classifying each entry as "insert", "update" or "same".

    `user_id` is not compared because reattribution changes it after the load.
    """
    # Inserts are detected by id alone, so full rows are only needed for ids on both sides.
    incoming = get_latest_transitions(entries, BOTH_FEEDS)
    classified_ids = materialize(_classify_incoming_ids(incoming, logs), "looked-up")
    is_insert = col("outcome") == "insert"
    matched_ids = classified_ids.filter(~is_insert).select("id")
    with runtime_filter(matched_ids):
        stored = logs.join(matched_ids, "id", "left_semi")
        row_diffs = materialize(_detect_row_changes(incoming, stored), "compared")
    return row_diffs.unionByName(
        classified_ids.filter(is_insert), allowMissingColumns=True
    )


def arrival_delays(entries: DataFrame) -> DataFrame:
    """Summarize first-delivery latency by entry creation date and performer type.

    Negative delays indicate clock skew. They are kept and counted as `early`.
    """
    earliest = F.min(
        struct("arrival", entry_time().alias("created_at"), "performer_type")
    )
    arrivals = (
        entries.filter(has_id_and_valid_time())
        .groupBy("id")
        .agg(earliest.alias("first"))
    )
    received_at = col("arrival.at")
    delays = arrivals.select("first.*").select(
        log_date(),
        "performer_type",
        seconds_between(col("created_at"), received_at).alias("delay"),
        (received_at.cast("date") > log_date()).alias("late"),
    )
    keys = ["log_date", "performer_type"]
    histogram = build_ranked_histogram(
        delays, keys, "delay", count_if("late").alias("late")
    )
    return histogram.groupBy(*keys).agg(
        F.sum("frequency").alias("entries"),
        F.sum(when(col("delay") < 0, col("frequency")).otherwise(0)).alias("early"),
        F.sum("late").alias("after_day_end"),
        percentile("delay", 50).alias("median_seconds"),
        percentile("delay", 95).alias("p95_seconds"),
        F.max("delay").alias("max_seconds"),
    )


def _classify_incoming_ids(incoming: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each incoming row's id and timestamp, with the outcome "stored" or "insert"."""
    # Ids compress so well that Spark's size estimate would lead it to broadcast them or sort too
    # many in one task. The merge hint and explicit partition count prevent that.
    partitions = int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = (
        logs.select("id")
        .repartition(partitions, "id")
        .withColumn("outcome", lit("stored"))
    )
    joined = incoming.select("id", "created_at").join(
        stored.hint("merge"), "id", "left"
    )
    return joined.fillna({"outcome": "insert"})


def _detect_row_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each incoming row whose id is already stored as "update" or "same"."""
    columns = sorted(set(STORED_LOGS.names) - {"id", "user_id"})
    joined = incoming.alias("feed").join(stored.alias("log"), "id")
    changed = concat_ws(
        ",", *[when(_differs("feed", "log", name), name) for name in columns]
    )
    return joined.select(
        "id",
        "feed.created_at",
        when(changed != "", "update").otherwise("same").alias("outcome"),
        when(changed != "", changed).alias("changed_columns"),
    )


def _differs(left: str, right: str, field: str) -> Column:
    return ~col(f"{left}.{field}").eqNullSafe(col(f"{right}.{field}"))
