"""Sorted pagination of the audit feed and the user directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from deskfunnel.config import HUMAN, PAGE_SIZE, DateWindow
from deskfunnel.functions.arithmetic import integer_divide
from deskfunnel.functions.entries import entry_time
from deskfunnel.functions.moves import LOG_ORDER
from deskfunnel.operators.entries import (
    filter_fetch_window,
    filter_identifiable_updates,
    paginate,
)
from deskfunnel.operators.keyed import keep_latest
from deskfunnel.operators.sequences import Sequences, key_total, running_sum
from deskfunnel.operators.users import filter_active_users, limit_users, get_valid_users
from deskfunnel.schemas import STORED_USERS
from deskfunnel.sources.json_pages import entry_json, write_log_pages
from deskfunnel.sources.scratch import materialize


def export_sorted_feed(
    entries: DataFrame, path: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write each performer type's order updates as JSON pages, oldest first.

    Only the latest arrival per id is exported. Returns each id's page number and position. These
    are computed from ids and timestamps alone, which avoids sorting the snapshots by time.
    """
    updates = filter_identifiable_updates(entries)
    positions = materialize(_assign_page_positions(updates, page_size), "places")
    serialized = keep_latest(
        updates.select("id", "arrival", "entity_type", entry_json().alias("entry"))
    )
    write_log_pages(serialized.join(positions, "id"), path, page_size)
    return positions


def feed_page(
    entries: DataFrame, window: DateWindow, page_number: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of the window's human order updates (latest version of each), oldest first."""
    updates = filter_fetch_window(filter_identifiable_updates(entries, [HUMAN]), window)
    detail_columns = {
        "performer_id": col("performer.id"),
        "order_id": col("old_order.id"),
        "old_status_id": col("old_order.status.id"),
        "new_status_id": col("new_order.status.id"),
    }
    latest = keep_latest(
        updates.withColumns({"created_at": entry_time(), **detail_columns})
    )
    page = paginate(latest.select(*LOG_ORDER, *detail_columns), page_number, page_size)
    return page.select(
        "id", col("place").alias("feed_no"), "created_at", *detail_columns
    )


def first_user_page(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the first page, ordered by id, of users not banned in their latest valid record."""
    active_users = filter_active_users(keep_latest(get_valid_users(records)))
    return limit_users(active_users, page_size).select(
        *STORED_USERS.names, col("place").cast("int").alias("place_no")
    )


def _assign_page_positions(updates: DataFrame, page_size: int) -> DataFrame:
    if page_size < 1:
        raise ValueError("a page holds at least one entry")
    return _add_feed_positions(
        keep_latest(updates.withColumn("created_at", entry_time()))
    ).select(
        "id",
        "performer_type",
        "created_at",
        (integer_divide(col("place") - 1, page_size) + 1).alias("page_number"),
        ((col("place") - 1) % page_size + 1).cast("int").alias("entry_no"),
        "items_count",
        (integer_divide(col("items_count") - 1, page_size) + 1).alias("pages_count"),
    )


def _add_feed_positions(latest_entries: DataFrame) -> DataFrame:
    """Add each entry's row number within its feed (`place`) and the feed's size (`items_count`)."""
    feeds = materialize(latest_entries.select("performer_type", *LOG_ORDER), "feed")
    # All rows belong to just a few feeds, so each is numbered in range slices to avoid skew.
    return Sequences(feeds, ["performer_type"], LOG_ORDER).scan(
        feeds, place=running_sum(lit(1)), items_count=key_total(lit(1))
    )
