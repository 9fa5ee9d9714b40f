"""Predicates and validation rules for decoded audit entries and user directory records.

These run on every incoming entry, so they avoid higher-order functions: a lambda disables
whole-stage code generation for its operator and forces Spark to copy both snapshots first.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    get,
    isnull,
    lit,
    when,
)

from deskfunnel.config import DateWindow
from deskfunnel.functions.carts import category_ids
from deskfunnel.functions.ids import is_numeric
from deskfunnel.functions.times import in_fetch_window, parse_time

# Log columns that arrive as strings and are stored as numbers.
NUMERIC_COLUMNS = ("user_id", "order_id", "old_status_id", "new_status_id")


def entry_time() -> Column:
    """Parse the entry's timestamp, returning null if it is missing or invalid."""
    return parse_time(col("created_at"))


def first_responsible_user_id(order: Column) -> Column:
    """Return the responsible user's id from the snapshot's first non-null user field value."""
    # Deduplication leaves at most one null, so the first non-null value is at index 0 or 1.
    values = array_distinct(order["data"]["userFields"]["value"])
    return coalesce(get(values, 0), get(values, 1))["id"]


def is_order_update() -> Column:
    """Check whether the entry is an update to an existing order."""
    return (col("entity_type") == "Order") & (col("action_type") == "UPDATE")


def has_id_and_valid_time() -> Column:
    """Check for an id and a valid timestamp, the minimum needed to order an entry in a feed."""
    return col("id").isNotNull() & entry_time().isNotNull()


def is_created_in_window(window: DateWindow) -> Column:
    """Check whether the entry has a valid timestamp within the window, both bounds inclusive."""
    return _time_string_in_window(window) & entry_time().isNotNull()


def is_in_window_or_undated(window: DateWindow) -> Column:
    """Check whether the entry is within the window or has no valid timestamp."""
    return coalesce(in_fetch_window(entry_time(), window), lit(True))


def changes_status() -> Column:
    """Check whether the old and new status ids differ, using a null-safe string comparison."""
    return ~col("old_order.status.id").eqNullSafe(col("new_order.status.id"))


def may_change_status() -> Column:
    """Check whether the status changed, or may have because either snapshot's status is null."""
    return changes_status() | isnull("old_order.status") | isnull("new_order.status")


def has_missing_field() -> Column:
    """Check for a null performer, or a null status, list or category in either snapshot."""
    return (
        isnull("performer")
        | _has_missing_snapshot_field(col("old_order"))
        | _has_missing_snapshot_field(col("new_order"))
    )


def entry_rejection_reason() -> Column:
    """Return the entry's first validation failure, or null if it can be loaded as a log row.

    Expects the log columns to still be strings, and a `lacks_field` column to be present.
    """
    non_numeric_checks = [
        ~is_numeric(col(name)) for name in (*NUMERIC_COLUMNS, "new_resp_user_id")
    ]
    return (
        when(isnull("id"), "no_id")
        .when(entry_time().isNull(), "bad_time")
        .when(col("lacks_field"), "missing_field")
        .when(reduce(or_, non_numeric_checks), "bad_number")
    )


def user_rejection_reason() -> Column:
    """Return the user record's first validation failure, or null if it is valid."""
    is_incomplete = isnull("full_name") | isnull("user_role")
    return when(isnull("id"), "no_id").when(is_incomplete, "missing_field")


def _time_string_in_window(window: DateWindow) -> Column:
    """Check the window bounds without parsing, since valid timestamps sort lexicographically."""
    return col("created_at").between(
        f"{window.start} 00:00:00", f"{window.end} 00:00:00"
    )


def _has_missing_snapshot_field(order: Column) -> Column:
    # Searching for a just-removed value returns null only if the array is null or contains a null.
    has_null_categories = array_contains(
        array_remove(category_ids(order), ""), ""
    ).isNull()
    return (
        order["status"].isNull()
        | order["data"]["userFields"].isNull()
        | has_null_categories
    )
