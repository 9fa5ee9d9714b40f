"""Predicates on log rows. Each row is one order's transition from an old status to a new one.

A predicate that depends on a null status evaluates to null, so the row is not counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

from deskfunnel.config import Funnel
from deskfunnel.functions.carts import id_list_contains

LOG_ORDER = ("created_at", "id")


def log_sort_key() -> Column:
    """Return the sort key for log rows: timestamp, then id compared as a string."""
    return struct(*LOG_ORDER)


def log_date() -> Column:
    """Return the date of the transition."""
    return col("created_at").cast("date").alias("log_date")


def leaves_statuses(statuses: Sequence[int]) -> Column:
    """Check whether the old status is in `statuses` and the new status is not."""
    return col("old_status_id").isin(*statuses) & ~col("new_status_id").isin(*statuses)


def is_transition(old_status: int, new_status: int) -> Column:
    """Check whether the row is a transition from `old_status` to `new_status`."""
    return (col("old_status_id") == old_status) & (col("new_status_id") == new_status)


def enters_status(*statuses: int) -> Column:
    """Check whether the new status is in `statuses`, regardless of the old status."""
    return col("new_status_id").isin(*statuses)


def touches_category(category: str) -> Column:
    """Check whether the cart contains the category before or after the transition."""
    in_new_cart = id_list_contains(col("new_category_id"), category)
    return in_new_cart | id_list_contains(col("old_category_id"), category)


def is_acceptance(funnel: Funnel) -> Column:
    """Check whether a pending lead transitions out of the intake statuses."""
    return leaves_statuses(funnel.intake)


def is_approval(funnel: Funnel) -> Column:
    """Check whether the order transitions from in-call to approved."""
    return is_transition(funnel.in_call, funnel.approved)
