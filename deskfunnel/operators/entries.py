"""Convert nested audit entries to log rows: filter, validate, flatten, deduplicate, attribute."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from deskfunnel.config import PAGE_SIZE, DateWindow
from deskfunnel.functions.carts import category_ids, encode_id_list
from deskfunnel.functions.columns import with_pushdown_barrier
from deskfunnel.functions.entries import (
    NUMERIC_COLUMNS,
    changes_status,
    entry_rejection_reason,
    entry_time,
    first_responsible_user_id,
    has_id_and_valid_time,
    is_created_in_window,
    is_order_update,
    has_missing_field,
    is_in_window_or_undated,
    may_change_status,
)
from deskfunnel.functions.ids import to_number
from deskfunnel.functions.moves import LOG_ORDER
from deskfunnel.functions.times import in_update_window
from deskfunnel.operators.keyed import keep_latest
from deskfunnel.operators.sequences import Sequences, running_sum
from deskfunnel.schemas import ENTRY_KEYS
from deskfunnel.sources.records import ENVELOPE_COLUMNS, with_rejection_reason
from deskfunnel.sources.scratch import materialize

# Pages ending within this many rows use offset/limit, which merges the top rows in a single task.
LEADING_ROWS = 10_000


def filter_order_updates(
    entries: DataFrame, performer_types: Sequence[str] | None = None
) -> DataFrame:
    """Keep updates to existing orders, optionally limited to the given performer types."""
    return filter_performers(entries, performer_types).filter(is_order_update())


def filter_performers(
    df: DataFrame, performer_types: Sequence[str] | None
) -> DataFrame:
    """Filter entries or pages by performer type; None disables the filter."""
    if performer_types is None:
        return df
    return df.filter(col("performer_type").isin(*performer_types))


def filter_fetch_window(entries: DataFrame, window: DateWindow) -> DataFrame:
    """Keep entries created between the window's first and last midnight, inclusive."""
    return entries.filter(is_created_in_window(window))


def filter_status_changed(entries: DataFrame) -> DataFrame:
    """Keep entries that change the order's status."""
    return entries.filter(changes_status())


def filter_identifiable_updates(
    entries: DataFrame, performer_types: Sequence[str] | None = None
) -> DataFrame:
    """Keep order updates with an id and a valid timestamp, even if otherwise invalid."""
    return filter_order_updates(entries, performer_types).filter(
        has_id_and_valid_time()
    )


def select_nested_fields(entries: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the log columns, `extra_columns` and any `fault`. Ids and timestamps stay strings."""
    old, new = col("old_order"), col("new_order")
    flattened = entries.select(
        "id",
        "created_at",
        col("performer.id").alias("user_id"),
        first_responsible_user_id(new).alias("new_resp_user_id"),
        first_responsible_user_id(old).alias("old_resp_user_id"),
        old["id"].alias("order_id"),
        old["status"]["id"].alias("old_status_id"),
        old["status"]["name"].alias("old_status_name"),
        new["status"]["id"].alias("new_status_id"),
        new["status"]["name"].alias("new_status_name"),
        new["cart"]["total"].alias("cart_total"),
        "duration",
        encode_id_list(category_ids(new)).alias("new_category_id"),
        encode_id_list(category_ids(old)).alias("old_category_id"),
        has_missing_field().alias("lacks_field"),
        *extra_columns,
    )
    return flattened.select(
        "*", with_pushdown_barrier(entry_rejection_reason(), "fault")
    ).drop("lacks_field")


def conform_types(df: DataFrame) -> DataFrame:
    """Cast flattened string timestamps and ids to the log schema; invalid values become null."""
    numeric_casts = {name: to_number(col(name)) for name in NUMERIC_COLUMNS}
    return df.withColumns({"created_at": entry_time(), **numeric_casts})


def flatten_logs(entries: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Flatten valid entries to log rows plus `extra_columns`, with the performer as `user_id`."""
    validated = select_nested_fields(entries, *extra_columns)
    return conform_types(validated.filter(isnull("fault")).drop("fault"))


def validate_entries(
    entries: DataFrame,
    performer_types: Sequence[str] | None = None,
    window: DateWindow | None = None,
) -> DataFrame:
    """Return a load's in-scope input as log rows with `arrival`, `reason` and `payload`.

    Valid status changes have a null reason. Failed pages and malformed entries get a rejection
    reason, with the page body or entry JSON as payload. Input that might be in scope, such as an
    entry with no valid timestamp, is kept; clearly out-of-scope entries are dropped unvalidated.
    """
    in_scope = is_order_update() & may_change_status()
    if window is not None:
        in_scope &= is_in_window_or_undated(window)
    relevant = filter_performers(entries, performer_types).filter(
        (col("entity_type") == "Order") & (col("failure").isNotNull() | in_scope)
    )
    raw_entry = struct("entity_type", "performer_type", *ENTRY_KEYS).alias("whole")
    flattened = select_nested_fields(
        relevant, "performer_type", *ENVELOPE_COLUMNS, raw_entry
    )
    return conform_types(with_rejection_reason(flattened))


def get_latest_transitions(
    entries: DataFrame, performer_types: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest arrival of each valid status change as a log row, before reattribution.

    Rows keep `performer_type` and `arrival`. Filtering runs before deduplication, so a redelivery
    that is malformed or has no status change does not replace the earlier version.
    """
    transitions = filter_status_changed(filter_order_updates(entries, performer_types))
    return keep_latest(flatten_logs(transitions, "performer_type", "arrival"))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union log feeds and deduplicate by id, giving later feeds precedence."""
    prioritized = [
        feed.withColumn("_feed", lit(priority)) for priority, feed in enumerate(feeds)
    ]
    return keep_latest(reduce(DataFrame.unionByName, prioritized), order="_feed").drop(
        "_feed"
    )


def reattribute(logs: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Set `user_id` to the order's new responsible user id where that id is numeric.

    If a window is given, only rows in its full days are updated, excluding the closing midnight.
    """
    responsible_id = to_number(col("new_resp_user_id"))
    if window is not None:
        responsible_id = when(
            in_update_window(col("created_at"), window), responsible_id
        )
    return logs.withColumn("user_id", coalesce(responsible_id, "user_id"))


def sort_by_created(df: DataFrame) -> DataFrame:
    """Sort by creation time ascending, breaking ties lexicographically by id."""
    return df.orderBy(*LOG_ORDER)


def paginate(
    df: DataFrame,
    page_number: int,
    page_size: int = PAGE_SIZE,
    order: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Return one page of sorted rows with the global row number as `place`. Both are 1-based.

    Early pages use offset/limit, so each task emits only its top rows. For deep pages that would
    overload the single task that merges them, so rows are numbered in parallel slices instead.
    """
    if page_number < 1 or page_size < 1:
        raise ValueError("page number and page size count from 1")
    offset = (page_number - 1) * page_size
    if offset + page_size <= LEADING_ROWS:
        page = df.orderBy(*order).offset(offset).limit(page_size)
        row_number = F.row_number().over(Window.orderBy(*order)).cast("long") + offset
        return page.withColumn("place", row_number)
    all_rows = materialize(df.withColumn("_all", lit(0)), "paged")
    numbered = Sequences(all_rows, ["_all"], order).scan(
        all_rows, place=running_sum(lit(1))
    )
    on_page = col("place").between(offset + 1, offset + page_size)
    return numbered.filter(on_page).drop("_all").orderBy("place")
