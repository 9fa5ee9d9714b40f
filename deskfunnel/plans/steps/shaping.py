"""Steps that filter, flatten, sort and reattribute audit entries and directory records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from deskfunnel.config import AUTOMATION, DEFAULT_WINDOW, HUMAN, DateWindow
from deskfunnel.functions import carts, times
from deskfunnel.functions import entries as fields
from deskfunnel.operators import entries, users
from deskfunnel.sources.inputs import (
    read_exported_users,
    read_feed_entries,
    stored_logs,
    stored_users,
)

# Identifies the delivery or directory record that a row came from.
_SOURCE_ID = "arrival.source_id"


def filter_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that are order updates."""
    return _select_delivery_summary(
        entries.filter_order_updates(read_feed_entries(spark, data_dir))
    )


def filter_by_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries for changes made by human users."""
    return _select_delivery_summary(
        entries.filter_performers(read_feed_entries(spark, data_dir), [HUMAN])
    )


def filter_by_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries for changes made by automation."""
    return _select_delivery_summary(
        entries.filter_performers(read_feed_entries(spark, data_dir), [AUTOMATION])
    )


def filter_fetch_window(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the deliveries within the fetch window, including both midnight boundaries."""
    return _select_delivery_summary(
        entries.filter_fetch_window(read_feed_entries(spark, data_dir), window)
    )


def filter_status_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries whose old and new status differ."""
    return _select_delivery_summary(
        entries.filter_status_changed(read_feed_entries(spark, data_dir))
    )


def first_responsible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's responsible user id before and after the change."""
    old_user_id, new_user_id = (
        fields.first_responsible_user_id(col(column_name))
        for column_name in ("old_order", "new_order")
    )
    return _select_per_delivery(
        spark, data_dir, old_resp_user_id=old_user_id, new_resp_user_id=new_user_id
    )


def category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delivery's new cart into category ids with zero-based item positions."""
    items = posexplode(carts.category_ids(col("new_order"))).alias(
        "item_index", "category_id"
    )
    return read_feed_entries(spark, data_dir).select(_SOURCE_ID, "id", items)


def encode_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each delivery's new cart categories as the comma-wrapped list stored in the log."""
    encoded_ids = carts.encode_id_list(carts.category_ids(col("new_order")))
    return _select_per_delivery(spark, data_dir, new_category_id=encoded_ids)


def select_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw log fields from each delivery, along with any validation error."""
    return entries.select_nested_fields(read_feed_entries(spark, data_dir), _SOURCE_ID)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each delivery's fields to the log schema; invalid timestamps and ids become null."""
    return entries.conform_types(select_nested_fields(spark, data_dir))


def flatten_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivery of a valid status change into a log row, before deduplication."""
    updates = entries.filter_order_updates(read_feed_entries(spark, data_dir))
    return entries.flatten_logs(entries.filter_status_changed(updates), _SOURCE_ID)


def filter_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory records in which the user is not banned."""
    active_users = users.filter_active_users(read_exported_users(spark, data_dir))
    return users.flatten_users(active_users, _SOURCE_ID)


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each directory record into the columns of the users table."""
    return users.flatten_users(read_exported_users(spark, data_dir), _SOURCE_ID)


def sort_by_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full stored log, oldest first."""
    return entries.sort_by_created(stored_logs(spark, data_dir))


def page_slice(spark: SparkSession, data_dir: str, page_number: int = 1) -> DataFrame:
    """Return one page of the stored log, oldest first."""
    return entries.paginate(stored_logs(spark, data_dir), page_number)


def limit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the stored user directory."""
    return users.limit_users(stored_users(spark, data_dir))


def day_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's timestamp along with the start of its day."""
    midnight = times.day_start(col("created_at")).alias("day_start")
    return stored_logs(spark, data_dir).select("id", "created_at", midnight)


def in_update_window(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Flag log rows in the reattribution window, whose upper bound (midnight) is exclusive."""
    in_window = times.in_update_window(col("created_at"), window).alias("in_window")
    return stored_logs(spark, data_dir).select("id", "created_at", in_window)


def reattribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with every row reattributed, without writing it."""
    return entries.reattribute(stored_logs(spark, data_dir))


def reattribute_window(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the log with the rows in `window` reattributed, without writing it."""
    return entries.reattribute(stored_logs(spark, data_dir), window)


def _select_delivery_summary(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        _SOURCE_ID,
        "id",
        "created_at",
        "entity_type",
        "performer_type",
        "action_type",
        col("old_order.status.id").alias("old_status_id"),
        col("new_order.status.id").alias("new_status_id"),
    )


def _select_per_delivery(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        read_feed_entries(spark, data_dir)
        .withColumns(columns)
        .select(_SOURCE_ID, "id", *columns)
    )
