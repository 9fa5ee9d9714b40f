"""Decode landed responses into an entries table and quarantine malformed entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, from_json

from deskfunnel.functions.entries import first_responsible_user_id
from deskfunnel.operators.entries import validate_entries
from deskfunnel.schemas import ORDER_CHANGES, select_fields
from deskfunnel.sources.pages import deduplicate_pages
from deskfunnel.sources.quarantine import quarantine_rejects
from deskfunnel.sources.records import entries_from_pages, drop_failures
from deskfunnel.sources.scratch import staged
from deskfunnel.sources.warehouse import Warehouse


def decode_log_pages(warehouse: Warehouse, log_pages: DataFrame) -> DataFrame:
    """Write all entries from successful pages, with both snapshots, to the `entries` table.

    Entries are not filtered or validated. Pages are deduplicated before decoding, and failed pages
    are quarantined with their response bodies.
    """
    with staged(entries_from_pages(deduplicate_pages(log_pages)), "decoded") as decoded:
        with_reasons = decoded.withColumnsRenamed(
            {"failure": "reason", "failed_body": "payload"}
        )
        quarantine_rejects(with_reasons, warehouse.quarantine)
        return warehouse.publish("entries", drop_failures(decoded))


def select_entry_summary(entries: DataFrame) -> DataFrame:
    """Flatten the main fields of decoded page entries, preserving their raw values."""
    new_order = col("new_order")
    return entries.select(
        col("arrival.source_id").alias("page_id"),
        "arrival.entry_no",
        "entity_type",
        "performer_type",
        "id",
        "created_at",
        col("performer.id").alias("performer_id"),
        "action_type",
        col("old_order.id").alias("order_id"),
        col("old_order.status.id").alias("old_status_id"),
        new_order["status"]["id"].alias("new_status_id"),
        new_order["status"]["name"].alias("new_status_name"),
        first_responsible_user_id(new_order).alias("new_resp_user_id"),
        new_order["cart"]["total"].alias("cart_total"),
        array_size(new_order["cart"]["items"]).alias("item_count"),
        "duration",
    )


def quarantine_entries(
    warehouse: Warehouse, entries: DataFrame, strict: bool = False
) -> None:
    """Quarantine malformed status changes for all performers and dates, without loading the log."""
    validated = validate_entries(entries).select(
        "source", "arrival", "reason", "payload"
    )
    with staged(validated.dropna(subset="reason").distinct(), "rejects") as rejects:
        quarantine_rejects(rejects, warehouse.quarantine, strict)


def get_quarantined_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return quarantined feed deliveries with their identifying fields and rejection reasons."""
    entry = from_json(
        "payload", select_fields(ORDER_CHANGES, "id", "created_at", "performer_type")
    )
    rejects = warehouse.quarantine.read().filter(col("source") == "order_changes")
    return rejects.withColumn("entry", entry).select(
        col("source_id").alias("delivery_id"),
        col("arrived_at").alias("received_at"),
        "entry.*",
        "reason",
    )
