"""Steps that parse landed pages and read and write tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from deskfunnel.config import AUTOMATION, BOTH_FEEDS, HUMAN
from deskfunnel.operators import entries, users
from deskfunnel.operators.keyed import keep_latest
from deskfunnel.plans.feeds.decoding import select_entry_summary
from deskfunnel.schemas import STORED_LOGS
from deskfunnel.sources import inputs
from deskfunnel.sources.pages import LOG_PAGE_SUMMARY, deduplicate_pages, parse_pages
from deskfunnel.sources.records import (
    entries_from_pages,
    users_from_pages,
    drop_failures,
)
from deskfunnel.sources.scratch import staged
from deskfunnel.sources.warehouse import Warehouse


def parse_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination metadata or failure reason for each landed log page."""
    return parse_pages(
        _read_distinct_log_pages(spark, data_dir), LOG_PAGE_SUMMARY
    ).select(
        "page_id",
        "failure",
        col("content.pageInfo.itemsCount").alias("items_count"),
        col("content.pageInfo.pagesCount").alias("pages_count"),
    )


def scan_log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries from all valid log pages, without writing anything."""
    return select_entry_summary(
        drop_failures(entries_from_pages(_read_distinct_log_pages(spark, data_dir)))
    )


def skip_empty_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each valid log page, skipping empty pages without an error."""
    valid_entries = drop_failures(
        entries_from_pages(_read_distinct_log_pages(spark, data_dir))
    )
    page_id = col("arrival.source_id").alias("page_id")
    return valid_entries.groupBy(page_id).agg(count("*").alias("entries"))


def scan_users_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all directory pages, plus one failure row per failed page."""
    pages = deduplicate_pages(inputs.scan(spark, data_dir, "user_pages"))
    passthrough_columns = ("banned", "arrival.source_id", "arrival.entry_no", "failure")
    records = users.flatten_users(users_from_pages(pages), *passthrough_columns)
    return records.withColumnRenamed("source_id", "page_id")


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all valid directory pages."""
    return drop_failures(scan_users_lenient(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored log with its declared schema."""
    return inputs.stored_logs(spark, data_dir)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read a new warehouse's users table, reusing the stored users without a copy."""
    users_path = inputs.table_path(data_dir, "stored_users")
    return Warehouse.temporary(spark).users.create_if_absent(adopt=users_path).read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the log with human status changes and return it, without reattribution."""
    warehouse = Warehouse.temporary(spark, data_dir)
    feed = inputs.read_feed_entries(spark, data_dir)
    warehouse.logs.replace(entries.get_latest_transitions(feed, [HUMAN]))
    return warehouse.read_logs()


def upsert_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert human and automated changes into the log and return it, without reattribution."""
    warehouse = Warehouse.temporary(spark, data_dir)
    feed = inputs.read_feed_entries(spark, data_dir)
    with staged(
        entries.get_latest_transitions(feed, BOTH_FEEDS), "moves"
    ) as transitions:
        warehouse.logs.merge(transitions)
    return warehouse.read_logs()


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest valid record, including banned users, and return the table."""
    table = Warehouse.temporary(spark, data_dir).users
    latest_users = keep_latest(
        users.get_valid_users(inputs.read_exported_users(spark, data_dir))
    )
    with staged(latest_users, "users") as records:
        table.merge(records)
    return table.read()


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union human and automated status changes, keeping the automated row for duplicate ids."""
    feed = inputs.read_feed_entries(spark, data_dir)
    human, automated = (
        entries.get_latest_transitions(feed, [performer_type])
        for performer_type in (HUMAN, AUTOMATION)
    )
    return entries.union_feeds(human, automated).select(*STORED_LOGS.names)


def _read_distinct_log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_pages(inputs.scan(spark, data_dir, "log_pages"))
