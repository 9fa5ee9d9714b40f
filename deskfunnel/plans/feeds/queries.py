"""Queries that fetch, decode and paginate the raw inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.config import DEFAULT_WINDOW, PAGE_SIZE, DateWindow
from deskfunnel.operators.keyed import keep_latest
from deskfunnel.plans.feeds import decoding, paging
from deskfunnel.sources import directory, inputs
from deskfunnel.sources.fetch import make_replay_source, fetch_pages
from deskfunnel.sources.scratch import new_scratch_path
from deskfunnel.sources.warehouse import Warehouse


def page_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every load's page requests from landed pages and return each request's outcome."""
    pages = inputs.scan(spark, data_dir, "log_pages")
    loads = keep_latest(pages, ["load_id"], "page_id")
    return fetch_pages(
        loads, make_replay_source(pages), new_scratch_path(spark, "landing")
    )


def fetch_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each day's user directory fetch from landed pages and return each response's outcome."""
    fetches, source = directory.build_directory_replay(
        inputs.scan(spark, data_dir, "user_pages")
    )
    # An archive is finite, so the replay terminates no matter how many of its pages failed.
    return directory.fetch_directory(
        fetches, source, new_scratch_path(spark, "landing"), patience=None
    )


def decode_log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landed responses as a table with one row per audit entry."""
    pages = inputs.scan(spark, data_dir, "log_pages")
    return decoding.select_entry_summary(
        decoding.decode_log_pages(Warehouse.temporary(spark), pages)
    )


def quarantine_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed deliveries and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    decoding.quarantine_entries(warehouse, inputs.read_feed_entries(spark, data_dir))
    return decoding.get_quarantined_deliveries(warehouse)


def export_sorted_feed(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Export order updates as JSON pages per performer type and return each id's page position."""
    entries = inputs.read_feed_entries(spark, data_dir)
    return paging.export_sorted_feed(
        entries, new_scratch_path(spark, "pages"), page_size
    )


def feed_page(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    page_number: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of a day's human order updates, oldest first."""
    return paging.feed_page(
        inputs.read_feed_entries(spark, data_dir), window, page_number, page_size
    )


def first_user_page(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of users who are active according to their latest record."""
    return paging.first_user_page(
        inputs.read_exported_users(spark, data_dir), page_size
    )
