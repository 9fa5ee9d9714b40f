"""Load jobs, each run in a temporary warehouse seeded from the data directory's stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.config import DEFAULT_FUNNEL, DEFAULT_WINDOW, DateWindow, Funnel
from deskfunnel.operators.users import filter_active_users
from deskfunnel.plans.loading import archive, logs, runs, users
from deskfunnel.sources import inputs
from deskfunnel.sources.records import entries_from_pages, users_from_pages
from deskfunnel.sources.warehouse import Warehouse

# By default, orders finished before this date are archived.
ARCHIVE_CUTOFF = date(2024, 9, 1)


def refresh_and_report(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    funnel: Funnel = DEFAULT_FUNNEL,
) -> DataFrame:
    """Rebuild the log from one day's human changes, refresh the users and report per agent."""
    pages = inputs.log_pages(spark, data_dir), inputs.user_pages(spark, data_dir)
    return runs.refresh_and_report(
        Warehouse.temporary(spark, data_dir), *pages, window, funnel
    )


def daily_load_and_report(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    funnel: Funnel = DEFAULT_FUNNEL,
) -> DataFrame:
    """Sync the users, load and reattribute one day of both feeds, and report on the full log."""
    pages = inputs.log_pages(spark, data_dir), inputs.user_pages(spark, data_dir)
    return runs.daily_load_and_report(
        Warehouse.temporary(spark, data_dir), *pages, window, funnel
    )


def agent_report(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Write each agent's name, department and ten KPIs, computed over the full stored log."""
    return runs.write_report(Warehouse.temporary(spark, data_dir), funnel)


def load_user_changes(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert one day's human status changes from landed pages and return the log."""
    warehouse = Warehouse.temporary(spark, data_dir)
    entries = entries_from_pages(inputs.log_pages(spark, data_dir))
    logs.load_user_changes(warehouse, entries, window)
    return warehouse.read_logs()


def load_trigger_changes(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Upsert one day's automated status changes, reattribute that day's rows and return the log."""
    warehouse = Warehouse.temporary(spark, data_dir)
    entries = entries_from_pages(inputs.log_pages(spark, data_dir))
    logs.load_trigger_changes(warehouse, entries, window)
    return warehouse.read_logs()


def rebuild_logs(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Overwrite the log with one day's human status changes from the audit feed and return it."""
    warehouse = Warehouse.temporary(spark, data_dir)
    logs.rebuild_logs(warehouse, inputs.read_feed_entries(spark, data_dir), window)
    return warehouse.read_logs()


def backfill_logs(
    spark: SparkSession, data_dir: str, window: DateWindow | None = None
) -> DataFrame:
    """Upsert human and automated feed changes, for all dates by default, and return the log."""
    warehouse = Warehouse.temporary(spark, data_dir)
    logs.backfill_logs(warehouse, inputs.read_feed_entries(spark, data_dir), window)
    return warehouse.read_logs()


def reattribute_logs(
    spark: SparkSession, data_dir: str, window: DateWindow | None = None
) -> DataFrame:
    """Reattribute each row to its order's responsible user and return the log."""
    warehouse = Warehouse.temporary(spark, data_dir)
    logs.reattribute_logs(warehouse, window)
    return warehouse.read_logs()


def archive_finished_orders(
    spark: SparkSession,
    data_dir: str,
    funnel: Funnel = DEFAULT_FUNNEL,
    cutoff: date = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive orders finished before the cutoff and return all rows, labeled with their table."""
    warehouse = Warehouse.temporary(spark, data_dir)
    archive.archive_finished_orders(warehouse, cutoff, funnel)
    return archive.read_full_history(warehouse)


def sync_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the user directory from landed responses, which may include failures, and return it."""
    warehouse = Warehouse.temporary(spark, data_dir)
    pages = filter_active_users(inputs.user_pages(spark, data_dir))
    users.sync_users(warehouse, users_from_pages(pages))
    return warehouse.read_users()


def upsert_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the unbanned records from all exports and return the user directory."""
    warehouse = Warehouse.temporary(spark, data_dir)
    users.sync_users(warehouse, inputs.read_exported_users(spark, data_dir))
    return warehouse.read_users()


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's name, department and ban history with validity periods (SCD Type 2)."""
    history = users.user_history(inputs.read_exported_users(spark, data_dir))
    return Warehouse.temporary(spark).publish("user_history", history)
