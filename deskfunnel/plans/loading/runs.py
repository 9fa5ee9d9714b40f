"""Scheduled pipelines that produce the agent report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deskfunnel.config import DEFAULT_FUNNEL, DateWindow, Funnel
from deskfunnel.operators.report import (
    REPORT_LABELS,
    build_report,
    label_report,
    sort_report,
)
from deskfunnel.operators.users import filter_active_users
from deskfunnel.plans.loading.logs import load_both_feeds, rebuild_logs
from deskfunnel.plans.loading.users import sync_users
from deskfunnel.sources.records import entries_from_pages, users_from_pages
from deskfunnel.sources.warehouse import Warehouse


def write_report(
    warehouse: Warehouse,
    funnel: Funnel = DEFAULT_FUNNEL,
    window: DateWindow | None = None,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Write the agent report for the full log or a date window, without loading new data.

    Sorted rows are written to the `report` table with the default display labels, or `labels` if
    given. The returned DataFrame uses the internal column names.
    """
    report = build_report(warehouse.read_logs(window), warehouse.read_users(), funnel)
    published = warehouse.publish("report", label_report(sort_report(report), labels))
    return sort_report(published.toDF(*REPORT_LABELS))


def refresh_and_report(
    warehouse: Warehouse,
    log_pages: DataFrame,
    user_pages: DataFrame,
    window: DateWindow,
    funnel: Funnel = DEFAULT_FUNNEL,
    strict: bool = False,
) -> DataFrame:
    """Sync the users, rebuild the log from the window's human changes and write the report."""
    sync_users(warehouse, users_from_pages(filter_active_users(user_pages)), strict)
    rebuild_logs(warehouse, entries_from_pages(log_pages), window, strict)
    return write_report(warehouse, funnel)


def daily_load_and_report(
    warehouse: Warehouse,
    log_pages: DataFrame,
    user_pages: DataFrame,
    window: DateWindow,
    funnel: Funnel = DEFAULT_FUNNEL,
    strict: bool = False,
) -> DataFrame:
    """Run the nightly pipeline: sync users, load and reattribute both feeds, then write the report.

    Unlike `refresh_and_report`, this preserves the log's history and reports on all of it. Every
    stage is idempotent, so an interrupted run can simply be restarted.
    """
    sync_users(warehouse, users_from_pages(filter_active_users(user_pages)), strict)
    load_both_feeds(warehouse, entries_from_pages(log_pages), window, strict)
    return write_report(warehouse, funnel)
