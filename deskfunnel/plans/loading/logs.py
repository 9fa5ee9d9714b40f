"""Jobs that write to the log table.

All jobs are idempotent, so retries and accidental reruns are safe. Failed pages and malformed
entries are quarantined; with `strict`, they also fail the job before the log is modified.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from deskfunnel.config import AUTOMATION, BOTH_FEEDS, HUMAN, DateWindow
from deskfunnel.operators.entries import reattribute, validate_entries
from deskfunnel.operators.keyed import upsert_rows
from deskfunnel.sources.quarantine import admitted
from deskfunnel.sources.tables import Table
from deskfunnel.sources.warehouse import Warehouse


def rebuild_logs(
    warehouse: Warehouse, entries: DataFrame, window: DateWindow, strict: bool = False
) -> None:
    """Overwrite the entire log with the window's human status changes, after reattribution."""
    with stage_latest_changes(warehouse, entries, [HUMAN], window, strict) as changes:
        warehouse.logs.replace(
            reattribute(changes), partition_count=len(window.days()) + 1
        )


def load_user_changes(
    warehouse: Warehouse, entries: DataFrame, window: DateWindow, strict: bool = False
) -> None:
    """Upsert the window's human status changes, attributed to their performers.

    Reattribution happens in `load_trigger_changes`, so run that afterwards.
    """
    logs = warehouse.logs.create_if_absent()
    with stage_latest_changes(warehouse, entries, [HUMAN], window, strict) as changes:
        logs.merge(changes)


def load_trigger_changes(
    warehouse: Warehouse, entries: DataFrame, window: DateWindow, strict: bool = False
) -> None:
    """Upsert the window's automated status changes, then reattribute its rows from both feeds."""
    logs = warehouse.logs.create_if_absent()
    with stage_latest_changes(
        warehouse, entries, [AUTOMATION], window, strict
    ) as changes:
        _upsert_and_reattribute(logs, changes, window)


def load_both_feeds(
    warehouse: Warehouse, entries: DataFrame, window: DateWindow, strict: bool = False
) -> None:
    """Combine `load_user_changes` and `load_trigger_changes` into one pass and one log write.

    If an id appears in both feeds, the automated entry takes precedence regardless of arrival order.
    """
    logs = warehouse.logs.create_if_absent()
    precedence = struct(col("performer_type") == AUTOMATION, "arrival")
    validated = validate_entries(entries, BOTH_FEEDS, window)
    with admitted(validated, warehouse.quarantine, strict, precedence) as changes:
        _upsert_and_reattribute(logs, changes, window)


def backfill_logs(
    warehouse: Warehouse,
    entries: DataFrame,
    window: DateWindow | None = None,
    strict: bool = False,
) -> None:
    """Backfill missed runs: reattribute and upsert both feeds, for a window or for all dates."""
    with stage_latest_changes(
        warehouse, entries, BOTH_FEEDS, window, strict
    ) as changes:
        warehouse.logs.create_if_absent().merge(reattribute(changes))


def reattribute_logs(warehouse: Warehouse, window: DateWindow | None = None) -> None:
    """Reattribute stored rows to their responsible users, for a window or for all dates."""
    warehouse.logs.update(
        lambda logs: reattribute(logs, window), window and window.days()
    )


def stage_latest_changes(
    warehouse: Warehouse,
    entries: DataFrame,
    performer_types: Sequence[str],
    window: DateWindow | None = None,
    strict: bool = False,
) -> AbstractContextManager[DataFrame]:
    """Quarantine invalid entries and yield the latest valid arrival per id as a log row."""
    return admitted(
        validate_entries(entries, performer_types, window), warehouse.quarantine, strict
    )


def _upsert_and_reattribute(
    logs: Table, changes: DataFrame, window: DateWindow
) -> None:
    partitions = {*window.days(), *logs.touched_by(changes)}
    logs.rewrite(
        lambda existing: reattribute(upsert_rows(existing, changes), window), partitions
    )
