"""Shared CLI options and the run context built from them."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date, timedelta
from functools import cached_property
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.catalog import QUERIES
from deskfunnel.cli.analyses import ANALYSES
from deskfunnel.config import DEFAULT_FUNNEL, PAGE_SIZE, DateWindow, Funnel
from deskfunnel.operators.users import filter_active_users
from deskfunnel.plans.models.outcomes import EXAMPLE_BUILDERS
from deskfunnel.plans.models.staffing import ServiceTarget
from deskfunnel.session import build_session
from deskfunnel.sources import json_pages, records
from deskfunnel.sources.fetch import PageSource, make_function_source
from deskfunnel.sources.inputs import FILES_PER_BATCH, read_table, stream_table
from deskfunnel.sources.pages import rebalance_pages
from deskfunnel.sources.scratch import temporary_working_space
from deskfunnel.sources.warehouse import Warehouse
from deskfunnel.streaming.queries import STREAM_JOBS


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)


_OPTIONS = {
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "see the list command"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "ANALYSIS",
        "help": "one of %(choices)s",
    },
    "job": {"choices": STREAM_JOBS},
    "subject": {"choices": EXAMPLE_BUILDERS},
    "table": {"help": "such as logs, users, quarantine or report"},
    "--warehouse": {"help": "folder of the tables that the jobs keep"},
    "--data": {"help": "folder that holds the input tables as NAME.parquet"},
    "--log-pages": {"help": "landed audit-log responses"},
    "--feed": {"help": "the decoded audit feed"},
    "--user-pages": {"help": "landed directory responses"},
    "--user-records": {"help": "decoded directory exports"},
    "--page-format": {
        "choices": ["parquet", "json-lines", "json-files"],
        "default": "parquet",
        "help": "a table of bodies (default), or one response per line or per file",
    },
    "--source": {"help": "your function that answers one request, as MODULE:FUNCTION"},
    "--connections": {
        "type": _positive_int,
        "default": 8,
        "help": "requests under way at once",
    },
    "--attempts": {
        "type": _positive_int,
        "default": 3,
        "help": "tries per request in an outage",
    },
    "--landing": {"help": "folder for the responses"},
    "--start": {"type": date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
    "--end": {
        "type": date.fromisoformat,
        "help": "closing midnight; default: the day after start",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on failed pages and malformed records",
    },
    "--settings": {"type": Path, "help": "JSON file with status codes and units"},
    "--out": {"help": "new folder to write the whole result to"},
    "--out-format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
    "--rows": {
        "type": _positive_int,
        "default": 100,
        "help": "rows to show if there is no --out",
    },
    "--adopt-logs": {"help": "existing Parquet log to start from, without copying it"},
    "--adopt-users": {
        "help": "existing Parquet directory to start from, without copying it"
    },
    "--every": {"help": "keep watching at this interval, such as '1 minute'"},
    "--files-per-batch": {"type": _positive_int, "default": FILES_PER_BATCH},
    "--page": {"type": _positive_int, "default": 1},
    "--page-size": {"type": _positive_int, "default": PAGE_SIZE},
    "--labels": {"nargs": "+", "help": "the report's headings, one per column"},
    "--cutoff": {"type": date.fromisoformat, "help": "first day that stays in the log"},
    "--answer-share": {
        "type": float,
        "default": ServiceTarget.share,
        "help": "of calls, in time",
    },
    "--answer-seconds": {"type": float, "default": ServiceTarget.seconds},
    "--model": {"help": "folder of the saved model"},
}

# An option name, or a tuple of mutually exclusive names of which exactly one is required.
Requirement = str | tuple[str, ...]


class UsageError(Exception):
    """Raised when the CLI options are invalid or incompatible."""


def add_options(
    parser: ArgumentParser, required: Sequence[Requirement], optional: Sequence[str]
) -> None:
    """Add the named options to a command's parser."""
    for requirement in required:
        if isinstance(requirement, tuple):
            group = parser.add_mutually_exclusive_group(required=True)
            for name in requirement:
                group.add_argument(name, **_OPTIONS[name])
        else:
            parser.add_argument(requirement, **_OPTIONS[requirement]).required = True
    for name in optional:
        parser.add_argument(name, **_OPTIONS[name])


class Run:
    """Context for one CLI invocation. The Spark session is created lazily."""

    def __init__(self, options: Namespace, exit_stack: ExitStack):
        self.options = options
        self._cleanup = exit_stack
        settings, start, end = (
            vars(options).get(name) for name in ("settings", "start", "end")
        )
        if end and not start:
            raise UsageError("--end needs --start")
        try:
            self.funnel = (
                Funnel.from_json(settings.read_text()) if settings else DEFAULT_FUNNEL
            )
            self.window = (
                DateWindow(start, end or start + timedelta(days=1)) if start else None
            )
        except (TypeError, ValueError) as error:
            raise UsageError(error) from error

    @cached_property
    def spark(self) -> SparkSession:
        """The active Spark session, or a new one, configured with this run's scratch space."""
        spark = SparkSession.getActiveSession() or build_session()
        self._cleanup.enter_context(temporary_working_space(spark))
        return spark

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse located at `--warehouse`."""
        return Warehouse(self.spark, self.options.warehouse)

    def source(self) -> PageSource:
        """Build a page source that calls the `--source` function on the executors."""
        try:
            fetch_fn = resolve_name(self.options.source)
        except (AttributeError, ImportError, ValueError) as error:
            raise UsageError(f"cannot load {self.options.source}: {error}") from error
        return make_function_source(
            fetch_fn, self.options.connections, self.options.attempts
        )

    def log_pages(self) -> DataFrame:
        """Read `--log-pages` and rebalance the pages across partitions for parsing."""
        return rebalance_pages(self.landed_log_pages())

    def landed_log_pages(self) -> DataFrame:
        """Read `--log-pages` without rebalancing."""
        return self._pages("log_pages", json_pages.read_log_pages)

    def user_pages(self) -> DataFrame:
        """The pages under `--user-pages`, spread out for parsing."""
        return rebalance_pages(self._pages("user_pages", json_pages.read_user_pages))

    def entries(self) -> DataFrame:
        """Read audit entries from `--feed` or `--log-pages`."""
        if self.options.feed is None:
            return records.entries_from_pages(self.log_pages())
        return records.entries_from_feed(
            read_table(self.spark, self.options.feed, "order_changes")
        )

    def user_records(self) -> DataFrame:
        """The directory records of `--user-records` or `--user-pages`."""
        if self.options.user_records is None:
            return records.users_from_pages(filter_active_users(self.user_pages()))
        exports = read_table(self.spark, self.options.user_records, "user_records")
        return records.users_from_exports(exports)

    def stream(self, name: str) -> DataFrame:
        """Stream the named table from `--data`. For JSON formats, `--data` contains the pages."""
        path = self.options.data
        page_format = self.options.page_format
        max_files = self.options.files_per_batch
        if page_format == "parquet":
            return stream_table(self.spark, path, name, max_files)
        if name != "log_pages":
            raise UsageError(f"this job reads {name}, which must be Parquet")
        return json_pages.stream_log_pages(
            self.spark, path, page_format == "json-files", max_files
        )

    def deliver(self, result: DataFrame) -> None:
        """Write the result to `--out` if set; otherwise show its first rows."""
        if self.options.out:
            result.write.save(self.options.out, self.options.out_format, header=True)
        else:
            result.show(self.options.rows, truncate=False)

    def _pages(self, name: str, read_json: Callable[..., DataFrame]) -> DataFrame:
        path = getattr(self.options, name)
        page_format = self.options.page_format
        if page_format == "parquet":
            return read_table(self.spark, path, name)
        return read_json(self.spark, path, whole_files=page_format == "json-files")
