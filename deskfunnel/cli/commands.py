"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_date, lit

from deskfunnel.catalog import QUERIES
from deskfunnel.cli.analyses import publish_analysis
from deskfunnel.cli.options import Requirement, Run, UsageError
from deskfunnel.functions.times import in_update_window
from deskfunnel.operators.report import label_report
from deskfunnel.plans.feeds import decoding, paging
from deskfunnel.plans.handovers.stranded import reassign_stranded_leads
from deskfunnel.plans.loading import archive, logs, runs, users
from deskfunnel.plans.models import forecast, outcomes, staffing
from deskfunnel.plans.quality.landings import refetch_missing_pages
from deskfunnel.plans.reports import daily
from deskfunnel.plans.reports.shared_revenue import write_shared_revenue
from deskfunnel.sources import directory, fetch
from deskfunnel.sources.scratch import materialize
from deskfunnel.streaming.queries import STREAM_JOBS

Action = Callable[[Run], None]


@dataclass(frozen=True)
class Command:
    """A command's handler and the options it accepts."""

    action: Action
    required: Sequence[Requirement]
    optional: Sequence[str]


COMMANDS: dict[str, Command] = {}

_ENTRY_SOURCE_OPTIONS = ("--log-pages", "--feed")
_USER_SOURCE_OPTIONS = ("--user-pages", "--user-records")
_SCHEDULED_JOB_OPTIONS = ["--warehouse", "--log-pages", "--user-pages", "--start"]
_DATE_OPTIONS = ["--start", "--end"]
_FETCH_OPTIONS = ["--connections", "--attempts"]
_LOAD_OPTIONS = ["--page-format", "--strict"]
_PAGINATION_OPTIONS = ["--page", "--page-size"]
_STREAMING_OPTIONS = ["--page-format", "--every", "--files-per-batch"]
_OUTPUT_OPTIONS = ["--out", "--out-format", "--rows"]
_REPORT_OPTIONS = ["--settings", *_OUTPUT_OPTIONS]


def _register_command(
    name: str, required: Sequence[Requirement] = (), optional: Sequence[str] = ()
) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        COMMANDS[name] = Command(action, required, optional)
        return action

    return register


@_register_command(
    "fetch",
    ["--source", "--landing", "--start"],
    ["--end", *_FETCH_OPTIONS, *_OUTPUT_OPTIONS],
)
def _fetch(run: Run) -> None:
    """Fetch all audit-log pages of a date window's human and automated changes to a new folder."""
    source = run.source()
    loads = fetch.build_daily_loads(run.spark, run.window)
    run.deliver(fetch.fetch_pages(loads, source, run.options.landing))


@_register_command(
    "refetch", ["--source", "--landing"], [*_FETCH_OPTIONS, *_OUTPUT_OPTIONS]
)
def _refetch(run: Run) -> None:
    """Retry the pages missing from an earlier fetch."""
    run.deliver(refetch_missing_pages(run.spark, run.source(), run.options.landing))


@_register_command("fetch-users", ["--source", "--landing"], _FETCH_OPTIONS)
def _fetch_users(run: Run) -> None:
    """Fetch all pages of unbanned users to a new folder, or fail and list the missing pages."""
    fetch_key_df = (
        run.spark.range(1).select(current_date(), lit(False)).toDF(*directory.FETCH_KEY)
    )
    report = directory.fetch_directory(fetch_key_df, run.source(), run.options.landing)
    failed_requests = directory.get_failed_requests(report).orderBy("page_number")
    if page_numbers := [
        str(request.page_number) for request in failed_requests.toLocalIterator()
    ]:
        raise directory.IncompleteFetchError(
            f"these pages only failed: {', '.join(page_numbers)}"
        )


@_register_command("init", ["--warehouse"], ["--adopt-logs", "--adopt-users"])
def _init(run: Run) -> None:
    """Create the logs and users tables if they do not exist."""
    run.warehouse.logs.create_if_absent(run.options.adopt_logs)
    run.warehouse.users.create_if_absent(run.options.adopt_users)


@_register_command(
    "refresh", _SCHEDULED_JOB_OPTIONS, ["--end", *_LOAD_OPTIONS, *_REPORT_OPTIONS]
)
def _refresh(run: Run) -> None:
    """Rebuild the log from a date window's human changes, refresh users and write the report."""
    inputs = run.warehouse, run.log_pages(), run.user_pages(), run.window
    run.deliver(
        label_report(runs.refresh_and_report(*inputs, run.funnel, run.options.strict))
    )


@_register_command(
    "nightly", _SCHEDULED_JOB_OPTIONS, ["--end", *_LOAD_OPTIONS, *_REPORT_OPTIONS]
)
def _nightly(run: Run) -> None:
    """Sync users, load and attribute both feeds for a date window, and report on the full log."""
    inputs = run.warehouse, run.log_pages(), run.user_pages(), run.window
    run.deliver(
        label_report(
            runs.daily_load_and_report(*inputs, run.funnel, run.options.strict)
        )
    )


@_register_command(
    "report", ["--warehouse"], [*_DATE_OPTIONS, "--labels", *_REPORT_OPTIONS]
)
def _report(run: Run) -> None:
    """Write the agent report for a date window or the full log, without loading new data."""
    labels = run.options.labels
    report = runs.write_report(run.warehouse, run.funnel, run.window, labels)
    run.deliver(label_report(report, labels))


@_register_command("shared-revenue", ["--warehouse"], ["--labels", *_REPORT_OPTIONS])
def _shared_revenue(run: Run) -> None:
    """Write a report splitting each sale's revenue among all agents who talked to the customer."""
    write_shared_revenue(run.warehouse, run.funnel, run.options.labels)
    run.deliver(run.warehouse.open("shared_revenue").read())


@_register_command("sync-users", ["--warehouse", _USER_SOURCE_OPTIONS], _LOAD_OPTIONS)
def _sync_users(run: Run) -> None:
    """Upsert the unbanned users."""
    users.sync_users(run.warehouse, run.user_records(), run.options.strict)


@_register_command(
    "load-human",
    ["--warehouse", _ENTRY_SOURCE_OPTIONS, "--start"],
    ["--end", *_LOAD_OPTIONS],
)
def _load_human(run: Run) -> None:
    """Upsert human status changes for a date window, without attribution."""
    logs.load_user_changes(run.warehouse, run.entries(), run.window, run.options.strict)


@_register_command(
    "load-automation",
    ["--warehouse", _ENTRY_SOURCE_OPTIONS, "--start"],
    ["--end", *_LOAD_OPTIONS],
)
def _load_automation(run: Run) -> None:
    """Upsert automated status changes for a date window, then run attribution on that window."""
    logs.load_trigger_changes(
        run.warehouse, run.entries(), run.window, run.options.strict
    )


@_register_command(
    "rebuild",
    ["--warehouse", _ENTRY_SOURCE_OPTIONS, "--start"],
    ["--end", *_LOAD_OPTIONS],
)
def _rebuild(run: Run) -> None:
    """Overwrite the full log with a date window's human status changes, with attribution."""
    logs.rebuild_logs(run.warehouse, run.entries(), run.window, run.options.strict)


@_register_command(
    "backfill", ["--warehouse", _ENTRY_SOURCE_OPTIONS], [*_DATE_OPTIONS, *_LOAD_OPTIONS]
)
def _backfill(run: Run) -> None:
    """Upsert both feeds with attribution, for a date window or all dates."""
    logs.backfill_logs(run.warehouse, run.entries(), run.window, run.options.strict)


@_register_command("reattribute", ["--warehouse"], _DATE_OPTIONS)
def _reattribute(run: Run) -> None:
    """Attribute stored rows to their responsible users, for a date window or all dates."""
    logs.reattribute_logs(run.warehouse, run.window)


@_register_command("archive", ["--warehouse", "--cutoff"], ["--settings"])
def _archive(run: Run) -> None:
    """Move orders finished before the cutoff date from the log to the archive table."""
    archive.archive_finished_orders(run.warehouse, run.options.cutoff, run.funnel)


@_register_command("reassign", ["--warehouse", "--user-records"], _REPORT_OPTIONS)
def _reassign(run: Run) -> None:
    """Write proposed reassignments for pending leads assigned to banned users."""
    reassignments = reassign_stranded_leads(
        run.warehouse.read_logs(), run.user_records(), run.funnel
    )
    run.deliver(run.warehouse.publish("reassignments", reassignments))


@_register_command("daily-kpis", ["--warehouse"], [*_DATE_OPTIONS, *_REPORT_OPTIONS])
def _daily_kpis(run: Run) -> None:
    """Recompute the daily KPI table for a date window or all dates."""
    run.deliver(daily.write_daily_kpis(run.warehouse, run.funnel, run.window))


@_register_command(
    "restate",
    ["--warehouse", _ENTRY_SOURCE_OPTIONS],
    ["--page-format", *_REPORT_OPTIONS],
)
def _restate(run: Run) -> None:
    """Merge entries into the log and the daily totals, and list the changed agent-day rows."""
    run.deliver(daily.update_daily_totals(run.warehouse, run.entries(), run.funnel))


@_register_command("decode", ["--warehouse", "--log-pages"], ["--page-format"])
def _decode(run: Run) -> None:
    """Decode landed responses into the entries table, including both order snapshots."""
    decoding.decode_log_pages(run.warehouse, run.landed_log_pages())


@_register_command("screen", ["--warehouse", _ENTRY_SOURCE_OPTIONS], _LOAD_OPTIONS)
def _quarantine_invalid(run: Run) -> None:
    """Quarantine failed pages and malformed entries without loading anything."""
    decoding.quarantine_entries(run.warehouse, run.entries(), run.options.strict)


@_register_command(
    "page",
    [_ENTRY_SOURCE_OPTIONS, "--start"],
    [*_PAGINATION_OPTIONS, "--end", "--page-format", *_OUTPUT_OPTIONS],
)
def _page(run: Run) -> None:
    """Show one page of human order updates for a date window, oldest first."""
    options = run.options
    run.deliver(
        paging.feed_page(run.entries(), run.window, options.page, options.page_size)
    )


@_register_command("export-feed", ["--feed", "--out"], ["--page-size"])
def _export_feed(run: Run) -> None:
    """Write the feed's order updates as sorted JSON pages, one folder per performer type."""
    paging.export_sorted_feed(run.entries(), run.options.out, run.options.page_size)


@_register_command(
    "stream", ["job", "--warehouse", "--data"], [*_STREAMING_OPTIONS, *_REPORT_OPTIONS]
)
def _stream(run: Run) -> None:
    """Run a streaming job on the files that have landed since its last run."""
    job = STREAM_JOBS[run.options.job](run.warehouse, run.funnel)
    run.deliver(job.run(run.stream(job.reads), run.options.every))


@_register_command(
    "analyse", ["analysis", "--warehouse"], [*_DATE_OPTIONS, *_REPORT_OPTIONS]
)
def _analyse(run: Run) -> None:
    """Run an analysis on a date window or the full log and save it to a table of the same name."""
    run.deliver(
        publish_analysis(run.options.analysis, run.warehouse, run.funnel, run.window)
    )


@_register_command("forecast", ["--warehouse", "--start"], _REPORT_OPTIONS)
def _forecast(run: Run) -> None:
    """Forecast the accepted orders per department and hour for the week that begins at --start."""
    tables = run.warehouse.read_logs(), run.warehouse.read_users()
    forecast_df = forecast.workload_forecast(*tables, run.window.start, run.funnel)
    run.deliver(run.warehouse.publish("workload_forecast", forecast_df))


@_register_command(
    "staffing",
    ["--warehouse", "--start"],
    ["--answer-share", "--answer-seconds", *_REPORT_OPTIONS],
)
def _staffing(run: Run) -> None:
    """Plan staffing levels per department and hour for the week that begins at --start."""
    try:
        target = staffing.ServiceTarget(
            run.options.answer_share, run.options.answer_seconds
        )
    except ValueError as error:
        raise UsageError(error) from error
    tables = run.warehouse.read_logs(), run.warehouse.read_users()
    plan = staffing.staffing_plan(*tables, run.window.start, run.funnel, target)
    run.deliver(run.warehouse.publish("staffing_plan", plan))


@_register_command(
    "train", ["subject", "--warehouse", "--model"], [*_DATE_OPTIONS, "--settings"]
)
def _train(run: Run) -> None:
    """Train and save a lead or shipment outcome model, using a date window or all dates."""
    outcomes.train(_build_model_examples(run)).save(run.options.model)


@_register_command(
    "score", ["subject", "--warehouse", "--model"], [*_DATE_OPTIONS, *_REPORT_OPTIONS]
)
def _score(run: Run) -> None:
    """Score leads or shipments with a saved model, for a date window or all dates."""
    run.deliver(
        outcomes.score(
            _build_model_examples(run), PipelineModel.load(run.options.model)
        )
    )


@_register_command("show", ["table", "--warehouse"], _OUTPUT_OPTIONS)
def _show(run: Run) -> None:
    """Show a warehouse table, or export it as plain files."""
    table = run.warehouse.open(run.options.table)
    run.deliver(
        run.warehouse.read_logs() if table is run.warehouse.logs else table.read()
    )


@_register_command("tidy", ["table", "--warehouse"])
def _list_stale_folders(run: Run) -> None:
    """Print the folders that a table no longer uses."""
    for folder in run.warehouse.open(run.options.table).unused_folders():
        print(folder)


@_register_command("query", ["query", "--data"], [*_DATE_OPTIONS, *_REPORT_OPTIONS])
def _query(run: Run) -> None:
    """Run a named query on a data folder. Model and archive queries use --start as the cutoff."""
    query = QUERIES[run.options.query]
    param_names = inspect.signature(query).parameters.keys()
    kwargs = {"funnel": run.funnel}
    if run.window is not None:
        date_kwargs = {"window": run.window, "cutoff": run.window.start}
        if param_names.isdisjoint(date_kwargs):
            raise UsageError(f"{run.options.query} takes no dates")
        kwargs |= date_kwargs
    supported_kwargs = {
        name: value for name, value in kwargs.items() if name in param_names
    }
    run.deliver(query(run.spark, run.options.data, **supported_kwargs))


@_register_command("list")
def _list_queries(_: Run) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query)}")


def _build_model_examples(run: Run) -> DataFrame:
    examples = outcomes.EXAMPLE_BUILDERS[run.options.subject](
        run.warehouse.read_logs(), run.funnel
    )
    if run.window is not None:
        examples = examples.filter(in_update_window(col("at"), run.window))
    return materialize(examples, "examples")
