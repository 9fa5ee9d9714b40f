"""Daily agent KPI tables, kept in sync with corrections to the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from deskfunnel.config import BOTH_FEEDS, DEFAULT_FUNNEL, DateWindow, Funnel
from deskfunnel.functions.kpis import (
    SALES_AGGREGATES,
    agent_kpis,
    sales_metrics,
    kpi_aggregates,
)
from deskfunnel.functions.moves import log_date
from deskfunnel.operators.entries import reattribute
from deskfunnel.operators.report import group_by_agent
from deskfunnel.plans.loading.logs import stage_latest_changes
from deskfunnel.schemas import DATE, DOUBLE, LONG, build_struct
from deskfunnel.sources.manifests import TableSpec
from deskfunnel.sources.scratch import materialize
from deskfunnel.sources.tables import Table
from deskfunnel.sources.warehouse import Warehouse

_AGENT_DAY_KEY = ("log_date", "user_id")

DAILY_TOTALS = TableSpec(
    "daily_totals",
    build_struct(
        log_date=DATE,
        user_id=LONG,
        transitions=LONG,
        total_orders=LONG,
        approved=LONG,
        approved_revenue=DOUBLE,
    ),
    _AGENT_DAY_KEY,
    dated_by="log_date",
)


def write_daily_kpis(
    warehouse: Warehouse,
    funnel: Funnel = DEFAULT_FUNNEL,
    window: DateWindow | None = None,
) -> DataFrame:
    """Write the ten KPIs per agent and day to the `daily_kpis` table and return its contents.

    If a window is given, only its date partitions are read from the log and overwritten.
    """
    aggregates = group_by_agent(warehouse.read_logs(window), funnel, log_date())
    kpis = aggregates.select(*_AGENT_DAY_KEY, *agent_kpis(funnel))
    spec = TableSpec(
        "daily_kpis", kpis.schema.toNullable(), _AGENT_DAY_KEY, dated_by="log_date"
    )
    table = warehouse.table(spec)
    if window is None:
        table.replace(kpis)
    else:
        table.create_if_absent().replace_partitions(kpis, window.days())
    return table.read()


def daily_totals(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Aggregate transitions, accepted leads, approvals and revenue per agent and day."""
    return group_by_agent(logs, funnel, log_date()).select(
        *_AGENT_DAY_KEY, *sales_metrics(funnel)
    )


def update_daily_totals(
    warehouse: Warehouse, entries: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Upsert new, late and corrected entries into the log and update the `daily_totals` table.

    Returns the updated totals for each agent-day that gains or loses a row. Totals are recomputed
    rather than incremented, so the update is idempotent. Other days are recomputed only if
    another job has changed them in the log since the last run.
    """
    logs = warehouse.logs
    totals = warehouse.table(DAILY_TOTALS)
    _refresh_stale_totals(totals, logs, funnel)
    with stage_latest_changes(warehouse, entries, BOTH_FEEDS) as transitions:
        batch = reattribute(transitions)
        days = logs.touched_by(batch)
        restated = materialize(
            _recompute_affected_totals(logs.read(days), batch, funnel), "restated"
        )
        logs.merge(batch, touched=days)
        is_empty = col("transitions") == 0
        totals.merge(
            restated.filter(~is_empty), restated.filter(is_empty), days, logs.version
        )
    return restated


def _refresh_stale_totals(totals: Table, logs: Table, funnel: Funnel) -> None:
    """Recompute the days that changed since the log version checkpointed in the totals table."""
    stale_days = (
        None if totals.progress is None else logs.changed_since(totals.progress)
    )
    if stale_days is None:
        totals.replace(daily_totals(logs.read(), funnel), progress=logs.version)
    elif stale_days:
        totals.replace_partitions(
            daily_totals(logs.read(stale_days), funnel), stale_days, logs.version
        )


def _recompute_affected_totals(
    logs: DataFrame, batch: DataFrame, funnel: Funnel
) -> DataFrame:
    change_type = col("fate")
    stored = logs.join(batch.select("id", lit("replaced").alias("fate")), "id", "left")
    incoming = batch.select(*logs.columns, lit("added").alias("fate"))
    by_change_type = (
        stored.fillna({"fate": "kept"})
        .unionByName(incoming)
        .groupBy(log_date(), "user_id", "fate")
        .agg(*kpi_aggregates(funnel, *SALES_AGGREGATES))
    )

    def sum_excluding(excluded_type: str, col_name: str) -> Column:
        return F.sum(when(change_type != excluded_type, col(col_name)).otherwise(0))

    totals = by_change_type.groupBy(*_AGENT_DAY_KEY).agg(
        bool_or(change_type != "kept").alias("touched"),
        sum_excluding("added", "transitions").alias("transitions_before"),
        *[sum_excluding("replaced", name).alias(name) for name in SALES_AGGREGATES],
    )
    return totals.filter("touched").select(
        *_AGENT_DAY_KEY, "transitions_before", *sales_metrics(funnel)
    )
