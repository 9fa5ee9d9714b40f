"""Entry points that run reports against a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.plans.reports import agents, attribution, call_load, daily, departments
from deskfunnel.plans.reports.shared_revenue import write_shared_revenue
from deskfunnel.sources import inputs
from deskfunnel.sources.warehouse import Warehouse


def agent_daily_kpis(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Write the ten agent KPIs for every day of the log."""
    return daily.write_daily_kpis(Warehouse.temporary(spark, data_dir), funnel)


def update_daily_kpis(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Update daily agent totals from the audit feed and return the restated totals."""
    entries = inputs.read_feed_entries(spark, data_dir)
    return daily.update_daily_totals(
        Warehouse.temporary(spark, data_dir), entries, funnel
    )


def agent_rolling_week(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compare each agent's trailing seven days with the previous seven days."""
    return agents.agent_rolling_week(inputs.stored_logs(spark, data_dir), funnel)


def avg_check_first_row(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compare each agent's average order value with the legacy metric based on one row's total."""
    return agents.avg_check_first_row(inputs.stored_logs(spark, data_dir), funnel)


def agent_approval_lift(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compare each agent's approvals with the number expected for their product mix."""
    return agents.agent_approval_lift(inputs.stored_logs(spark, data_dir), funnel)


def approx_agent_quantiles(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Estimate quantiles of call duration and approved order value for each agent."""
    return agents.approx_agent_quantiles(inputs.stored_logs(spark, data_dir), funnel)


def call_review_sample(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of three calls per agent and outcome."""
    return agents.call_review_sample(
        inputs.stored_logs(spark, data_dir), funnel, seed=seed
    )


def department_rollup(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute funnel KPIs per agent, with department subtotals and a company total."""
    logs = inputs.stored_logs(spark, data_dir)
    users = inputs.stored_users(spark, data_dir)
    return departments.department_rollup(logs, users, funnel)


def department_kpis_as_of(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute KPIs by the department each agent belonged to at event time."""
    logs = inputs.stored_logs(spark, data_dir)
    user_records = inputs.read_exported_users(spark, data_dir)
    return departments.department_kpis_as_of(logs, user_records, funnel)


def top_agents(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return the top three agents by approved revenue per department and week."""
    logs = inputs.stored_logs(spark, data_dir)
    users = inputs.stored_users(spark, data_dir)
    return departments.top_agents(logs, users, funnel)


def approx_orders_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's distinct order count per day, per week and overall."""
    logs = inputs.stored_logs(spark, data_dir)
    users = inputs.stored_users(spark, data_dir)
    return departments.approx_orders_touched(logs, users)


def human_vs_automation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare human and automated volumes for each type of status change."""
    return attribution.human_vs_automation(inputs.read_feed_entries(spark, data_dir))


def credit_shift(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Show how reattribution to the responsible user affects agents' transitions and revenue."""
    return attribution.credit_shift(inputs.read_feed_entries(spark, data_dir), funnel)


def hourly_call_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly talk time and peak concurrent calls, for planning shifts and phone lines."""
    return call_load.hourly_call_load(inputs.stored_logs(spark, data_dir))


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare talk time with wall-clock call time per agent and day to detect shared logins."""
    return call_load.overlapping_calls(inputs.stored_logs(spark, data_dir))


def shared_revenue_report(
    spark: SparkSession,
    data_dir: str,
    funnel: Funnel = DEFAULT_FUNNEL,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Write each agent's own sales and talk-time-weighted share of sales they contributed to."""
    return write_shared_revenue(Warehouse.temporary(spark, data_dir), funnel, labels)
