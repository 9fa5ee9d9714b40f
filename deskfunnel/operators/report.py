"""The agent report: ten KPIs per agent, with names and departments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.kpis import agent_kpis, kpi_aggregates
from deskfunnel.operators.users import join_users

# Report columns in output order, mapped to the Russian headers used by the call centre.
REPORT_LABELS = {
    "role_name": "Отдел",
    "user_id": "ID Оператора",
    "first_name": "Имя",
    "last_name": "Фамилия",
    "total_orders": "Всего принято",
    "approved": "Апрув",
    "approval_pct": "Апрув %",
    "rejected": "Отказ",
    "trash": "Треш",
    "cross_sell_count": "Кроссы",
    "avg_check": "Ср.чек",
    "approved_revenue": "Сумма за период",
    "buyout_pct": "Выкуп %",
    "talk_minutes": "Время в разговоре",
}


def group_by_agent(
    logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL, *periods: Column
) -> DataFrame:
    """Compute all KPI aggregates per attributed `user_id` and, optionally, per period.

    Spark prunes aggregates the caller does not use, so their input columns are never read.
    """
    return logs.groupBy(*periods, "user_id").agg(*kpi_aggregates(funnel))


def build_report(
    logs: DataFrame, users: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Build one row per attributed user. Users missing from `users` have KPIs but no name."""
    agents = join_users(group_by_agent(logs, funnel), users)
    return agents.select(
        "role_name", "user_id", "first_name", "last_name", *agent_kpis(funnel)
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by accepted order count descending, breaking ties by user id."""
    return report.orderBy(desc("total_orders"), "user_id")


def label_report(report: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Rename the report columns to `labels` by position, or to the default display headers."""
    if labels is None:
        return report.withColumnsRenamed(REPORT_LABELS)
    if not len(labels) == len(set(map(str.lower, labels))) == len(report.columns):
        raise ValueError(
            f"give one distinct label for each of {', '.join(report.columns)}"
        )
    return report.toDF(*labels)
