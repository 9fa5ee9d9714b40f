"""Agent report steps: per-row flags and values, and each KPI with its inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions import arithmetic, carts, kpis, moves
from deskfunnel.operators import report, users
from deskfunnel.sources.inputs import stored_logs, stored_users


def leaves_statuses(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Flag log rows that move a lead out of the intake statuses."""
    return _select_per_log_row(
        spark, data_dir, is_acceptance=moves.is_acceptance(funnel)
    )


def is_transition(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Flag log rows that transition from a call status to approved."""
    return _select_per_log_row(spark, data_dir, is_approval=moves.is_approval(funnel))


def enters_status(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Flag log rows whose order enters the rejected, trash, shipped or bought stage."""
    stages = ("rejected", "trash", "shipped", "bought")
    flags = {
        f"is_{stage}": moves.enters_status(getattr(funnel, stage)) for stage in stages
    }
    return _select_per_log_row(spark, data_dir, **flags)


def id_list_contains(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Flag whether each log row's old and new carts contain the add-on category."""
    in_old_cart, in_new_cart = (
        carts.id_list_contains(col(column_name), funnel.addon_category)
        for column_name in ("old_category_id", "new_category_id")
    )
    return _select_per_log_row(
        spark, data_dir, in_old_cart=in_old_cart, in_new_cart=in_new_cart
    )


def touches_category(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Flag log rows that count as a cross-sell."""
    return _select_per_log_row(
        spark, data_dir, is_cross_sell=moves.touches_category(funnel.addon_category)
    )


def conditional_value(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return each log row's contribution to approved revenue, in minor currency units."""
    amount = arithmetic.conditional_value(moves.is_approval(funnel), col("cart_total"))
    return _select_per_log_row(spark, data_dir, approved_total=amount)


def to_major_units(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return each log row's cart total in major currency units."""
    cart_value = arithmetic.to_major_units(col("cart_total"), funnel)
    return _select_per_log_row(spark, data_dir, cart_value=cart_value)


def whole_minutes(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return each log row's talk time in completed minutes."""
    return _select_per_log_row(
        spark, data_dir, minutes=arithmetic.whole_minutes(col("duration"), funnel)
    )


def group_by_agent(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Aggregate the per-agent counts and sums from which all KPIs are derived."""
    return report.group_by_agent(stored_logs(spark, data_dir), funnel)


def join_users(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Left join the per-agent aggregates to the user directory."""
    return users.join_users(
        group_by_agent(spark, data_dir, funnel), stored_users(spark, data_dir)
    )


def agent_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department and names shown in the report for each attributed user id."""
    return join_users(spark, data_dir).select(
        "user_id", "role_name", "first_name", "last_name"
    )


def total_orders(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Count the leads that each agent moved out of the intake statuses."""
    return group_by_agent(spark, data_dir, funnel).select("user_id", "total_orders")


def approved(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Count each agent's approvals."""
    return group_by_agent(spark, data_dir, funnel).select("user_id", "approved")


def rejected(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Count each agent's rejections."""
    return group_by_agent(spark, data_dir, funnel).select("user_id", "rejected")


def trash(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Count the leads that each agent marked as trash."""
    return group_by_agent(spark, data_dir, funnel).select("user_id", "trash")


def cross_sell_count(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Count each agent's transitions of any type with the add-on in the old or new cart."""
    return group_by_agent(spark, data_dir, funnel).select("user_id", "cross_sell_count")


def safe_ratio(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return each agent's unrounded approvals per accepted lead, or 0 with no accepted leads."""
    rate = arithmetic.safe_ratio(col("approved"), col("total_orders"))
    return group_by_agent(spark, data_dir, funnel).select(
        "user_id", rate.alias("approval_rate")
    )


def round_ratio(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return each agent's approvals per accepted lead, rounded to two decimals."""
    rate = arithmetic.round_ratio(col("approved"), col("total_orders"))
    return group_by_agent(spark, data_dir, funnel).select(
        "user_id", rate.alias("approval_rate")
    )


def approval_pct(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return each agent's approval percentage with its numerator and denominator."""
    agent_totals = group_by_agent(spark, data_dir, funnel)
    return agent_totals.select(
        "user_id", "approved", "total_orders", kpis.approval_pct()
    )


def buyout_pct(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return each agent's buyout percentage with its numerator and denominator."""
    agent_totals = group_by_agent(spark, data_dir, funnel)
    return agent_totals.select("user_id", "bought", "shipped", kpis.buyout_pct())


def approved_revenue(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return each agent's approved revenue."""
    agent_totals = group_by_agent(spark, data_dir, funnel)
    return agent_totals.select(
        "user_id", kpis.approved_revenue(funnel, keep_unknown=True)
    )


def avg_check(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return each agent's average approved order value with the underlying sum and count."""
    average = kpis.avg_check(funnel, keep_unknown=True)
    agent_totals = group_by_agent(spark, data_dir, funnel)
    return agent_totals.select("user_id", "approved_total", "approved", average)


def talk_minutes(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return each agent's talk time in seconds and in completed minutes."""
    agent_totals = group_by_agent(spark, data_dir, funnel)
    return agent_totals.select("user_id", "talk_seconds", kpis.talk_minutes(funnel))


def sort_report(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return the agent report sorted by accepted orders, descending, without writing it."""
    tables = stored_logs(spark, data_dir), stored_users(spark, data_dir)
    return report.sort_report(report.build_report(*tables, funnel))


def label_report(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return the sorted agent report with columns renamed to their display labels."""
    return report.label_report(sort_report(spark, data_dir, funnel))


def _select_per_log_row(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return stored_logs(spark, data_dir).withColumns(columns).select("id", *columns)
