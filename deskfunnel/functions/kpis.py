"""KPI expressions, split into additive aggregates and derived metrics.

*Additive aggregates* are counts and sums over log rows. They can be rolled up, so weekly,
department and running totals come from small pre-aggregated rows. Ratios and unit conversions
are derived from the aggregate columns last, so rounded values are never summed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from deskfunnel.config import Funnel
from deskfunnel.functions.arithmetic import (
    conditional_value,
    percentage,
    round_ratio,
    to_major_units,
    whole_minutes,
)
from deskfunnel.functions.moves import (
    enters_status,
    is_acceptance,
    is_approval,
    touches_category,
)

# Aggregates used by most summaries: transitions, accepted leads, approvals and approved value.
SALES_AGGREGATES = ("transitions", "total_orders", "approved", "approved_total")


def kpi_aggregates(funnel: Funnel, *names: str) -> list[Column]:
    """Return the named aggregates over log rows, or all aggregates if no names are given.

    `approved_total` is in minor units. It is null only when every row in the group is an
    approval with a null cart total.
    """
    approval = is_approval(funnel)
    aggregates = {
        "transitions": count("*"),
        "total_orders": count_if(is_acceptance(funnel)),
        "approved": count_if(approval),
        "rejected": count_if(enters_status(funnel.rejected)),
        "trash": count_if(enters_status(funnel.trash)),
        "shipped": count_if(enters_status(funnel.shipped)),
        "bought": count_if(enters_status(funnel.bought)),
        "cross_sell_count": count_if(touches_category(funnel.addon_category)),
        "approved_total": F.sum(conditional_value(approval, col("cart_total"))),
        "talk_seconds": F.sum("duration"),
    }
    return [aggregates[name].alias(name) for name in names or aggregates]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def approval_pct() -> Column:
    """Return approvals per 100 accepted leads; may exceed 100, as these are separate events."""
    return percentage(col("approved"), col("total_orders")).alias("approval_pct")


def buyout_pct() -> Column:
    """Return purchases per 100 shipments; may exceed 100, as these are separate events."""
    return percentage(col("bought"), col("shipped")).alias("buyout_pct")


def approved_revenue(funnel: Funnel, *, keep_unknown: bool = False) -> Column:
    """Return approved revenue in major currency units.

    With `keep_unknown`, a group containing only approvals with null totals returns null, not 0.
    """
    return to_major_units(_approved_total(keep_unknown), funnel).alias(
        "approved_revenue"
    )


def avg_check(funnel: Funnel, *, keep_unknown: bool = False) -> Column:
    """Return the average order value: approved revenue per approval."""
    return per_approval(_approved_total(keep_unknown), funnel).alias("avg_check")


def per_approval(amount: Column, funnel: Funnel) -> Column:
    """Convert a minor-unit amount to major units per approval, rounded to two decimal places."""
    return round_ratio(amount, col("approved") * funnel.money_divisor)


def talk_minutes(funnel: Funnel) -> Column:
    """Return talk time truncated to whole minutes, or null if no row has a duration."""
    return whole_minutes(col("talk_seconds"), funnel).alias("talk_minutes")


def sales_metrics(funnel: Funnel) -> list[Column]:
    """Return the report columns for `SALES_AGGREGATES`, with revenue in major units."""
    counts = [col(name) for name in ("transitions", "total_orders", "approved")]
    return [*counts, approved_revenue(funnel)]


def agent_kpis(funnel: Funnel) -> list[Column]:
    """Return the ten agent KPIs in report column order."""
    return [
        col("total_orders"),
        col("approved"),
        approval_pct(),
        col("rejected"),
        col("trash"),
        col("cross_sell_count"),
        avg_check(funnel, keep_unknown=True),
        approved_revenue(funnel, keep_unknown=True),
        buyout_pct(),
        talk_minutes(funnel),
    ]


def _approved_total(keep_unknown: bool) -> Column:
    total = col("approved_total")
    return total if keep_unknown else coalesce(total, lit(0.0))
