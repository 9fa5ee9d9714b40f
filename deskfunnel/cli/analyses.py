"""Analyses that depend only on the warehouse's logs and users tables."""

import inspect

from pyspark.sql import DataFrame

from deskfunnel.config import DateWindow, Funnel
from deskfunnel.plans.carts import categories, selling
from deskfunnel.plans.handovers import network
from deskfunnel.plans.models import behaviour, prices
from deskfunnel.plans.orders import buyout, leads, loops, milestones, routes, waiting
from deskfunnel.plans.quality import identities, statuses
from deskfunnel.plans.reports import agents, call_load, departments
from deskfunnel.sources.warehouse import Warehouse

_ANALYSIS_FUNCTIONS = (
    agents.agent_approval_lift,
    agents.agent_rolling_week,
    agents.approx_agent_quantiles,
    agents.avg_check_first_row,
    agents.call_review_sample,
    behaviour.agent_segments,
    behaviour.unusual_agent_days,
    buyout.buyout_curve,
    call_load.hourly_call_load,
    call_load.overlapping_calls,
    categories.cart_category_lines,
    categories.category_kpis,
    departments.approx_orders_touched,
    departments.department_rollup,
    departments.top_agents,
    identities.directory_gaps,
    leads.call_attempts,
    loops.status_loops,
    milestones.approver_buyout,
    milestones.cohort_funnel,
    milestones.order_summary,
    milestones.reopened_orders,
    network.handover_pairs,
    network.handover_rank,
    network.handover_teams,
    prices.category_price_model,
    routes.order_paths,
    routes.status_outcome_odds,
    routes.transition_matrix,
    selling.approx_frequent_carts,
    selling.cross_sell_rules,
    statuses.status_catalog,
    statuses.status_chain_breaks,
    waiting.daily_backlog,
    waiting.status_dwell_times,
)

ANALYSES = {function.__name__: function for function in _ANALYSIS_FUNCTIONS}


def publish_analysis(
    name: str, warehouse: Warehouse, funnel: Funnel, window: DateWindow | None = None
) -> DataFrame:
    """Run an analysis on a date window or the full log and publish the result as table `name`."""
    analysis = ANALYSES[name]
    inputs = {
        "logs": warehouse.read_logs(window),
        "users": warehouse.read_users(),
        "funnel": funnel,
    }
    param_names = inspect.signature(analysis).parameters.keys() & inputs
    return warehouse.publish(
        name, analysis(**{key: inputs[key] for key in param_names})
    )
