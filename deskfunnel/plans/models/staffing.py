"""Hourly staffing requirements for the coming week, based on the Erlang C queueing model."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count_if,
    exp,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.moves import is_acceptance
from deskfunnel.functions.times import timestamp_literal
from deskfunnel.operators.keyed import join_null_safe
from deskfunnel.operators.users import join_users
from deskfunnel.plans.models.forecast import workload_forecast


@dataclass(frozen=True)
class ServiceTarget:
    """Service level target: the `share` of calls that must be answered within `seconds`."""

    share: float = 0.8
    seconds: float = 20.0

    def __post_init__(self) -> None:
        if not 0 < self.share < 1 or self.seconds < 0:
            raise ValueError(
                "the share must lie between 0 and 1, and the seconds not be negative"
            )


def staffing_plan(
    logs: DataFrame,
    users: DataFrame,
    origin: date,
    funnel: Funnel = DEFAULT_FUNNEL,
    target: ServiceTarget = ServiceTarget(),
) -> DataFrame:
    """Return the minimum agent count that meets the target, per department and hour.

    The plan covers the week starting at `origin` and uses only earlier rows. The offered load is
    the forecast of accepted orders times the department's average talk time per order.
    """
    history = logs.filter(col("created_at") < timestamp_literal(origin))
    talk_time = F.sum(greatest("duration", lit(0.0))).alias("talk")
    agent_totals = history.groupBy("user_id").agg(
        talk_time, count_if(is_acceptance(funnel)).alias("orders")
    )
    seconds_per_order = try_divide(F.sum("talk"), F.sum("orders")).alias(
        "seconds_per_order"
    )
    departments = (
        join_users(agent_totals, users).groupBy("role_name").agg(seconds_per_order)
    )

    workload = workload_forecast(history, users, origin, funnel).drop("actual")
    workload = join_null_safe(workload, departments, ["role_name"])
    handle_time = col("seconds_per_order")
    staffing = _min_required_agents(
        col("forecast") * handle_time / 3600, handle_time, target
    )
    return workload.select("*", inline(array(staffing)))


def _min_required_agents(
    load: Column, handle_time: Column, target: ServiceTarget
) -> Column:
    """Return `agents_needed` and `service_level`, adding agents until the target is met."""

    def make_state(agents: Column, level: Column, p_blocked: Column) -> Column:
        return struct(
            agents.alias("agents_needed"),
            level.alias("service_level"),
            p_blocked.alias("blocked"),
        )

    def add_agent(acc: Column, agents: Column) -> Column:
        # Use the Erlang B recurrence, then derive the Erlang C probability of waiting from it.
        p_blocked = load * acc["blocked"] / (agents + load * acc["blocked"])
        p_wait = agents * p_blocked / (agents - load * (1 - p_blocked))
        level = 1 - p_wait * exp((load - agents) * target.seconds / handle_time)
        next_state = make_state(
            agents, when(agents > load, level).otherwise(0.0), p_blocked
        )
        return when(acc["service_level"] >= target.share, acc).otherwise(next_state)

    # Search within ten standard deviations of the load: the recurrence converges over that
    # distance regardless of its initial value, and the solution lies in the same range.
    radius = 10 * sqrt(load) + 20
    candidates = sequence(greatest(floor(load - radius), lit(1)), ceil(load + radius))
    initial_state = make_state(
        lit(0).cast("long"), (load == 0).cast("double"), lit(1.0)
    )
    return aggregate(
        candidates, initial_state, add_agent, lambda acc: acc.dropFields("blocked")
    )
