"""One-week forecast of accepted orders per department and hour.

    forecast = department's baseline daily volume x weekday factor x department's hourly share

Weekday factors are company-wide and include recent growth. A department's hourly shares are
smoothed towards the company's until it has enough history of its own. All history is used, with
weights that decay exponentially by week.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    floor,
    get,
    lit,
    make_dt_interval,
    posexplode,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.moves import is_acceptance
from deskfunnel.functions.times import timestamp_literal
from deskfunnel.operators.keyed import join_null_safe
from deskfunnel.operators.users import join_users
from deskfunnel.sources.scratch import materialize

_WEEKLY_DECAY = 0.7
# Weight of the company-wide prior, in orders, when smoothing a department's hourly shares.
_PRIOR_ORDERS = 50
# Week-over-week growth is clipped to this range, as more extreme estimates are unreliable.
_GROWTH_LIMITS = (0.85, 1.15)


def workload_forecast(
    logs: DataFrame, users: DataFrame, origin: date, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Forecast accepted orders for each of the 168 hours from `origin`, using only earlier rows.

    `actual` holds the observed count for each hour, so an origin in the past gives a backtest.
    """
    counts = materialize(
        _count_hourly_acceptances(logs, users, origin, funnel), "acceptances"
    )
    history = counts.filter(col("day") < 0)
    # Safe to collect: one row per calendar day, regardless of log size.
    daily_counts = dict(history.groupBy("day").sum("actual").collect())
    age_weeks = floor((max(daily_counts, default=0) - col("day")) / 7)
    weighted_count = F.sum(col("actual") * F.pow(lit(_WEEKLY_DECAY), age_weeks)).alias(
        "seen"
    )
    hourly_volume = dict(history.groupBy("hour").agg(weighted_count).collect())
    company_volume = sum(hourly_volume.values()) or 1.0
    company_shares = [
        hourly_volume.get(hour, 0.0) / company_volume for hour in range(24)
    ]
    day_factors = (_forecast_daily_volume(daily_counts) / company_volume).tolist()

    departments = history.select("role_name").distinct()
    hour_grid = departments.withColumn("hour", explode(lit(list(range(24)))))
    observed = history.groupBy("role_name", "hour").agg(weighted_count)
    total = F.sum("seen").over(Window.partitionBy("role_name"))
    prior = _PRIOR_ORDERS * get(lit(company_shares), "hour")
    profile = join_null_safe(hour_grid, observed, ["role_name", "hour"], "left").fillna(
        {"seen": 0}
    )
    profile = profile.withColumn(
        "usual", total * (col("seen") + prior) / (total + _PRIOR_ORDERS)
    )

    horizon = profile.select("*", posexplode(lit(day_factors)).alias("day", "factor"))
    return join_null_safe(horizon, counts, ["role_name", "day", "hour"], "left").select(
        "role_name",
        (timestamp_literal(origin) + make_dt_interval("day", "hour")).alias(
            "hour_start"
        ),
        coalesce("actual", lit(0)).alias("actual"),
        (col("usual") * col("factor")).alias("forecast"),
    )


def _count_hourly_acceptances(
    logs: DataFrame, users: DataFrame, origin: date, funnel: Funnel
) -> DataFrame:
    """Count acceptances per department, `day` offset from the origin, and `hour` of the day."""
    created_at = col("created_at")
    accepted = logs.filter(
        is_acceptance(funnel)
        & (created_at < timestamp_literal(origin + timedelta(weeks=1)))
    )
    day_offset = datediff(
        created_at.cast("date"), timestamp_literal(origin).cast("date")
    ).alias("day")
    agent_hours = accepted.groupBy(
        "user_id", day_offset, F.hour(created_at).alias("hour")
    ).count()
    by_department = join_users(agent_hours, users).groupBy("role_name", "day", "hour")
    return by_department.agg(F.sum("count").alias("actual"))


def _forecast_daily_volume(daily_counts: dict[int, int]) -> np.ndarray:
    """Forecast company-wide volume for each of the next seven days from historical daily counts."""
    if not daily_counts:
        return np.zeros(7)
    # Days outside the log's date range are treated as missing, not as zero volume.
    days = np.arange(max(daily_counts), min(daily_counts) - 1, -1)
    volumes = np.array([daily_counts.get(day, 0) for day in days.tolist()])
    growth = np.clip(volumes[:7].sum() / max(volumes[7:14].sum(), 1), *_GROWTH_LIMITS)
    growth = growth if len(days) >= 14 else 1.0

    age_weeks = np.arange(len(days)) // 7
    projected = np.bincount(
        days % 7, growth * volumes * (growth * _WEEKLY_DECAY) ** age_weeks, 7
    )
    weight_sums = np.bincount(days % 7, _WEEKLY_DECAY**age_weeks, 7)
    daily_mean = np.full(7, projected.sum() / weight_sums.sum())
    return np.divide(projected, weight_sums, out=daily_mean, where=weight_sums > 0)
