"""Agent segmentation and anomaly detection on daily agent activity."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.kpis import sum_columns, kpi_aggregates
from deskfunnel.functions.moves import is_approval, log_date
from deskfunnel.operators.keyed import join_null_safe
from deskfunnel.operators.report import group_by_agent
from deskfunnel.operators.users import join_users
from deskfunnel.sources.scratch import materialize

# An approval with less talk time than this cannot have involved a real conversation.
MIN_VALID_CALL_SECONDS = 10
# Weight of the company-wide prior, in cases, when smoothing a department's rate.
_PRIOR_CASES = 200
# A single k-means run can waste clusters on a few outliers, so keep the best of several runs.
_CLUSTERING_ATTEMPTS = 3


@dataclass(frozen=True)
class _AnomalySignal:
    """The numerator (`hits`) and denominator (`cases`) columns of a suspicious event's rate."""

    hits: str
    cases: str


_ANOMALY_SIGNALS = {
    "status_loops": _AnomalySignal("repeated_moves", "transitions"),
    "silent_approvals": _AnomalySignal("silent_approvals", "approved"),
    "approval_spike": _AnomalySignal("approved", "decisions"),
    "lead_dumping": _AnomalySignal("trash", "decisions"),
}


def agent_segments(
    logs: DataFrame,
    funnel: Funnel = DEFAULT_FUNNEL,
    segments: int = 4,
    min_moves: int = 20,
) -> DataFrame:
    """Cluster agents with at least `min_moves` transitions by k-means on standardized features."""
    transitions = col("transitions")
    features = {
        "approval_share": col("approved") / transitions,
        "rejection_share": col("rejected") / transitions,
        "addon_share": col("cross_sell_count") / transitions,
        "mean_seconds": coalesce("talk_seconds", lit(0)) / transitions,
    }
    active = group_by_agent(logs.dropna(subset="user_id"), funnel).filter(
        transitions >= min_moves
    )
    agents = materialize(
        active.withColumns(features).select("user_id", *features), "agents"
    )

    stats = agents.agg(
        *[array(avg(name), stddev_pop(name)) for name in features]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled_features:
        return agents.withColumn("segment", lit(0))
    features_df = agents.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(k=segments, predictionCol="segment", maxIter=100, tol=1e-2)
    models = [
        kmeans.setSeed(seed).fit(features_df) for seed in range(_CLUSTERING_ATTEMPTS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def unusual_agent_days(
    logs: DataFrame,
    users: DataFrame,
    funnel: Funnel = DEFAULT_FUNNEL,
    threshold: float = 4.0,
) -> DataFrame:
    """Compute an anomaly score per agent and day against the department's baseline.

    The signals are repeated transitions on the same order, approvals without talk time, and an
    excessive share of approved or trashed leads among the day's decisions. Each department's
    baseline rates are estimated from the log. `score` is the approximate number of standard
    deviations by which the strongest signal exceeds its baseline. Days at or above `threshold` are
    flagged, with that signal as the `reason`.
    """
    count_cols = list(
        dict.fromkeys(n for s in _ANOMALY_SIGNALS.values() for n in (s.cases, s.hits))
    )
    agent_days = materialize(
        join_users(_aggregate_by_agent_day(logs, funnel), users), "agent-days"
    )
    department_totals = materialize(
        agent_days.groupBy("role_name").agg(*sum_columns(*count_cols)), "norms"
    )
    company_totals = department_totals.agg(*sum_columns(*count_cols)).fillna(0).first()

    def baseline_rate(signal: _AnomalySignal) -> Column:
        prior = (company_totals[signal.hits] + 1) / (company_totals[signal.cases] + 2)
        return (col(signal.hits) + _PRIOR_CASES * prior) / (
            col(signal.cases) + _PRIOR_CASES
        )

    rates = [
        baseline_rate(signal).alias(name) for name, signal in _ANOMALY_SIGNALS.items()
    ]
    baselines = department_totals.select("role_name", struct(*rates).alias("normal"))
    signal_scores = [
        struct(
            _excess_deviance_score(signal, col("normal")[name]).alias("score"),
            lit(name).alias("reason"),
        )
        for name, signal in _ANOMALY_SIGNALS.items()
    ]
    scored = join_null_safe(agent_days, baselines, ["role_name"]).withColumn(
        "top", greatest(*signal_scores)
    )
    is_flagged = col("top.score") >= threshold
    return scored.select(
        "user_id",
        "log_date",
        "role_name",
        "first_name",
        "last_name",
        *count_cols,
        "top.score",
        is_flagged.alias("is_flagged"),
        when(is_flagged, col("top.reason")).alias("reason"),
    )


def _aggregate_by_agent_day(logs: DataFrame, funnel: Funnel) -> DataFrame:
    is_silent = is_approval(funnel) & (
        coalesce("duration", lit(0)) < MIN_VALID_CALL_SECONDS
    )
    kpi_names = ("transitions", "approved", "rejected", "trash")
    transition_counts = (
        logs.dropna(subset=["user_id", "created_at"])
        .groupBy("user_id", log_date(), "order_id", "old_status_id", "new_status_id")
        .agg(
            *kpi_aggregates(funnel, *kpi_names),
            count_if(is_silent).alias("silent_approvals"),
        )
    )
    repeat_count = when(col("order_id").isNotNull(), col("transitions") - 1).otherwise(
        0
    )
    return transition_counts.groupBy("user_id", "log_date").agg(
        *sum_columns(*kpi_names, "silent_approvals"),
        F.sum(col("approved") + col("rejected") + col("trash")).alias("decisions"),
        F.sum(repeat_count).alias("repeated_moves"),
    )


def _excess_deviance_score(signal: _AnomalySignal, rate: Column) -> Column:
    """Return the square root of the binomial deviance if hits exceed the expected count, else 0."""
    hits = col(signal.hits)
    cases = col(signal.cases)

    def deviance_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(try_divide(observed, expected))
        ).otherwise(0)

    deviance = 2 * (
        deviance_term(hits, cases * rate)
        + deviance_term(cases - hits, cases * (1 - rate))
    )
    return when(hits > cases * rate, sqrt(F.abs(deviance))).otherwise(0.0)
