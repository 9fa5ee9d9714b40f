"""Entry points that train and apply the models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.plans.models import behaviour, forecast, outcomes, prices, staffing
from deskfunnel.sources import inputs
from deskfunnel.sources.scratch import new_scratch_path
from deskfunnel.sources.warehouse import Warehouse

# Default cutoffs: models train on the log before these dates and predict from them onwards.
SCORING_CUTOFF = date(2024, 9, 2)
FORECAST_CUTOFF = date(2024, 9, 5)


def lead_approval_model(
    spark: SparkSession,
    data_dir: str,
    funnel: Funnel = DEFAULT_FUNNEL,
    cutoff: date = SCORING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the lead approval model, then score leads on or after the cutoff."""
    examples = outcomes.lead_examples(inputs.stored_logs(spark, data_dir), funnel)
    scores = outcomes.train_and_score(
        examples, cutoff, model_path or new_scratch_path(spark, "model")
    )
    return scores.withColumnsRenamed({"at": "lead_at", "outcome": "was_approved"})


def buyout_model(
    spark: SparkSession,
    data_dir: str,
    funnel: Funnel = DEFAULT_FUNNEL,
    cutoff: date = SCORING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the buyout model, then score shipments on or after the cutoff."""
    examples = outcomes.shipment_examples(inputs.stored_logs(spark, data_dir), funnel)
    scores = outcomes.train_and_score(
        examples, cutoff, model_path or new_scratch_path(spark, "model")
    )
    return scores.withColumnsRenamed({"at": "shipped_at", "outcome": "was_bought"})


def workload_forecast(
    spark: SparkSession,
    data_dir: str,
    funnel: Funnel = DEFAULT_FUNNEL,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast one week of accepted orders per department and hour, for staffing."""
    logs = inputs.stored_logs(spark, data_dir)
    users = inputs.stored_users(spark, data_dir)
    return forecast.workload_forecast(logs, users, cutoff, funnel)


def staffing_plan(
    spark: SparkSession,
    data_dir: str,
    funnel: Funnel = DEFAULT_FUNNEL,
    cutoff: date = FORECAST_CUTOFF,
    target: staffing.ServiceTarget = staffing.ServiceTarget(),
) -> DataFrame:
    """Publish the required agent count per department and hour for the coming week."""
    logs = inputs.stored_logs(spark, data_dir)
    users = inputs.stored_users(spark, data_dir)
    plan = staffing.staffing_plan(logs, users, cutoff, funnel, target)
    return Warehouse.temporary(spark).publish("staffing_plan", plan)


def category_price_model(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Estimate each category's unit price and approved revenue from cart totals."""
    return prices.category_price_model(inputs.stored_logs(spark, data_dir), funnel)


def agent_segments(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Cluster agents into four behavioural segments, for coaching."""
    return behaviour.agent_segments(inputs.stored_logs(spark, data_dir), funnel)


def unusual_agent_days(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Score each agent-day for signs of KPI gaming, such as status loops or silent approvals."""
    logs = inputs.stored_logs(spark, data_dir)
    users = inputs.stored_users(spark, data_dir)
    return behaviour.unusual_agent_days(logs, users, funnel)
