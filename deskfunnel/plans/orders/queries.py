"""Entry points that run the order history queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.plans.orders import buyout, leads, loops, milestones, routes, waiting
from deskfunnel.sources import inputs
from deskfunnel.sources.warehouse import Warehouse


def order_summary(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Publish one row per order, with its current state and milestone timestamps."""
    summary = milestones.order_summary(inputs.stored_logs(spark, data_dir), funnel)
    return Warehouse.temporary(spark).publish("order_summary", summary)


def cohort_funnel(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Track daily cohorts of accepted orders through approval, shipping and buyout."""
    return milestones.cohort_funnel(inputs.stored_logs(spark, data_dir), funnel)


def approver_buyout(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Attribute shipments, buyouts and revenue to the approving agent."""
    return milestones.approver_buyout(inputs.stored_logs(spark, data_dir), funnel)


def reopened_orders(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return rejected or trashed orders that were reopened, with their subsequent outcomes."""
    return milestones.reopened_orders(inputs.stored_logs(spark, data_dir), funnel)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of transitions between each pair of statuses."""
    return routes.transition_matrix(inputs.stored_logs(spark, data_dir))


def order_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct status path that orders take, with its frequency and length."""
    return routes.order_paths(inputs.stored_logs(spark, data_dir))


def status_outcome_odds(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Estimate bought, returned, rejected and trashed probabilities per category and status."""
    return routes.status_outcome_odds(inputs.stored_logs(spark, data_dir), funnel)


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long orders stay in each status."""
    return waiting.status_dwell_times(inputs.stored_logs(spark, data_dir))


def daily_backlog(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return the end-of-day order count and value for each status and day."""
    return waiting.daily_backlog(inputs.stored_logs(spark, data_dir), funnel)


def lead_response_times(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Return daily new lead counts and approval rates by first response time bucket."""
    return leads.lead_response_times(inputs.read_feed_entries(spark, data_dir), funnel)


def call_attempts(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Aggregate call outcomes and talk time by attempt number."""
    return leads.call_attempts(inputs.stored_logs(spark, data_dir), funnel)


def buyout_curve(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Estimate cumulative buyout and return rates by category and days since shipping."""
    return buyout.buyout_curve(inputs.stored_logs(spark, data_dir), funnel)


def status_loops(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Find orders that loop between two statuses, with the KPI counts that the loops inflate."""
    return loops.status_loops(inputs.stored_logs(spark, data_dir), funnel)
