"""Data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.config import DEFAULT_FUNNEL, DEFAULT_WINDOW, DateWindow, Funnel
from deskfunnel.plans.quality import deliveries, identities, landings, statuses
from deskfunnel.sources import inputs


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all pages of each load landed and whether the source changed mid-load."""
    return landings.load_completeness(inputs.log_pages(spark, data_dir))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that must be refetched to complete their loads."""
    return landings.missing_pages(inputs.log_pages(spark, data_dir))


def delivery_fates(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count the feed deliveries that a daily load ingests, and those it skips by reason."""
    return deliveries.count_delivery_outcomes(
        inputs.read_feed_entries(spark, data_dir), window
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered audit entries and flag what their latest delivery changed."""
    return deliveries.redelivery_conflicts(inputs.read_feed_entries(spark, data_dir))


def reconcile_feed_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify feed entries as new, changed or unchanged relative to the stored log."""
    entries = inputs.read_feed_entries(spark, data_dir)
    logs = inputs.stored_logs(spark, data_dir)
    return deliveries.reconcile_feed_with_logs(entries, logs)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure audit entry latency, which determines how long a day must stay open for reloads."""
    return deliveries.arrival_delays(inputs.read_feed_entries(spark, data_dir))


def status_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order history gaps, where a transition does not start from the previous status."""
    return statuses.status_chain_breaks(inputs.stored_logs(spark, data_dir))


def status_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the status codes in the log with their current and former names."""
    return statuses.status_catalog(inputs.stored_logs(spark, data_dir))


def directory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributed ids missing from the user directory, and users with no logged activity."""
    logs = inputs.stored_logs(spark, data_dir)
    users = inputs.stored_users(spark, data_dir)
    return identities.directory_gaps(logs, users)


def trigger_id_collisions(
    spark: SparkSession, data_dir: str, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute the KPIs misattributed to users whose id collides with an automation rule's id."""
    entries = inputs.read_feed_entries(spark, data_dir)
    users = inputs.stored_users(spark, data_dir)
    return identities.trigger_id_collisions(entries, users, funnel)


def banned_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order updates made by users who were known to be banned at the time."""
    entries = inputs.read_feed_entries(spark, data_dir)
    records = inputs.read_exported_users(spark, data_dir)
    return identities.banned_user_activity(entries, records)
