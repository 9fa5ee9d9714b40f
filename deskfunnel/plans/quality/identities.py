"""Consistency checks between the users in the log and the user directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from deskfunnel.config import AUTOMATION, DEFAULT_FUNNEL, HUMAN, Funnel
from deskfunnel.functions.entries import entry_time
from deskfunnel.functions.kpis import SALES_AGGREGATES, sales_metrics, kpi_aggregates
from deskfunnel.operators.as_of import join_as_of
from deskfunnel.operators.entries import (
    filter_identifiable_updates,
    get_latest_transitions,
)
from deskfunnel.operators.keyed import keep_latest
from deskfunnel.operators.users import join_users
from deskfunnel.sources.scratch import materialize


def directory_gaps(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Find attributed ids missing from the directory, and directory users with no transitions."""
    user_activity = (
        logs.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count("*").alias("transitions"), F.max("created_at").alias("last_at"))
    )
    user_id_str = col("user_id").cast("string")
    joined = user_activity.join(users, user_id_str == col("id"), "full")
    return joined.filter(isnull("id") | isnull("user_id")).select(
        coalesce("id", user_id_str).alias("user_key"),
        when(isnull("id"), "unknown_user").otherwise("idle_user").alias("gap_kind"),
        "role_name",
        coalesce("transitions", lit(0)).alias("transitions"),
        "last_at",
    )


def trigger_id_collisions(
    entries: DataFrame, users: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute the KPIs misattributed to users whose id collides with an automation rule's id.

    Rule and user ids are assigned independently but share the `user_id` column, and an automated
    change with no responsible user stays attributed to the rule's id.
    """
    transitions = get_latest_transitions(entries, [AUTOMATION])
    by_rule = transitions.filter(isnull("new_resp_user_id")).groupBy("user_id")
    return join_users(
        by_rule.agg(*kpi_aggregates(funnel, *SALES_AGGREGATES)), users, "inner"
    ).select("user_id", "first_name", "last_name", "role_name", *sales_metrics(funnel))


def banned_user_activity(entries: DataFrame, user_records: DataFrame) -> DataFrame:
    """Find order updates by users who were banned as of the latest preceding user export."""
    updates = filter_identifiable_updates(entries, [HUMAN]).select(
        "id",
        entry_time().alias("created_at"),
        col("performer.id").alias("performer_id"),
        col("old_order.id").alias("order_id"),
        "arrival",
    )
    ban_history = user_records.dropna(subset="banned").withColumnRenamed(
        "id", "performer_id"
    )
    # Few users are ever banned, so restrict the as-of join to their updates.
    ever_banned = ban_history.filter("banned").select("performer_id")
    candidates = keep_latest(updates).join(ever_banned, "performer_id", "left_semi")
    candidates = materialize(
        candidates.select(*updates.columns).drop("arrival"), "edits"
    )
    banned_since = when(col("banned"), col("arrival.at"))
    matched = join_as_of(
        candidates, ban_history, "performer_id", "created_at", banned_since
    )
    return matched.dropna(subset="known").withColumnRenamed("known", "known_banned_at")
