"""Reports on who performs status transitions and who they are attributed to."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from deskfunnel.config import AUTOMATION, DEFAULT_FUNNEL, HUMAN, Funnel
from deskfunnel.functions.arithmetic import money_sum
from deskfunnel.functions.moves import is_approval
from deskfunnel.operators.entries import get_latest_transitions, reattribute


def human_vs_automation(entries: DataFrame) -> DataFrame:
    """Count the transitions made by humans, automation and other performers per status pair."""
    human_count = count_if(col("performer_type") == HUMAN)
    automation_count = count_if(col("performer_type") == AUTOMATION)
    by_status_pair = get_latest_transitions(entries).groupBy(
        "old_status_id", "new_status_id"
    )
    return by_status_pair.agg(
        human_count.alias("by_people"),
        automation_count.alias("by_automation"),
        (count("*") - human_count - automation_count).alias("by_others"),
        (automation_count / count("*")).alias("automation_share"),
    )


def credit_shift(entries: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Compute the human changes and approved revenue each user gains or loses by reattribution."""
    with_performer = entries.filter(col("performer.id").isNotNull())
    transitions = get_latest_transitions(with_performer, [HUMAN]).withColumn(
        "performer", col("user_id")
    )
    is_reattributed = col("performer") != col("user_id")
    attributed = reattribute(transitions).select(
        "performer",
        col("user_id").alias("creditee"),
        is_reattributed.alias("shifted"),
        when(is_reattributed & is_approval(funnel), col("cart_total")).alias("amount"),
    )
    unpivoted = attributed.unpivot(
        ["shifted", "amount"], ["performer", "creditee"], "side", "user_id"
    )
    is_performer = col("side") == "performer"
    amount = col("amount")
    return unpivoted.groupBy("user_id").agg(
        count_if(is_performer).alias("performed"),
        count_if(~is_performer).alias("credited"),
        count_if(is_performer & col("shifted")).alias("given_away"),
        count_if(~is_performer & col("shifted")).alias("received"),
        money_sum(when(is_performer, -amount).otherwise(amount), funnel).alias(
            "revenue_shift"
        ),
    )
