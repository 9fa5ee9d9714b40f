"""Lead handling metrics: response times, call attempts and their outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, zeroifnull

from deskfunnel.config import DEFAULT_FUNNEL, HUMAN, Funnel
from deskfunnel.functions.arithmetic import conditional_value, percentage, whole_minutes
from deskfunnel.functions.entries import entry_time, has_id_and_valid_time
from deskfunnel.functions.ids import to_number
from deskfunnel.functions.moves import enters_status, is_approval
from deskfunnel.functions.times import interval_literal
from deskfunnel.operators.entries import get_latest_transitions
from deskfunnel.operators.histories import scan_histories
from deskfunnel.operators.keyed import keep_latest
from deskfunnel.operators.sequences import next_row, running_sum

# Inclusive upper bound of each response time bucket.
RESPONSE_TIME_BUCKETS = {
    "within_5_minutes": timedelta(minutes=5),
    "within_30_minutes": timedelta(minutes=30),
    "within_2_hours": timedelta(hours=2),
    "within_8_hours": timedelta(hours=8),
    "within_24_hours": timedelta(hours=24),
}


def lead_response_times(
    entries: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Count each day's new leads and their approvals, bucketed by time to first manual transition.

    Reads the feed because the log has no creation events. A lead with no manual transition is
    `untouched`, and one whose first manual transition predates its creation is `out_of_order`.
    Both manual and automated approvals count.
    """
    is_creation = (col("entity_type") == "Order") & (col("action_type") == "CREATE")
    creation_events = keep_latest(entries.filter(is_creation & has_id_and_valid_time()))
    leads = creation_events.groupBy(
        to_number(col("new_order.id")).alias("order_id")
    ).agg(F.min(entry_time()).alias("opened_at"))
    manual_transition_at = when(col("performer_type") == HUMAN, col("created_at"))
    by_order = get_latest_transitions(entries).groupBy("order_id")
    responses = by_order.agg(
        F.min(manual_transition_at).alias("answered_at"),
        bool_or(is_approval(funnel)).alias("won"),
    )
    response_time = col("answered_at") - col("opened_at")
    bucket = when(response_time.isNull(), "untouched").when(
        response_time < interval_literal(timedelta()), "out_of_order"
    )
    for name, upper_bound in RESPONSE_TIME_BUCKETS.items():
        bucket = bucket.when(response_time <= interval_literal(upper_bound), name)

    lead_date = col("opened_at").cast("date").alias("lead_date")
    return (
        leads.dropna(subset="order_id")
        .join(responses, "order_id", "left")
        .groupBy(lead_date, bucket.otherwise("later").alias("response"))
        .agg(count("*").alias("leads"), count_if("won").alias("approved"))
        .withColumn("approval_pct", percentage(col("approved"), col("leads")))
    )


def call_attempts(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Aggregate call outcomes by attempt number, to show when to stop calling.

    A call is a transition into the in-call status. Its outcome is the order's next row, provided
    that row starts from the in-call status. Talk time is summed over both rows.
    """
    is_call = enters_status(funnel.in_call)
    history = scan_histories(
        logs,
        attempt_no=running_sum(conditional_value(is_call, lit(1))),
        next=next_row("old_status_id", "new_status_id", "duration"),
    )
    call_end = when(col("next.old_status_id") == funnel.in_call, col("next"))
    end_status = call_end["new_status_id"]
    talk_seconds = zeroifnull("duration") + zeroifnull(call_end["duration"])
    approved_count = count_if(end_status == funnel.approved)
    by_attempt = history.filter(is_call).groupBy("attempt_no")
    return by_attempt.agg(
        count("*").alias("calls"),
        approved_count.alias("approved"),
        count_if(end_status.isin(funnel.rejected, funnel.trash)).alias("lost"),
        count_if(end_status.isin(*funnel.intake)).alias("requeued"),
        percentage(approved_count, count("*")).alias("approval_pct"),
        whole_minutes(F.sum(talk_seconds), funnel).alias("talk_minutes"),
    )
