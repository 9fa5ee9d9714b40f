"""Reassign the pending leads of banned users to their colleagues.

Each lead is greedily assigned to the least-loaded colleague. No loop is needed: a colleague with
h leads has free *slots* h + 1, h + 2 and so on, and a department's n-th lead gets its n-th slot,
ordered by slot number and user id. Leads and slots are joined on department and row number.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.moves import enters_status, log_sort_key
from deskfunnel.operators.histories import filter_history_rows
from deskfunnel.operators.keyed import join_null_safe, keep_latest
from deskfunnel.operators.sequences import Sequences, running_sum
from deskfunnel.operators.skew import salted_join
from deskfunnel.operators.users import get_valid_users
from deskfunnel.sources.scratch import materialize

_PLACES_PER_BLOCK = 10_000


def reassign_stranded_leads(
    logs: DataFrame, user_records: DataFrame, funnel: Funnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Assign each pending lead owned by a banned user to a colleague, oldest lead first.

    Colleagues are the unbanned users in the same department. If there are none, `to_user` is null.
    """
    users = keep_latest(get_valid_users(user_records))
    users = materialize(users.select("id", "role_name", "banned"), "users")
    latest = keep_latest(filter_history_rows(logs), ["order_id"], log_sort_key())
    pending_leads = latest.filter(enters_status(*funnel.intake)).select(
        "order_id",
        col("created_at").alias("waiting_since"),
        col("new_resp_user_id").alias("id"),
    )
    pending_leads = materialize(pending_leads, "waiting")
    stranded_leads = materialize(
        salted_join(pending_leads, users.filter("banned"), ["id"], "order_id"), "leads"
    )
    colleagues = users.filter(~col("banned")).join(
        pending_leads.groupBy("id").count(), "id", "left"
    )
    colleagues = colleagues.select("role_name", "id", zeroifnull("count").alias("held"))

    slots = materialize(_get_available_slots(colleagues, stranded_leads), "places")
    assignments = join_null_safe(
        _add_department_row_numbers(stranded_leads, "waiting_since", "order_id"),
        _add_department_row_numbers(slots, "held_after", "to_user"),
        ["role_name", "turn"],
        "left",
    )
    from_user = col("id").alias("from_user")
    return assignments.select(
        "order_id", "waiting_since", "role_name", from_user, "to_user", "held_after"
    )


def _get_available_slots(colleagues: DataFrame, stranded_leads: DataFrame) -> DataFrame:
    """Generate each colleague's free slots, up to the lowest load that fits the department's leads."""
    # Using only the k least-loaded colleagues gives a target load of (leads + their load) / k.
    load_window = Window.partitionBy("role_name").orderBy("held")
    workloads = colleagues.groupBy("role_name", "held").agg(count("*").alias("users"))
    workloads = join_null_safe(
        workloads, stranded_leads.groupBy("role_name").count(), ["role_name"]
    )
    total_load = col("count") + F.sum(col("held") * col("users")).over(load_window)
    candidate_loads = workloads.withColumn(
        "level", ceil(total_load / F.sum("users").over(load_window))
    )
    target_loads = candidate_loads.groupBy("role_name").agg(
        F.min("level").alias("level")
    )

    # Generate slots in blocks so that no single row has to hold all of a colleague's slots.
    target_load = col("level")
    block_start = col("block")
    block_starts = sequence(col("held") + 1, target_load, lit(_PLACES_PER_BLOCK))
    slot_numbers = sequence(
        block_start, least(block_start + _PLACES_PER_BLOCK - 1, target_load)
    )
    return (
        join_null_safe(colleagues, target_loads, ["role_name"])
        .filter(col("held") < target_load)
        .withColumn("block", explode(block_starts))
        .select(
            "role_name",
            col("id").alias("to_user"),
            explode(slot_numbers).alias("held_after"),
        )
    )


def _add_department_row_numbers(rows: DataFrame, *order: str) -> DataFrame:
    return Sequences(rows, ["role_name"], order).scan(rows, turn=running_sum(lit(1)))
