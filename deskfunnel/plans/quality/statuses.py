"""Consistency checks for the statuses in the stored log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, min_by, struct

from deskfunnel.operators.histories import scan_histories
from deskfunnel.operators.sequences import previous_row
from deskfunnel.sources.scratch import materialize


def status_chain_breaks(logs: DataFrame) -> DataFrame:
    """Find transitions whose old status differs from the new status of the order's previous row.

    Each mismatch means that an intermediate transition was never loaded.
    """
    history = scan_histories(
        logs, previous=previous_row("id", "created_at", "new_status_id")
    )
    expected = col("previous.new_status_id")
    actual = col("old_status_id")
    return history.filter(
        col("previous").isNotNull() & ~expected.eqNullSafe(actual)
    ).select(
        "id",
        "order_id",
        "created_at",
        col("previous.id").alias("previous_id"),
        col("previous.created_at").alias("previous_at"),
        expected.alias("expected_status_id"),
        actual.alias("found_status_id"),
    )


def status_catalog(logs: DataFrame) -> DataFrame:
    """List every name each status code has had, marking the most recently seen as current."""
    status_structs = [
        struct(
            *[
                col(f"{prefix}_{name}").alias(name)
                for name in ("status_id", "status_name")
            ]
        )
        for prefix in ("old", "new")
    ]
    statuses = logs.select("created_at", inline(array(*status_structs))).dropna(
        subset="status_id"
    )
    name_stats = statuses.groupBy("status_id", "status_name").agg(
        count("*").alias("mentions"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    names = materialize(name_stats, "status-names")
    # `min_by` picks the first row by `last_seen` descending, then by name, both with nulls last.
    age = lit("1970-01-01").cast("timestamp_ntz") - col("last_seen")
    sort_key = struct(isnull("last_seen"), age, isnull("status_name"), "status_name")
    current = names.groupBy("status_id").agg(
        min_by("status_name", sort_key).alias("current")
    )
    is_current = col("status_name").eqNullSafe(col("current"))
    return names.join(current, "status_id").select(
        *names.columns, is_current.alias("is_current")
    )
