"""Gap-based sessionisation of each user's order edits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from deskfunnel.config import HUMAN
from deskfunnel.functions.entries import entry_time
from deskfunnel.functions.ids import to_number
from deskfunnel.functions.times import (
    timestamp_literal,
    interval_literal,
    time_bucket_index,
)
from deskfunnel.operators.entries import filter_identifiable_updates
from deskfunnel.schemas import LONG, TEXT, TIME, build_struct
from deskfunnel.sources.manifests import TableSpec
from deskfunnel.sources.records import entries_from_feed
from deskfunnel.sources.scratch import staged
from deskfunnel.sources.tables import Table
from deskfunnel.streaming.job import StreamJob, get_days_in_range

# Maximum inactivity gap within a session (inclusive).
SESSION_GAP = timedelta(minutes=30)

_EDIT_KEY = ["id", "user_id", "created_at"]

SEEN_EDITS = TableSpec(
    "session_edits",
    build_struct(id=TEXT, user_id=LONG, created_at=TIME),
    tuple(_EDIT_KEY),
    dated_by="created_at",
)
SESSIONS = TableSpec(
    "sessions",
    build_struct(user_id=LONG, session_start=TIME, session_end=TIME, edits=LONG),
    ("session_start", "user_id"),
    dated_by="session_start",
)


class AgentSessions(StreamJob):
    """Merges new edits into adjacent stored sessions. A late edit may merge two sessions.

    Processed edits are stored to deduplicate redeliveries.
    """

    name = "sessions"
    reads = "order_changes"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        updates_df = filter_identifiable_updates(entries_from_feed(stream_df), [HUMAN])
        edits_df = updates_df.select(
            "id", to_number(col("performer.id")), entry_time()
        ).toDF(*_EDIT_KEY)
        return edits_df.dropna(subset="user_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        seen = self.table(SEEN_EDITS)
        sessions = self.table(SESSIONS)
        with staged(batch_df.distinct(), "edits") as edits_df:
            days = get_days_in_range(edits_df)
            if not days:
                return
            # Updating sessions is not idempotent, so that table records the batch ID. Edits are
            # committed last so that a replay before that commit finds the same new edits.
            if sessions.progress != batch_id:
                new_edits_df = edits_df.join(seen.read(days), _EDIT_KEY, "left_anti")
                with staged(_aggregate_edit_spans(new_edits_df), "bursts") as spans_df:
                    _upsert_sessions(sessions, spans_df, min(days), batch_id)
            seen.merge(edits_df, touched=days)

    def result(self) -> DataFrame:
        return self.table(SESSIONS).read()


def _upsert_sessions(
    sessions: Table, spans_df: DataFrame, start_date: date, batch_id: int
) -> None:
    adjacent_df = _find_adjacent_sessions(sessions.read(), spans_df, start_date)
    with staged(
        _merge_spans(spans_df.unionByName(adjacent_df)), "sessions"
    ) as merged_df:
        sessions.merge(merged_df, removed=adjacent_df, progress=batch_id)


def _aggregate_edit_spans(edits_df: DataFrame) -> DataFrame:
    """Aggregate edits into one span per user and time bucket.

    Buckets are `SESSION_GAP` wide, so no gap within a bucket can end a session.
    """
    bucket = time_bucket_index(col("created_at"), SESSION_GAP).alias("period")
    spans_df = edits_df.groupBy("user_id", bucket).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        count("*").alias("edits"),
    )
    return spans_df.drop("period")


def _find_adjacent_sessions(
    sessions_df: DataFrame, spans_df: DataFrame, start_date: date
) -> DataFrame:
    """Return sessions that may merge with spans from `start_date` onwards, skipping older files."""
    recent_df = sessions_df.filter(
        col("session_end")
        >= timestamp_literal(start_date) - interval_literal(SESSION_GAP)
    )
    bounds_df = spans_df.groupBy(col("user_id").alias("editor")).agg(
        (F.min("session_start") - interval_literal(SESSION_GAP)).alias("earliest"),
        (F.max("session_end") + interval_literal(SESSION_GAP)).alias("latest"),
    )
    join_conditions = [
        col("user_id") == col("editor"),
        col("session_end") >= col("earliest"),
        col("session_start") <= col("latest"),
    ]
    return recent_df.join(bounds_df, join_conditions, "left_semi")


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge spans that overlap or are at most `SESSION_GAP` apart.

    The input has at most two spans per user and time bucket.
    """
    user_window = Window.partitionBy("user_id").orderBy(
        "session_start", "session_end", "edits"
    )
    previous_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > previous_max_end + interval_literal(
        SESSION_GAP
    )
    numbered_df = spans_df.withColumn("opens", is_new_session).withColumn(
        "session", count_if("opens").over(user_window)
    )
    return numbered_df.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("edits").alias("edits"),
    )
