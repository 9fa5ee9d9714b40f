"""Timeout alerts for leads left in an intake status."""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from deskfunnel.functions.moves import enters_status
from deskfunnel.functions.times import interval_literal
from deskfunnel.operators.histories import filter_history_rows, scan_histories
from deskfunnel.operators.sequences import next_row
from deskfunnel.schemas import (
    LONG,
    STORED_LOGS,
    TEXT,
    TIME,
    build_struct,
    select_fields,
)
from deskfunnel.sources.manifests import TableSpec
from deskfunnel.sources.scratch import staged
from deskfunnel.streaming.job import StreamJob

INTAKE_TIMEOUT = timedelta(hours=24)

_WAIT_SCHEMA = build_struct(
    id=TEXT,
    order_id=LONG,
    user_id=LONG,
    status_id=LONG,
    waiting_since=TIME,
    ended_at=TIME,
)

SEEN_TRANSITIONS = TableSpec(
    "intake_moves",
    select_fields(
        STORED_LOGS, "id", "created_at", "order_id", "user_id", "new_status_id"
    ),
    ("id", "order_id"),
    ranged_by="order_id",
)
ALERTS = TableSpec(
    "intake_alerts", _WAIT_SCHEMA, ("id", "order_id"), ranged_by="order_id"
)
# Open waits that have not timed out yet. Holds at most one day of leads.
PENDING = TableSpec(
    "intake_pending",
    select_fields(_WAIT_SCHEMA, "order_id", "waiting_since"),
    ("order_id",),
)
CLOCK = TableSpec("intake_clock", build_struct(created_at=TIME))


class IntakeTimeouts(StreamJob):
    """Flags transitions into intake after which the order was idle for longer than the timeout.

    A wait ends at the order's next event. Open waits are measured against the stream's maximum
    event time, stored in `CLOCK`. Each batch re-evaluates only orders with new events or newly
    expired deadlines, and retracts alerts invalidated by late data. Only the ID range partitions
    containing those orders are read and rewritten.
    """

    name = "intake_timeouts"
    reads = "stored_logs"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_history_rows(stream_df).select(*SEEN_TRANSITIONS.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        seen, alerts, pending = map(self.table, (SEEN_TRANSITIONS, ALERTS, PENDING))
        with ExitStack() as stack:

            def stage(df: DataFrame) -> DataFrame:
                return stack.enter_context(staged(df, self.name))

            transitions_df = stage(batch_df)
            max_event_time = _latest_time(
                self.table(CLOCK).read().union(transitions_df.select("created_at"))
            )
            expired_df = pending.read().filter(_exceeds_timeout(max_event_time))
            orders_df = stage(
                transitions_df.select("order_id")
                .union(expired_df.select("order_id"))
                .distinct()
            )
            previous_df = seen.look_up(orders_df, "order_id").join(
                transitions_df, "id", "left_anti"
            )
            waits_df = stage(self._waits(previous_df.unionByName(transitions_df)))

            is_overdue = _exceeds_timeout(coalesce("ended_at", max_event_time))
            alerts.merge(
                waits_df.filter(is_overdue),
                removed=alerts.look_up(orders_df, "order_id"),
            )
            seen.merge(transitions_df)
            # Commit this after the alerts so that a replay still finds the expired waits.
            pending.merge(
                waits_df.filter(isnull("ended_at") & ~is_overdue), removed=orders_df
            )
        self.table(CLOCK).replace(
            batch_df.sparkSession.range(1).select(max_event_time.alias("created_at"))
        )

    def result(self) -> DataFrame:
        return self.table(ALERTS).read()

    def _waits(self, histories_df: DataFrame) -> DataFrame:
        with_next_df = scan_histories(histories_df, next=next_row("created_at"))
        return with_next_df.filter(enters_status(*self.funnel.intake)).select(
            "id",
            "order_id",
            "user_id",
            col("new_status_id").alias("status_id"),
            col("created_at").alias("waiting_since"),
            col("next.created_at").alias("ended_at"),
        )


def _exceeds_timeout(end_time: Column) -> Column:
    return end_time - col("waiting_since") > interval_literal(INTAKE_TIMEOUT)


def _latest_time(df: DataFrame) -> Column:
    max_event_time = df.agg(F.max("created_at").cast("string")).first()[0]
    return lit(max_event_time).cast("timestamp_ntz")
