"""Streaming interval join of approvals to subsequent shipments."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from deskfunnel.functions.moves import enters_status, is_approval
from deskfunnel.functions.times import (
    interval_literal,
    time_bucket_index,
    seconds_between,
)
from deskfunnel.operators.histories import filter_history_rows
from deskfunnel.operators.skew import Salting
from deskfunnel.schemas import (
    DOUBLE,
    LONG,
    STORED_LOGS,
    TEXT,
    TIME,
    build_struct,
    select_fields,
)
from deskfunnel.sources.manifests import TableSpec
from deskfunnel.sources.scratch import cached, staged
from deskfunnel.streaming.job import StreamJob, get_days_in_range

SHIPPING_DEADLINE = timedelta(days=1)

SEEN_TRANSITIONS = TableSpec(
    "shipment_moves",
    select_fields(
        STORED_LOGS,
        "id",
        "created_at",
        "order_id",
        "user_id",
        "old_status_id",
        "new_status_id",
    ),
    ("id", "created_at"),
    dated_by="created_at",
)
SHIPMENT_PAIRS = TableSpec(
    "approval_shipments",
    build_struct(
        approval_id=TEXT,
        shipment_id=TEXT,
        order_id=LONG,
        user_id=LONG,
        approved_at=TIME,
        shipped_at=TIME,
        wait_seconds=DOUBLE,
    ),
    ("approval_id", "shipment_id", "approved_at"),
    dated_by="approved_at",
)


class ApprovalShipments(StreamJob):
    """Joins each approval to every shipment of the same order within the shipping deadline.

    An unmatched approval has a row with null shipment columns, replaced when a match arrives.
    Each batch computes only the pairs that involve at least one of its rows.
    """

    name = "shipments"
    reads = "stored_logs"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_approval_or_shipment = is_approval(self.funnel) | enters_status(
            self.funnel.shipped
        )
        return (
            filter_history_rows(stream_df)
            .filter(is_approval_or_shipment)
            .select(*SEEN_TRANSITIONS.schema.names)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        seen = self.table(SEEN_TRANSITIONS)
        with cached(batch_df):
            candidates_df = seen.look_up(
                batch_df,
                "order_id",
                get_days_in_range(batch_df, SHIPPING_DEADLINE.days),
            )
            previous_df = candidates_df.join(batch_df, "id", "left_anti")
            combined_df = previous_df.unionByName(batch_df)
            salting = Salting(combined_df, ["order_id"])
            new_approval_pairs_df = self._pairs(batch_df, combined_df, salting, "left")
            previous_approval_pairs_df = self._pairs(
                previous_df, batch_df, salting, "inner"
            )
            with staged(
                new_approval_pairs_df.union(previous_approval_pairs_df), "pairs"
            ) as pairs_df:
                placeholders_df = pairs_df.withColumn("shipment_id", lit(None))
                self.table(SHIPMENT_PAIRS).merge(pairs_df, removed=placeholders_df)
            seen.merge(batch_df)

    def result(self) -> DataFrame:
        return self.table(SHIPMENT_PAIRS).read()

    def _pairs(
        self,
        approval_source_df: DataFrame,
        shipment_source_df: DataFrame,
        salting: Salting,
        how: str,
    ) -> DataFrame:
        # Add a time bucket to the join key to avoid a quadratic join on long order histories:
        # a shipment can only match approvals in the same or the previous bucket.
        bucket = time_bucket_index(col("created_at"), SHIPPING_DEADLINE)
        approvals_df = approval_source_df.filter(is_approval(self.funnel)).withColumn(
            "period", bucket
        )
        shipments_df = shipment_source_df.filter(
            enters_status(self.funnel.shipped)
        ).withColumn("period", explode(array(bucket, bucket - 1)))
        approved_at = col("approval.created_at")
        shipped_at = col("shipment.created_at")
        join_conditions = [
            *[
                expr(f"approval.{key} = shipment.{key}")
                for key in [*salting.join_keys, "period"]
            ],
            shipped_at.between(
                approved_at, approved_at + interval_literal(SHIPPING_DEADLINE)
            ),
        ]
        salted_df = salting.scatter(approvals_df, "id").alias("approval")
        return salted_df.join(
            salting.replicate(shipments_df).alias("shipment"), join_conditions, how
        ).select(
            col("approval.id").alias("approval_id"),
            col("shipment.id").alias("shipment_id"),
            "approval.order_id",
            "approval.user_id",
            approved_at.alias("approved_at"),
            shipped_at.alias("shipped_at"),
            seconds_between(approved_at, shipped_at).alias("wait_seconds"),
        )
