"""The current state of each order, maintained from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, struct

from deskfunnel.functions.entries import (
    entry_time,
    first_responsible_user_id,
    has_id_and_valid_time,
)
from deskfunnel.operators.keyed import keep_latest
from deskfunnel.schemas import ARRIVAL, BOOLEAN, DOUBLE, INT, TEXT, TIME, build_struct
from deskfunnel.sources.manifests import TableSpec
from deskfunnel.sources.records import entries_from_feed
from deskfunnel.sources.scratch import staged
from deskfunnel.streaming.job import StreamJob

CURRENT_ORDERS = TableSpec(
    "current_orders",
    build_struct(
        order_id=TEXT,
        entry_id=TEXT,
        changed_at=TIME,
        status_id=TEXT,
        cart_total=DOUBLE,
        item_count=INT,
        resp_user_id=TEXT,
        deleted=BOOLEAN,
        arrival=ARRIVAL,
    ),
    ("order_id",),
    ranged_by="order_id",
)


class OrderState(StreamJob):
    """Keeps each order's latest create, update or delete, by event time, entry ID, then arrival.

    Deleted orders are kept as tombstones so that a late update cannot restore them.
    Each batch reads and rewrites only the ID range partitions containing its orders.
    """

    name = "order_state"
    reads = "order_changes"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        new_order = col("new_order")
        action = col("action_type")
        is_order_change = (col("entity_type") == "Order") & action.isin(
            "CREATE", "UPDATE", "DELETE"
        )
        changes_df = entries_from_feed(stream_df).filter(
            is_order_change & has_id_and_valid_time()
        )
        return changes_df.select(
            coalesce(new_order["id"], "old_order.id").alias("order_id"),
            col("id").alias("entry_id"),
            entry_time().alias("changed_at"),
            new_order["status"]["id"].alias("status_id"),
            new_order["cart"]["total"].alias("cart_total"),
            array_size(new_order["cart"]["items"]).alias("item_count"),
            first_responsible_user_id(new_order).alias("resp_user_id"),
            (action == "DELETE").alias("deleted"),
            "arrival",
        ).dropna(subset="order_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self.table(CURRENT_ORDERS)
        sort_key = struct("changed_at", "entry_id", "arrival")
        with staged(
            keep_latest(batch_df, ["order_id"], sort_key), "orders"
        ) as latest_df:
            orders.rewrite(
                lambda stored_df: keep_latest(
                    stored_df.unionByName(latest_df), ["order_id"], sort_key
                ),
                orders.touched_by(latest_df),
            )

    def result(self) -> DataFrame:
        return (
            self.table(CURRENT_ORDERS)
            .read()
            .filter(~col("deleted"))
            .drop("deleted", "arrival")
        )
