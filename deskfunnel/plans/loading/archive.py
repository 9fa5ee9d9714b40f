"""Archive the histories of long-finished orders to keep the log table small."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.times import timestamp_literal
from deskfunnel.operators.histories import last_transition
from deskfunnel.operators.skew import salted_join
from deskfunnel.schemas import DATE, STORED_LOGS, build_struct
from deskfunnel.sources.manifests import TableSpec
from deskfunnel.sources.scratch import staged
from deskfunnel.sources.warehouse import LOGS, Warehouse

ARCHIVE = TableSpec(
    "archive",
    build_struct(STORED_LOGS, finished_on=DATE),
    ("id",),
    dated_by="created_at",
)


def archive_finished_orders(
    warehouse: Warehouse, cutoff: date, funnel: Funnel = DEFAULT_FUNNEL
) -> None:
    """Archive all rows of orders that were bought, returned, rejected or trashed before `cutoff`.

    An order stays in the log if any of its rows has a null timestamp or is on or after the cutoff.
    The archive is written first, so an interrupted run loses no rows and a rerun completes the move.
    """
    logs = warehouse.read_logs().dropna(subset="order_id")
    before_cutoff = col("created_at") < timestamp_literal(cutoff)
    orders = logs.groupBy("order_id").agg(
        bool_and(before_cutoff.eqNullSafe(True)).alias("quiet"),
        last_transition(before_cutoff, "new_status_id").alias("last"),
    )
    terminal_statuses = funnel.bought, funnel.returned, funnel.rejected, funnel.trash
    finished = orders.filter(
        col("quiet") & col("last.new_status_id").isin(*terminal_statuses)
    ).select("order_id", col("last.created_at").cast("date").alias("finished_on"))
    with staged(
        salted_join(logs.filter(before_cutoff), finished, ["order_id"], "id"),
        "finished",
    ) as to_archive:
        warehouse.table(ARCHIVE).create_if_absent().merge(to_archive)
        partitions = LOGS.layout().partitions_of(to_archive)
        warehouse.logs.rewrite(
            lambda existing: existing.join(to_archive, "id", "left_anti"), partitions
        )


def read_full_history(warehouse: Warehouse) -> DataFrame:
    """Union the log and the archive, with each row's source table in `kept_in`."""
    current = warehouse.read_logs().withColumn("kept_in", lit("logs"))
    archived = warehouse.table(ARCHIVE).create_if_absent().read()
    return current.unionByName(archived.withColumn("kept_in", lit("archive")), True)
