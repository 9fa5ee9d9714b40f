"""Sliding-window funnel metrics for the whole call centre."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from deskfunnel.functions.kpis import approved_revenue, kpi_aggregates
from deskfunnel.schemas import DOUBLE, LONG, TIME, build_struct
from deskfunnel.sources.manifests import TableSpec
from deskfunnel.sources.scratch import staged
from deskfunnel.streaming.job import StreamJob

_COUNT_COLUMNS = (
    "transitions",
    "total_orders",
    "approved",
    "rejected",
    "trash",
    "shipped",
    "bought",
)

HOURLY_FUNNEL = TableSpec(
    "hourly_funnel",
    build_struct(
        window_start=TIME,
        **dict.fromkeys(_COUNT_COLUMNS, LONG),
        approved_revenue=DOUBLE
    ),
    ("window_start",),
    dated_by="window_start",
)


class HourlyFunnel(StreamJob):
    """Aggregates funnel metrics over one-hour windows that slide every 15 minutes.

    State grows by only 96 rows per day regardless of input volume, so it stays in Spark's state
    store and every window remains open to late data.
    """

    name = "hourly_funnel"
    reads = "stored_logs"
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        by_window = stream_df.groupBy(window("created_at", "1 hour", "15 minutes"))
        return by_window.agg(
            *kpi_aggregates(self.funnel, *_COUNT_COLUMNS, "approved_total")
        ).select(
            col("window.start").alias("window_start"),
            *_COUNT_COLUMNS,
            approved_revenue(self.funnel)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "windows") as windows_df:
            self.table(HOURLY_FUNNEL).merge(windows_df)

    def result(self) -> DataFrame:
        return self.table(HOURLY_FUNNEL).read()
