"""Base class and shared helpers for streaming jobs.

Audit entries can arrive weeks late and must not be dropped, so the jobs use no watermarks. State
that grows with the data is therefore kept in warehouse tables instead of Spark's state store. Each
batch rewrites only the affected partitions. Spark replays the last batch on restart, so `apply`
must be idempotent, even after a partial failure.
"""

from abc import ABC, abstractmethod
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.sources.manifests import TableSpec
from deskfunnel.sources.tables import Table
from deskfunnel.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for jobs that incrementally update warehouse tables from one input stream."""

    name: ClassVar[str]
    reads: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse, funnel: Funnel = DEFAULT_FUNNEL):
        self.warehouse = warehouse
        self.funnel = funnel

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input for `apply`. Only filters applied here are pushed down to the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of prepared rows to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def table(self, spec: TableSpec) -> Table:
        """Return a warehouse table, creating it empty on first use."""
        return self.warehouse.table(spec).create_if_absent()

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Process all data that has arrived since the last run and return the result.

        If `trigger_interval` is set (e.g. "1 minute"), keep running until stopped instead.
        """
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        query = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}")
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def get_days_in_range(df: DataFrame, margin_days: int = 0) -> set[date]:
    """Return the distinct `created_at` dates, plus all dates within `margin_days` of any of them."""
    days = df.agg(collect_set(col("created_at").cast("date"))).first()[0]
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}
