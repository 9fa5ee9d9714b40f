"""Incremental ingestion of landed pages into the logs table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskfunnel.config import BOTH_FEEDS
from deskfunnel.operators.entries import filter_performers
from deskfunnel.operators.keyed import filter_newer_rows, upsert_rows
from deskfunnel.plans.loading.logs import stage_latest_changes
from deskfunnel.sources.pages import rebalance_pages
from deskfunnel.sources.records import entries_from_pages
from deskfunnel.sources.warehouse import LOGS
from deskfunnel.streaming.job import StreamJob


class IncrementalLoad(StreamJob):
    """Upserts human and automated status changes into the logs table, without reattribution.

    An entry replaces a stored row only if it arrived later, so pages may be read in any order.
    """

    name = "incremental_load"
    reads = "log_pages"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_performers(stream_df, BOTH_FEEDS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        logs = self.table(LOGS)
        entries_df = entries_from_pages(rebalance_pages(batch_df))
        with stage_latest_changes(self.warehouse, entries_df, BOTH_FEEDS) as changes_df:

            def upsert_newer_rows(stored_df: DataFrame) -> DataFrame:
                return upsert_rows(
                    stored_df,
                    filter_newer_rows(changes_df, stored_df, "id", col("arrival")),
                )

            logs.rewrite(upsert_newer_rows, logs.touched_by(changes_df))

    def result(self) -> DataFrame:
        return self.table(LOGS).read().drop("arrival")
