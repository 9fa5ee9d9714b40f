"""A live scoreboard of per-agent KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when, zeroifnull
from pyspark.sql.types import DecimalType

from deskfunnel.config import BOTH_FEEDS
from deskfunnel.functions.kpis import approved_revenue, sum_columns, kpi_aggregates
from deskfunnel.functions.moves import is_approval
from deskfunnel.operators.entries import filter_performers, reattribute
from deskfunnel.operators.users import join_users
from deskfunnel.plans.loading.logs import stage_latest_changes
from deskfunnel.schemas import DOUBLE, LONG, TEXT, build_struct, select_fields
from deskfunnel.sources.manifests import TableSpec
from deskfunnel.sources.records import entries_from_feed
from deskfunnel.sources.scratch import staged
from deskfunnel.sources.tables import Table
from deskfunnel.sources.warehouse import LOGS
from deskfunnel.streaming.job import StreamJob

_COUNT_COLUMNS = ("transitions", "total_orders", "approved", "rejected", "trash")
_METRIC_COLUMNS = (*_COUNT_COLUMNS, "approved_total", "outsized", "outsized_total")
# Use decimals, as repeated additions and retractions would accumulate floating-point error. Amounts
# too large for exact sums go into a separate double total, which is cleared when none remain.
_EXACT_AMOUNT_TYPE = DecimalType(38, 10)
_MAX_EXACT_AMOUNT = 1e17

COUNTED_ENTRIES = TableSpec(
    "scoreboard_entries",
    select_fields(
        LOGS.schema,
        "id",
        "created_at",
        "user_id",
        "old_status_id",
        "new_status_id",
        "cart_total",
        "arrival",
    ),
    ("id",),
    ranged_by="id",
)
SCOREBOARD = TableSpec(
    "scoreboard",
    build_struct(
        user_id=LONG,
        role_name=TEXT,
        **dict.fromkeys(_COUNT_COLUMNS, LONG),
        approved_total=_EXACT_AMOUNT_TYPE,
        outsized=LONG,
        outsized_total=DOUBLE,
    ),
    ("user_id",),
)


class Scoreboard(StreamJob):
    """Aggregates KPIs per attributed agent, using the latest arrival of each status change.

    A correction first retracts its previous version, which may have been attributed to another
    agent. Agents with no remaining transitions are removed from the scoreboard.
    """

    name = "scoreboard"
    reads = "order_changes"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_performers(entries_from_feed(stream_df), BOTH_FEEDS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counted_entries = self.table(COUNTED_ENTRIES)
        scoreboard = self.table(SCOREBOARD)
        with (
            stage_latest_changes(self.warehouse, batch_df, BOTH_FEEDS) as changes_df,
            staged(
                _get_new_or_updated_changes(reattribute(changes_df), counted_entries),
                "revisions",
            ) as revisions_df,
        ):
            # Applying deltas is not idempotent, so the scoreboard records the batch ID. Entries
            # are committed last so that a replay before that commit computes the same revisions.
            if scoreboard.progress != batch_id:
                self._add_to(scoreboard, self._changes(revisions_df), batch_id)
            counted_entries.merge(revisions_df)

    def result(self) -> DataFrame:
        scoreboard_df = self.table(SCOREBOARD).read()
        total = zeroifnull("approved_total").cast("double") + zeroifnull(
            "outsized_total"
        )
        totals_df = scoreboard_df.withColumn("approved_total", total)
        return totals_df.select(
            "user_id", "role_name", *_COUNT_COLUMNS, approved_revenue(self.funnel)
        )

    def _add_to(self, scoreboard: Table, deltas_df: DataFrame, batch_id: int) -> None:
        stored_df = scoreboard.read().drop("role_name")
        totals_df = (
            deltas_df.unionByName(stored_df)
            .groupBy("user_id")
            .agg(*sum_columns(*_METRIC_COLUMNS))
        )
        outsized_total = when(col("outsized") > 0, col("outsized_total"))
        remaining_df = totals_df.withColumn("outsized_total", outsized_total).filter(
            "transitions > 0"
        )
        scoreboard.replace(
            join_users(remaining_df, self.warehouse.read_users()), progress=batch_id
        )

    def _changes(self, revisions_df: DataFrame) -> DataFrame:
        """Return per-agent metric deltas, including negated metrics for superseded versions."""
        superseded_df = self._tallied(
            revisions_df.dropna(subset="earlier").select("earlier.*")
        )
        retractions_df = superseded_df.withColumns(
            {name: -col(name) for name in _METRIC_COLUMNS}
        )
        return self._tallied(revisions_df).union(retractions_df)

    def _tallied(self, changes_df: DataFrame) -> DataFrame:
        total = col("cart_total")
        fits_decimal = F.abs(total) <= _MAX_EXACT_AMOUNT
        amount_columns = {
            "cart_total": when(fits_decimal, total).cast(_EXACT_AMOUNT_TYPE),
            "beyond": when(~fits_decimal & is_approval(self.funnel), total),
        }
        by_agent = changes_df.withColumns(amount_columns).groupBy("user_id")
        return by_agent.agg(
            *kpi_aggregates(self.funnel, *_COUNT_COLUMNS, "approved_total"),
            count("beyond").alias("outsized"),
            F.sum("beyond").alias("outsized_total"),
        )


def _get_new_or_updated_changes(
    changes_df: DataFrame, counted_entries: Table
) -> DataFrame:
    """Return changes that are new or arrived after their stored version, attached as `earlier`."""
    previous_df = counted_entries.look_up(changes_df, "id").select(
        "id", struct("*").alias("earlier")
    )
    joined_df = changes_df.select(*counted_entries.spec.schema.names).join(
        previous_df, "id", "left"
    )
    return joined_df.filter(
        isnull("earlier") | (col("arrival") > col("earlier.arrival"))
    )
