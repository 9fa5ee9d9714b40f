"""Quarantine invalid input so that it is never dropped silently."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from deskfunnel.operators.keyed import keep_latest
from deskfunnel.sources.scratch import staged
from deskfunnel.sources.tables import Table

_log = logging.getLogger(__name__)


class RejectedInputError(Exception):
    """Raised when a strict load encounters a failed page or a malformed record."""


def quarantine_rejects(
    screened: DataFrame, quarantine: Table, strict: bool = False
) -> None:
    """Merge rows with a rejection `reason` into the quarantine table and log a summary.

    Rejects must be unique by `arrival`. In strict mode, `RejectedInputError` is then raised for
    the earliest one. The input is scanned more than once, so pass a materialized DataFrame.
    """
    rejects = screened.filter(col("reason").isNotNull()).select(
        "source",
        "arrival.source_id",
        "arrival.entry_no",
        col("arrival.at").alias("arrived_at"),
        "reason",
        "payload",
    )
    quarantine.create_if_absent()
    arrival_dates = collect_set(col("arrived_at").cast("date"))
    stats = sorted(
        rejects.groupBy("source", "reason").agg(F.count("*"), arrival_dates).collect()
    )
    if not stats:
        return
    quarantine.merge(rejects, touched={day for *_, days in stats for day in days})
    summary = ", ".join(
        f"{count} {reason} in {source}" for source, reason, count, _ in stats
    )
    _log.warning("Set aside in %s: %s", quarantine.path, summary)
    if strict:
        first = (
            rejects.drop("payload")
            .orderBy("arrived_at", "source_id", "entry_no")
            .first()
        )
        entry_suffix = f", entry {first.entry_no}" if first.entry_no else ""
        raise RejectedInputError(
            f"{first.reason} in {first.source} {first.source_id}{entry_suffix}; "
            f"all rejects are in {quarantine.path}"
        )


@contextmanager
def admitted(
    screened: DataFrame,
    quarantine: Table,
    strict: bool = False,
    order: Column | str = "arrival",
) -> Iterator[DataFrame]:
    """Quarantine rejected rows and yield the latest valid row for each id, ranked by `order`.

    The raw input is parsed in a single pass and staged in files until the context exits, so
    losing an executor never causes it to be reparsed.
    """
    is_reject = col("reason").isNotNull()
    # Rejects are also keyed by arrival, so one shuffle deduplicates both valid and rejected rows.
    keyed = screened.withColumn("_reject", when(is_reject, col("arrival")))
    with staged(
        keep_latest(keyed, ["id", "_reject"], order).drop("_reject"), "batch"
    ) as batch:
        quarantine_rejects(batch, quarantine, strict)
        yield batch.filter(~is_reject).drop("source", "reason", "payload")
