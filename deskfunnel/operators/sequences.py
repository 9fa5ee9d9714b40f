"""Skew-aware window functions that stay parallel on hot keys.

Each hot key is range-partitioned into *slices* at sampled boundaries, and the window is evaluated
per slice. Cross-slice state, such as the preceding row or the running total, is computed from one
summary row per slice and joined back. The number of summaries is bounded by the sample size plus
the number of hot keys, so they are safe to broadcast.

Without hot keys, slicing is skipped and the plan is a single regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
)

from deskfunnel.functions.columns import with_pushdown_barrier
from deskfunnel.operators.keyed import join_null_safe
from deskfunnel.operators.skew import find_hot_keys

SLICE = "_slice"

_ROWS_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps so it can be evaluated per slice."""

    # Computes the slice-local result, given the window over that slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice to one summary value, given the sort key.
    summary: Callable[[Column], Column]
    # Computes the cross-slice contribution, given the summary and a window over a key's summaries.
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = coalesce


def previous_row(*columns: str) -> Scan:
    """Build a lag scan over a struct of `columns`; null on each key's first row."""
    row = struct(*columns)
    return Scan(
        within=lag(row).over,
        summary=lambda sort_key: max_by(row, sort_key),
        across=lambda last_row, window: lag(last_row).over(window),
    )


def next_row(*columns: str) -> Scan:
    """Build a lead scan over a struct of `columns`; null on each key's last row."""
    row = struct(*columns)
    return Scan(
        within=lead(row).over,
        summary=lambda sort_key: min_by(row, sort_key),
        across=lambda first_row, window: lead(first_row).over(window),
    )


def last_non_null(value: Column) -> Scan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""
    return Scan(
        within=lambda window: last(value, True).over(
            window.rowsBetween(*_ROWS_THROUGH_CURRENT)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda latest, window: last(latest, True).over(
            window.rowsBetween(*_PRECEDING_ROWS)
        ),
    )


def running_sum(value: Column) -> Scan:
    """Build a cumulative sum scan that includes the current row. `value` must be non-null."""
    return Scan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(*_ROWS_THROUGH_CURRENT)
        ),
        summary=lambda _: F.sum(value),
        across=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(*_PRECEDING_ROWS)
        ),
        merge=lambda local_sum, preceding_sum: local_sum
        + coalesce(preceding_sum, lit(0)),
    )


def preceding_max(value: Column) -> Scan:
    """Build a running max scan that excludes the current row; null on each key's first row."""
    return Scan(
        within=lambda window: F.max(value).over(window.rowsBetween(*_PRECEDING_ROWS)),
        summary=lambda _: F.max(value),
        across=lambda slice_max, window: F.max(slice_max).over(
            window.rowsBetween(*_PRECEDING_ROWS)
        ),
        merge=greatest,
    )


def key_total(value: Column) -> Scan:
    """Build a scan that sums `value` over all rows with the same key."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_ALL_ROWS)),
        summary=lambda _: F.sum(value),
        across=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(*_ALL_ROWS)
        ),
        merge=lambda local_sum, total: coalesce(total, local_sum),
    )


class Sequences:
    """A skew-aware window partitioned by `keys` and sorted by `order`.

    `rows` is only sampled to find hot keys. The methods accept any DataFrame with the same key
    and sort columns, so a sample of cheap raw input can be reused across downstream steps.
    `order` must break ties between any rows of a key whose relative order matters.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = keys
        self._order = order
        self._hot = find_hot_keys(rows, keys, order)

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` index, which increases in sort order for hot keys and is 0 otherwise."""
        rows = rows.withColumn(SLICE, lit(0))
        if self._hot is None:
            return rows
        # Bitwise binary search for the number of slice boundaries at or before the row.
        rows = self._hot.attach(rows, "_cuts")
        for bit in reversed(range(self._hot.most_hits.bit_length())):
            candidate = col(SLICE) + (1 << bit)
            reaches_boundary = try_element_at("_cuts", candidate) <= struct(
                *self._order
            )
            rows = rows.withColumn(
                SLICE, when(reaches_boundary, candidate).otherwise(col(SLICE))
            )
        # Each step references the previous one three times. Without a barrier, an optimizer rule
        # that inlines all the steps would build an exponentially large expression.
        other_columns = [name for name in rows.columns if name not in (SLICE, "_cuts")]
        return rows.select(*other_columns, with_pushdown_barrier(col(SLICE), SLICE))

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per named scan."""
        if self._hot is None:
            return self._within(rows, self._keys, scans)
        sliced = self.sliced(rows)
        slice_keys = [*self._keys, SLICE]
        cross_slice = broadcast(self._across(self._hot.hot_rows(sliced), scans))
        joined = join_null_safe(
            self._within(sliced, slice_keys, scans), cross_slice, slice_keys, "left"
        )
        merged = {
            name: scan.merge(col(name), col("_carried")[name])
            for name, scan in scans.items()
        }
        return joined.withColumns(merged).drop(SLICE, "_carried")

    def _within(
        self, rows: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        return rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )

    def _across(self, hot_rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sort_key = struct(*self._order)
        summaries = hot_rows.groupBy(*self._keys, SLICE).agg(
            *[scan.summary(sort_key).alias(name) for name, scan in scans.items()]
        )
        window = Window.partitionBy(*self._keys).orderBy(SLICE)
        cross_slice = [
            scan.across(col(name), window).alias(name) for name, scan in scans.items()
        ]
        return summaries.select(
            *self._keys, SLICE, struct(*cross_slice).alias("_carried")
        )
