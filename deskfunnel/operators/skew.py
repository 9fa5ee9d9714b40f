"""Hot key detection, with skew-aware joins and aggregations.

A shared login or a test order can account for a third of the log. Plain aggregates handle this
through partial aggregation, but a join or window would shuffle all of that key's rows to one task.

Sampling only affects partitioning. Every row is processed and results are exact, regardless of
which hot keys are detected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from deskfunnel.operators.keyed import join_null_safe

SAMPLE_RATE = 0.001
# The rate is lowered to cap the sample at this size, which bounds all collected or broadcast data.
MAX_SAMPLE_ROWS = 50_000
# A key is hot if it appears in at least this many sampled rows.
MIN_SAMPLE_HITS = 5

SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame, at most `MAX_SAMPLE_ROWS / MIN_SAMPLE_HITS` of them."""

    keys: Sequence[str]
    # One row per hot key, with its sample count (`_hits`) and sorted sample positions (`_cuts`).
    table: DataFrame
    most_hits: int

    def attach(self, rows: DataFrame, column: str) -> DataFrame:
        """Add the `_hits` or `_cuts` column, which is null for keys that are not hot."""
        return self._join(rows, "left", column)

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return self._join(rows, "left_semi")

    def ordinary_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str, *columns: str) -> DataFrame:
        hot_keys = broadcast(self.table.select(*self.keys, *columns))
        return join_null_safe(rows, hot_keys, self.keys, how)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (), weight: int = 1
) -> HotKeys | None:
    """Count the rows and sample their key and order columns to find hot keys, or return None.

    `weight` is the cost of processing one of these rows relative to a typical row.
    """
    position = struct(*order) if order else lit(0)
    rate = min(1.0, SAMPLE_RATE * weight, MAX_SAMPLE_ROWS / max(rows.count(), 1))
    sample = rows.select(*keys, position.alias("_position")).sample(rate, seed=0)
    key_counts = sample.groupBy(*keys).agg(
        count("*").alias("_hits"), sort_array(collect_list("_position")).alias("_cuts")
    )
    hot_keys = key_counts.filter(col("_hits") >= MIN_SAMPLE_HITS).toArrow()
    if hot_keys.num_rows == 0:
        return None
    table = rows.sparkSession.createDataFrame(hot_keys, key_counts.schema)
    return HotKeys(keys, table, pc.max(hot_keys["_hits"]).as_py())


class Salting:
    """Salts a join to distribute the skewed side's hot keys across tasks.

    Join `scatter(skewed side)` to `replicate(other side)` on `join_keys`. If there are no hot
    keys, both sides are returned unchanged.
    """

    def __init__(self, skewed: DataFrame, keys: Sequence[str]):
        self._hot = find_hot_keys(skewed, keys)
        self._most_salts = 4 * skewed.sparkSession.sparkContext.defaultParallelism
        self.join_keys = [*keys] if self._hot is None else [*keys, SALT]

    def scatter(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row a salt by hashing `spread_by`, which should vary within a key."""
        return self._salted(rows, pmod(xxhash64(spread_by), self._salt_count()))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._salted(rows, explode(sequence(lit(0), self._salt_count() - 1)))

    def _salt_count(self) -> Column:
        return least(coalesce("_hits", lit(1)), lit(self._most_salts))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows
        return self._hot.attach(rows, "_hits").withColumn(SALT, salt).drop("_hits")


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left-sided equi-join, salting the hot keys of `skewed` to balance tasks."""
    salting = Salting(skewed, keys)
    salted = salting.scatter(skewed, spread_by)
    return salted.join(salting.replicate(other), salting.join_keys, how).drop(SALT)


def aggregate_in_steps(
    rows: DataFrame, key: str, *steps: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with every step's aggregates; a step may reference earlier results.

    This supports queries like "the first shipment after the last approval". Non-hot keys need one
    shuffle for all steps. Rows with hot keys are never shuffled: each step joins them to a
    broadcast of one row per hot key and partially aggregates them within their partitions.
    """
    hot_keys = find_hot_keys(rows, [key])
    if hot_keys is None:
        return _aggregate_steps_by_window(rows, key, steps)
    non_hot = _aggregate_steps_by_window(hot_keys.ordinary_rows(rows), key, steps)
    return non_hot.unionByName(
        _aggregate_steps_by_broadcast(rows, key, steps, hot_keys.table.select(key))
    )


def _aggregate_steps_by_window(
    rows: DataFrame, key: str, steps: Sequence[Mapping[str, Column]]
) -> DataFrame:
    *earlier_steps, last_step = steps
    key_window = Window.partitionBy(key)
    for step in earlier_steps:
        rows = rows.withColumns(
            {name: expr.over(key_window) for name, expr in step.items()}
        )
    return _aggregate(
        rows, [key, *(name for step in earlier_steps for name in step)], last_step
    )


def _aggregate_steps_by_broadcast(
    rows: DataFrame,
    key: str,
    steps: Sequence[Mapping[str, Column]],
    hot_keys: DataFrame,
) -> DataFrame:
    result = hot_keys
    for step in steps:
        result = _aggregate(
            join_null_safe(rows, broadcast(result), [key]), result.columns, step
        )
    return result


def _aggregate(
    rows: DataFrame, group_keys: Sequence[str], step: Mapping[str, Column]
) -> DataFrame:
    return rows.groupBy(*group_keys).agg(
        *[expr.alias(name) for name, expr in step.items()]
    )
