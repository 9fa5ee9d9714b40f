"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from deskfunnel.operators.sequences import Sequences, key_total, running_sum
from deskfunnel.sources.scratch import materialize


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Build a cumulative histogram for `percentile`, with one row per group and distinct value.

    `frequency` is the row count for each value, or 0 for null. Additional `aggregates` are
    computed in the same pass to avoid a second scan. By contrast, Spark's built-in exact
    percentile collects all of a group's values in a single task's memory.
    """
    frequency = col("frequency")
    value_counts = df.groupBy(*keys, value_column).agg(
        count(value_column).alias("frequency"), *aggregates
    )
    histogram = materialize(value_counts, "histogram")
    return Sequences(histogram, keys, [value_column]).scan(
        histogram, _last_place=running_sum(frequency), _places=key_total(frequency)
    )


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate a ranked histogram to its nearest-rank percentile: rank ceil(percent * n / 100)."""
    reaches_percentile = col("_last_place") * 100 >= col("_places") * percent
    return F.min(when(reaches_percentile, col(value_column)))
