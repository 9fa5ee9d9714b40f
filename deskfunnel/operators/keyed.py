"""Key-based operators: deduplication, joins and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnull, lit, row_number

MAX_BROADCAST_ROWS = 500_000


def keep_latest(
    df: DataFrame, keys: Sequence[str] = ("id",), order: Column | str = "arrival"
) -> DataFrame:
    """Deduplicate by key, keeping the entire latest row by `order`, including its nulls.

    Spark plans this as a window group limit before and after the shuffle. Each task emits only
    its latest row per key, so heavily duplicated keys do not cause skew.
    """
    newest_first = Window.partitionBy(*keys).orderBy(desc(order))
    ranked = df.withColumn("_recency", row_number().over(newest_first))
    return ranked.filter(col("_recency") == 1).drop("_recency")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner and left-sided joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def in_key_range(batch: DataFrame, key: str) -> Column:
    """Check whether a row's key is null or within the batch's min/max range.

    The range is pushed down to Parquet statistics, so old files are skipped if keys grow over time.
    """
    # Only literals are pushed down. Collecting them as strings avoids Python time zone conversion.
    bounds = batch.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    min_key, max_key = (lit(bound).cast(batch.schema[key].dataType) for bound in bounds)
    return col(key).between(min_key, max_key) | isnull(key)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and, if small, broadcast it to avoid a shuffle."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def upsert_rows(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Upsert `batch` into `existing`, fully replacing rows whose keys match."""
    return join_null_safe(existing, batch, keys, "left_anti").union(
        batch.select(*existing.columns)
    )


def filter_newer_rows(
    batch: DataFrame, existing: DataFrame, key: str, order: Column
) -> DataFrame:
    """Drop `batch` rows whose key already exists with an equal or greater `order` value."""
    existing_versions = existing.select(key, order).toDF("_rival", "_rival_order")
    is_stale = (col(key) == col("_rival")) & (col("_rival_order") >= order)
    return batch.join(existing_versions, is_stale, "left_anti")
