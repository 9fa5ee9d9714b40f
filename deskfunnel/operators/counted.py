"""Salted joins that detect hot keys from existing key counts instead of sampling."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

MIN_ROWS_PER_SALT = 5_000
# A hot key holds more than 1 / MAX_HOT_KEYS of all rows, which bounds the broadcast size.
MAX_HOT_KEYS = 10_000

# The random suffix avoids collisions with the caller's column names.
_SALT_COLUMN = f"salt_{uuid4().hex}"


class SkewAwareTable:
    """A materialized table with one row per key and a positive count of matching rows to join.

    The counts in `count_column` only affect partitioning, so estimates are sufficient.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], count_column: str):
        total_count, max_count = table.agg(
            F.sum(count_column), F.max(count_column)
        ).first()
        rows_per_salt = max(MIN_ROWS_PER_SALT, (total_count or 0) / MAX_HOT_KEYS)
        self.table = table
        self.has_hot_keys = (max_count or 0) > rows_per_salt
        self._keys = list(keys)
        self._salts = ceil(col(count_column) / rows_per_salt)

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the table, salting hot keys. Supports inner and left-sided joins.

        The salt is derived from the partition id, so even identical rows are spread out and a
        retried task produces the same salts. Spark may still broadcast a small table.
        """
        if not self.has_hot_keys:
            return rows.join(self.table, self._keys, how)
        hot_keys = self.table.filter(self._salts > 1).select(
            *self._keys, self._salts.alias(_SALT_COLUMN)
        )
        salt = spark_partition_id() % coalesce(_SALT_COLUMN, lit(1))
        salted = rows.join(broadcast(hot_keys), self._keys, "left").withColumn(
            _SALT_COLUMN, salt
        )
        replicated = self.table.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), self._salts - 1))
        )
        return salted.join(replicated, [*self._keys, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )
