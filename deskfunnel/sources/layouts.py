"""Table partitioning by day or by key. Partitions are identified by their directory names."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    isnull,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)

from deskfunnel.sources.files import Folder

# Each task writes one file per table partition in its data. Up to this many partitions per task,
# or this many files in total, writing directly is cheaper than shuffling by partition first.
FEW_PARTITIONS = 7
FEW_FILES = 1000

KEYS_PER_RANGE = 50_000
KEY_PARTITIONS = 512

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partitions identified by date or name. None represents rows with a null date or key.
Partitions = Collection[date | str | None]


def partition_names(partitions: Partitions) -> set[str]:
    """Convert partition values to partition names."""
    return {str(partition or NULL_PARTITION) for partition in partitions}


@dataclass(frozen=True)
class PartitionLayout(ABC):
    """A partitioning scheme based on a value derived from one column."""

    column: str | None
    label: ClassVar[str]

    @abstractmethod
    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""

    def within(self, partitions: Partitions) -> Column:
        """Return a predicate matching rows in the given partitions; it never evaluates to null."""
        name = coalesce(self.value().cast("string"), lit(NULL_PARTITION))
        return name.isin(sorted(partition_names(partitions)))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows belong to."""
        values = df.select(self.value().alias("value")).distinct()
        return partition_names(
            [name for (name,) in values.selectExpr("string(value)").collect()]
        )

    def needs_regrouping(self, df: DataFrame) -> bool:
        """Return whether `df` should be rebalanced before writing.

        This is the case if a direct write would create many small files or leave most cores idle.
        """
        task_partitions = df.select(
            spark_partition_id().alias("task"), self.value()
        ).distinct()
        num_files, num_tasks = task_partitions.agg(
            count("*"), count_distinct("task")
        ).first()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return (
            num_files > max(FEW_FILES, FEW_PARTITIONS * num_tasks)
            or 2 * num_tasks <= num_cores
        )

    def write(self, df: DataFrame, path: str, rebalance: bool) -> list[str]:
        """Write `df` to a new directory, optionally rebalanced, and return the partition names."""
        output = df.withColumn(self.label, self.value())
        if rebalance:
            # Rebalancing coalesces small partitions and splits large ones across tasks.
            output = output.hint("rebalance", self.label)
        output.write.partitionBy(self.label).parquet(path)
        return self.partitions_in(df.sparkSession, path)

    def partitions_in(self, spark: SparkSession, path: str) -> list[str]:
        """List the names of the partitions written under `path`."""
        prefix = f"{self.label}="
        names = Folder(spark, path).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def folder_of(self, path: str, name: str) -> str:
        """Return the directory of the named partition under `path`."""
        return f"{path}/{self.label}={name}"


class DailyLayout(PartitionLayout):
    """One partition per day of a date or timestamp column."""

    label = "day"

    def value(self) -> Column:
        return col(self.column).cast("date")

    def within(self, partitions: Partitions) -> Column:
        names = partition_names(partitions)
        include_nulls = lit(NULL_PARTITION in names)
        null_match = isnull(self.column) & include_nulls
        dates = [lit(name).cast("date") for name in sorted(names - {NULL_PARTITION})]
        if not dates:
            return null_match
        # The IN list implies this range, but only the range is pushed down to Parquet statistics.
        in_range = self.value().between(
            array_min(array(*dates)), array_max(array(*dates))
        )
        return (null_match | in_range) & coalesce(
            self.value().isin(*dates), include_nulls
        )


class KeyRangeLayout(PartitionLayout):
    """Ranges of consecutive ids, assigned round-robin to a bounded number of partitions.

    With sequential ids, a batch's recent keys fall into a few partitions, and an old key adds only
    its own partition. Ids that are not a number with an optional prefix are hash-partitioned.
    """

    label = "key_range"

    def value(self) -> Column:
        key = col(self.column).cast("string")
        numeric_id = regexp_extract(key, r"\A[^0-9]*([0-9]+)\z", 1).try_cast("long")
        bucket = coalesce(floor(numeric_id / KEYS_PER_RANGE), xxhash64(key))
        return pmod(bucket, lit(KEY_PARTITIONS))


class UnpartitionedLayout(PartitionLayout):
    """A single partition for all rows, rewritten in full on every change."""

    label = "day"

    def value(self) -> Column:
        return lit(None)

    def partitions_of(self, df: DataFrame) -> set[str]:
        return {NULL_PARTITION}

    def needs_regrouping(self, df: DataFrame) -> bool:
        return False

    def write(self, df: DataFrame, path: str, rebalance: bool) -> list[str]:
        df.write.parquet(self.folder_of(path, NULL_PARTITION))
        return [NULL_PARTITION]
