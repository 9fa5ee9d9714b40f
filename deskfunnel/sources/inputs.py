"""Readers for a data directory that stores each input table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.schemas import INPUT_TABLES
from deskfunnel.sources.pages import rebalance_pages
from deskfunnel.sources.records import entries_from_feed, users_from_exports

FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from `path` using the declared schema of the named input table."""
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory without transforming it."""
    return read_table(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they land."""
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed audit-log responses, rebalanced for parsing."""
    return rebalance_pages(scan(spark, data_dir, "log_pages"))


def read_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered `order_changes` audit feed, with one entry per delivery."""
    return entries_from_feed(scan(spark, data_dir, "order_changes"))


def stored_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log written by previous loads, with one row per status change."""
    return scan(spark, data_dir, "stored_logs")


def user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed user-directory responses, rebalanced for parsing."""
    return rebalance_pages(scan(spark, data_dir, "user_pages"))


def read_exported_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-directory exports in `user_records`, with one record per user delivery."""
    return users_from_exports(scan(spark, data_dir, "user_records"))


def stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user directory written by previous loads, with one row per user."""
    return scan(spark, data_dir, "stored_users")
