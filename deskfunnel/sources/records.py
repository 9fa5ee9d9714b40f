"""Normalize audit entries and user-directory records to a common structure across sources.

In addition to the record columns, each DataFrame has:

- `source`, the input type, and `arrival`, which orders duplicate deliveries;
- `failure` and `failed_body`, which are set only on the single row representing a failed page or
  a record with a type mismatch. That row's record columns are null, so filters on those columns
  exclude it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from deskfunnel.sources.pages import LOG_PAGE, USER_PAGE, parse_records_and_failures

ENVELOPE_COLUMNS = ("source", "arrival", "failure", "failed_body")


def entries_from_pages(log_pages: DataFrame) -> DataFrame:
    """Extract audit entries from landed responses."""
    return parse_records_and_failures(log_pages, LOG_PAGE).withColumn(
        "source", lit("log_pages")
    )


def entries_from_feed(order_changes: DataFrame) -> DataFrame:
    """Convert the parsed feed to audit entries."""
    return _add_envelope(order_changes, "order_changes", "received_at", "delivery_id")


def users_from_pages(user_pages: DataFrame) -> DataFrame:
    """Extract user-directory records from landed responses."""
    return parse_records_and_failures(user_pages, USER_PAGE).withColumn(
        "source", lit("user_pages")
    )


def users_from_exports(user_records: DataFrame) -> DataFrame:
    """Convert parsed exports to user-directory records."""
    return _add_envelope(user_records, "user_records", "fetched_at", "record_id")


def drop_failures(records: DataFrame) -> DataFrame:
    """Filter out failure rows and keep only the record columns and `arrival`."""
    return records.filter(isnull("failure")).drop("source", "failure", "failed_body")


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Combine page failures and validation errors into `reason`, and add each reject's `payload`.

    Expects each record's validation error in `fault`, and the struct to use as its payload in
    `whole`.
    """
    as_json = when(isnotnull("fault"), to_json("whole", {"ignoreNullFields": "false"}))
    payload = when(isnotnull("failure"), col("failed_body")).otherwise(as_json)
    flagged = records.withColumns(
        {"reason": coalesce("failure", "fault"), "payload": payload}
    )
    return flagged.drop("failure", "failed_body", "fault", "whole")


def _add_envelope(
    df: DataFrame, source: str, time_column: str, id_column: str
) -> DataFrame:
    arrival = struct(
        col(time_column).alias("at"),
        col(id_column).alias("source_id"),
        lit(0).alias("entry_no"),
    )
    null_failure_columns = dict.fromkeys(
        ["failure", "failed_body"], lit(None).cast("string")
    )
    envelope_columns = {
        "source": lit(source),
        "arrival": arrival,
        **null_failure_columns,
    }
    return df.withColumns(envelope_columns).drop(time_column, id_column)
