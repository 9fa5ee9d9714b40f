"""Validation, flattening and agent lookups for the user directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from deskfunnel.config import PAGE_SIZE
from deskfunnel.functions.entries import user_rejection_reason
from deskfunnel.functions.ids import matching_number, to_number
from deskfunnel.operators.entries import paginate
from deskfunnel.schemas import USER_KEYS
from deskfunnel.sources.records import ENVELOPE_COLUMNS, with_rejection_reason


def filter_active_users(records: DataFrame) -> DataFrame:
    """Keep the records or pages where `banned` is explicitly false; nulls are dropped."""
    return records.filter(~col("banned"))


def flatten_users(records: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Flatten each record to the four directory columns, plus `extra_columns`."""
    return records.select(
        "id",
        col("full_name.firstName").alias("first_name"),
        col("full_name.lastName").alias("last_name"),
        col("user_role.name").alias("role_name"),
        *extra_columns,
    )


def get_valid_users(records: DataFrame) -> DataFrame:
    """Return the valid records, flattened, with `banned` and `arrival`."""
    return flatten_users(
        records.filter(user_rejection_reason().isNull()), "banned", "arrival"
    )


def validate_users(records: DataFrame) -> DataFrame:
    """Return the records a sync must process, flattened, with `arrival`, `reason` and `payload`.

    `reason` is null for valid records of unbanned users, and set for failed pages and invalid records.
    """
    validation_columns = user_rejection_reason().alias("fault"), struct(
        *USER_KEYS, "banned"
    ).alias("whole")
    validated = with_rejection_reason(
        flatten_users(records, "banned", *ENVELOPE_COLUMNS, *validation_columns)
    )
    return validated.filter(col("reason").isNotNull() | ~col("banned"))


def limit_users(users: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the first `limit` users with their `place`: numeric ids by value, then others as text."""
    numeric_id = to_number(col("id"))
    ranked = users.withColumn("_rank", struct(numeric_id.isNull(), numeric_id))
    return paginate(ranked, 1, limit, ["_rank", "id"]).drop("_rank")


def join_users(rows: DataFrame, users: DataFrame, how: str = "left") -> DataFrame:
    """Join the directory on `user_id` to add each user's names and role.

    Aggregate by user first, so that a high-volume login cannot skew the join. The directory grows
    with the company, so there is no broadcast hint; Spark decides based on its size.
    """
    directory = users.select(
        matching_number(col("id")).alias("user_id"),
        "first_name",
        "last_name",
        "role_name",
    )
    return rows.join(directory.filter(col("user_id").isNotNull()), "user_id", how)
