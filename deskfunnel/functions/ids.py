"""Conversions between the CRM's string ids and the numeric ids stored in the log."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def is_numeric(text: Column) -> Column:
    """Check whether an id consists solely of 1 to 18 ASCII digits. Null input returns null."""
    return text.rlike(r"\A[0-9]{1,18}\z")


def to_number(text: Column) -> Column:
    """Cast a numeric id to long, returning null for any other input."""
    return when(is_numeric(text), text.try_cast("long"))


def matching_number(user_id: Column) -> Column:
    """Cast a directory user id to long if it is in canonical decimal form; otherwise return null.

    `7` returns 7 but `07` returns null, so no two directory users map to the same numeric id.
    """
    numeric_id = user_id.try_cast("long")
    return when(numeric_id.cast("string") == user_id, numeric_id)
