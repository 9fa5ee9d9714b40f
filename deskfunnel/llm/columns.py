"""Column helpers that let operators avoid name collisions with the caller's columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct


def text_or_empty(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add fields of a Python UDF's struct result as columns; Spark evaluates the UDF only once."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not among the lowercased column names of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Select temporary columns plus the original row as a struct, for `unpack_rows` to restore."""
    columns = [value.alias(name) for name, value in temp_columns.items()]
    return df.select(*columns, struct("*").alias("row"))


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the original rows from the struct created by `pack_rows`."""
    return df.select("row.*")
