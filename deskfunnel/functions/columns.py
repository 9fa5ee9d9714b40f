"""Helpers that prevent repeated evaluation of expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(value: Column, name: str) -> Column:
    """Wrap a column so that it is evaluated only in the select that defines it.

    Catalyst inlines an ordinary column's expression into every downstream filter on it, which
    would parse a page or traverse a snapshot repeatedly. A generator blocks that pushdown.
    """
    return explode(array(value)).alias(name)


def let_binding(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` as one expression, evaluating `value` once however often it is used."""
    return transform(array(value), func)[0]
