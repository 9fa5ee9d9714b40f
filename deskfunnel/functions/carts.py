"""Helpers for cart category ids, as arrays and as the comma-delimited strings stored in the log."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    split,
)


def category_ids(order: Column) -> Column:
    """Extract each cart item's category id from a snapshot, preserving order and duplicates."""
    return order["cart"]["items"]["sku"]["item"]["category"]["id"]


def encode_id_list(ids: Column) -> Column:
    """Join and wrap ids with commas, e.g. `,1,8,`. An empty array encodes as `,,`."""
    return concat(lit(","), array_join(ids, ","), lit(","))


def decode_id_list(encoded_ids: Column) -> Column:
    """Split an encoded id list, dropping empty elements. Null decodes to an empty array."""
    return array_remove(split(coalesce(encoded_ids, lit("")), ","), "")


def distinct_ids(encoded_ids: Column) -> Column:
    """Return the distinct ids in an encoded list, sorted lexicographically."""
    return sort_array(array_distinct(decode_id_list(encoded_ids)))


def first_id(encoded_ids: Column) -> Column:
    """Return the first id in an encoded list (the cart's main product), or null if it is empty."""
    return get(decode_id_list(encoded_ids), 0)


def id_list_contains(encoded_ids: Column, target_id: str) -> Column:
    """Check whether an encoded list contains the exact id, so 8 matches neither 18 nor 80."""
    return coalesce(encoded_ids.contains(f",{target_id},"), lit(False))
