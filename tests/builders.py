"""Builders for test input rows. All users, orders and responses in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from deskfunnel.schemas import ENTRY_KEYS, INPUT_TABLES, USER_KEYS

NOON = datetime(2024, 9, 12, 12)
NEXT_MORNING = datetime(2024, 9, 13, 1)


def snapshot(order_id, status, total=100, categories=(), responsible=()) -> dict:
    """Build a CRM order snapshot. A None in `responsible` becomes a user field with no value."""
    items = [
        {"sku": {"item": {"category": {"id": _str_or_none(category)}}}}
        for category in categories
    ]
    fields = [
        {} if user_id is None else {"value": {"id": str(user_id)}}
        for user_id in responsible
    ]
    return {
        "id": _str_or_none(order_id),
        "cart": {"total": total, "items": items},
        "data": {"userFields": fields},
        "status": {"id": _str_or_none(status), "name": f"status_{status}"},
    }


def entry(entry_id, old_status=4, new_status=3, /, **overrides) -> dict:
    """Build a valid audit entry in the API response format."""
    return {
        "id": entry_id,
        "createdAt": str(NOON),
        "performer": {"id": "1"},
        "action": "UPDATE",
        "old": snapshot(100, old_status),
        "new": snapshot(100, new_status),
        "duration": 60,
        **overrides,
    }


def person(user_id, first="Ann", last="Lee", role="Sales") -> dict:
    """Build a user directory record in the API response format."""
    return {
        "id": user_id,
        "name": {"firstName": first, "lastName": last},
        "role": {"name": role},
    }


def log_body(entries, **page_info) -> str:
    return json.dumps(
        {"data": {"logsFetcher": {"log": entries, "pageInfo": page_info}}}
    )


def user_body(users) -> str:
    return json.dumps({"data": {"usersFetcher": {"users": users}}})


def log_page(page_id: int, entries=(), /, **overrides) -> dict:
    return {
        "page_id": page_id,
        "fetched_at": NEXT_MORNING,
        "load_id": 1,
        "entity_type": "Order",
        "performer_type": "User",
        "start_date": date(2024, 9, 12),
        "end_date": date(2024, 9, 13),
        "page_number": 1,
        "http_status": 200,
        "body": log_body(entries),
        **overrides,
    }


def user_page(page_id: int, users=(), /, **overrides) -> dict:
    return {
        "page_id": page_id,
        "fetched_at": NEXT_MORNING,
        "banned": False,
        "page_number": 1,
        "http_status": 200,
        "body": user_body(users),
        **overrides,
    }


def delivery(delivery_id: int, audit_entry: dict, /, **overrides) -> dict:
    return {
        "delivery_id": delivery_id,
        "received_at": NEXT_MORNING,
        "entity_type": "Order",
        "performer_type": "User",
        **{column: audit_entry.get(key) for column, key in ENTRY_KEYS.items()},
        **overrides,
    }


def user_record(record_id: int, user: dict, /, **overrides) -> dict:
    return {
        "record_id": record_id,
        "fetched_at": NEXT_MORNING,
        "banned": False,
        **{column: user.get(key) for column, key in USER_KEYS.items()},
        **overrides,
    }


def make_log_row(
    log_id, old_status, new_status, /, minute: float = 0, **overrides
) -> dict:
    """Build a stored log row created `minute` minutes after noon."""
    return {
        "id": str(log_id),
        "created_at": NOON + timedelta(minutes=minute),
        "user_id": 1,
        "order_id": 100,
        "old_status_id": old_status,
        "new_status_id": new_status,
        **overrides,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _str_or_none(value) -> str | None:
    return None if value is None else str(value)
