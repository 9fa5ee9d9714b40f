"""Explicit schemas for the CRM responses and the six input tables. No schema is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct with the fields of `bases` followed by the nullable `fields`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a struct containing only the named fields of `schema`."""
    return StructType([schema[name] for name in names])


_ID_REF = build_struct(id=TEXT)
_FULL_NAME = build_struct(firstName=TEXT, lastName=TEXT)
_ROLE = build_struct(name=TEXT)

ORDER = build_struct(
    id=TEXT,
    cart=build_struct(
        total=DOUBLE,
        items=ArrayType(
            build_struct(sku=build_struct(item=build_struct(category=_ID_REF)))
        ),
    ),
    data=build_struct(userFields=ArrayType(build_struct(value=_ID_REF))),
    status=build_struct(id=TEXT, name=TEXT),
)

# Schemas of the response payloads under `data.logsFetcher` and `data.usersFetcher`.
LOG_CONTENT = build_struct(
    log=ArrayType(
        build_struct(
            id=TEXT,
            createdAt=TEXT,
            performer=_ID_REF,
            action=TEXT,
            old=ORDER,
            new=ORDER,
            duration=LONG,
        )
    ),
    pageInfo=build_struct(
        itemsCount=LONG, pageSize=LONG, pageNumber=LONG, pagesCount=LONG
    ),
)
USER_CONTENT = build_struct(
    users=ArrayType(build_struct(id=TEXT, name=_FULL_NAME, role=_ROLE))
)
LOG_SUMMARY = build_struct(
    select_fields(LOG_CONTENT, "pageInfo"), log=ArrayType(_ID_REF)
)

# Mappings from column name to JSON key for decoded audit entries and users.
ENTRY_KEYS = {
    "id": "id",
    "created_at": "createdAt",
    "performer": "performer",
    "action_type": "action",
    "old_order": "old",
    "new_order": "new",
    "duration": "duration",
}
USER_KEYS = {"id": "id", "full_name": "name", "user_role": "role"}

# A record's arrival time, source page or delivery id, and position in the page (0 if unpaged).
# Comparing these structs orders records by arrival.
ARRIVAL = build_struct(at=TIME, source_id=LONG, entry_no=INT)

LOG_PAGES = build_struct(
    page_id=LONG,
    fetched_at=TIME,
    load_id=LONG,
    entity_type=TEXT,
    performer_type=TEXT,
    start_date=DATE,
    end_date=DATE,
    page_number=INT,
    http_status=INT,
    body=TEXT,
)
ORDER_CHANGES = build_struct(
    delivery_id=LONG,
    received_at=TIME,
    entity_type=TEXT,
    performer_type=TEXT,
    id=TEXT,
    created_at=TEXT,
    performer=_ID_REF,
    action_type=TEXT,
    old_order=ORDER,
    new_order=ORDER,
    duration=LONG,
)
STORED_LOGS = build_struct(
    id=TEXT,
    created_at=TIME,
    user_id=LONG,
    new_resp_user_id=TEXT,
    old_resp_user_id=TEXT,
    order_id=LONG,
    old_status_id=LONG,
    old_status_name=TEXT,
    new_status_id=LONG,
    new_status_name=TEXT,
    cart_total=DOUBLE,
    duration=LONG,
    new_category_id=TEXT,
    old_category_id=TEXT,
)
USER_PAGES = build_struct(
    page_id=LONG,
    fetched_at=TIME,
    banned=BOOLEAN,
    page_number=INT,
    http_status=INT,
    body=TEXT,
)
USER_RECORDS = build_struct(
    record_id=LONG,
    fetched_at=TIME,
    id=TEXT,
    full_name=_FULL_NAME,
    user_role=_ROLE,
    banned=BOOLEAN,
)
STORED_USERS = build_struct(id=TEXT, first_name=TEXT, last_name=TEXT, role_name=TEXT)

INPUT_TABLES = {
    "log_pages": LOG_PAGES,
    "order_changes": ORDER_CHANGES,
    "stored_logs": STORED_LOGS,
    "user_pages": USER_PAGES,
    "user_records": USER_RECORDS,
    "stored_users": STORED_USERS,
}
