"""Load jobs for the user directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from deskfunnel.operators.keyed import keep_latest
from deskfunnel.operators.sequences import (
    Sequences,
    next_row,
    previous_row,
    running_sum,
)
from deskfunnel.operators.users import validate_users, get_valid_users
from deskfunnel.sources.quarantine import admitted
from deskfunnel.sources.warehouse import Warehouse

_TRACKED_COLUMNS = ("first_name", "last_name", "role_name", "banned")


def sync_users(warehouse: Warehouse, records: DataFrame, strict: bool = False) -> None:
    """Upsert the latest non-banned record for each user.

    Users are never deleted, so former and banned users keep their names in reports. Failed pages
    and invalid records are quarantined, and fail the job only if `strict` is set.
    """
    with admitted(
        validate_users(records), warehouse.quarantine, strict
    ) as active_users:
        warehouse.users.create_if_absent().merge(active_users)


def user_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's name, department and ban status.

    A version is valid from the first export that contains it until the next version begins. A
    user's absence from an export does not close the current version. Records with the same user
    and fetch time are deduplicated, keeping the last one.
    """
    snapshots = get_valid_users(records).withColumn("valid_from", col("arrival.at"))
    by_user = Sequences(snapshots, ["id"], ["valid_from"])
    with_previous = by_user.scan(
        keep_latest(snapshots, ["id", "valid_from"]),
        before=previous_row(*_TRACKED_COLUMNS),
    )
    changes = with_previous.filter(~col("before").eqNullSafe(struct(*_TRACKED_COLUMNS)))
    versions = by_user.scan(
        changes, number=running_sum(lit(1)), after=next_row("valid_from")
    )
    return versions.select(
        "id",
        col("number").cast("int").alias("version_no"),
        *_TRACKED_COLUMNS,
        "valid_from",
        col("after.valid_from").alias("valid_to"),
    )
