"""Access to the tables stored in a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from deskfunnel import schemas
from deskfunnel.config import DateWindow
from deskfunnel.schemas import INT, LONG, TEXT, TIME, build_struct
from deskfunnel.sources.inputs import table_path
from deskfunnel.sources.manifests import ManifestStore, TableSpec
from deskfunnel.sources.scratch import new_scratch_path
from deskfunnel.sources.tables import Table

# Store `arrival` with each log row so streams can distinguish corrections from stale duplicates.
LOGS = TableSpec(
    "logs",
    build_struct(schemas.STORED_LOGS, arrival=schemas.ARRIVAL),
    ("id",),
    dated_by="created_at",
)
USERS = TableSpec("users", schemas.STORED_USERS, ("id",))
QUARANTINE = TableSpec(
    "quarantine",
    build_struct(
        source=TEXT,
        source_id=LONG,
        entry_no=INT,
        arrived_at=TIME,
        reason=TEXT,
        payload=TEXT,
    ),
    ("source_id", "entry_no", "source", "arrived_at"),
    dated_by="arrived_at",
)


class Warehouse:
    """Manages the logs, users, quarantine and derived tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[TableSpec, Table] = {}
        self.logs = self.table(LOGS)
        self.users = self.table(USERS)
        self.quarantine = self.table(QUARANTINE)

    @classmethod
    def temporary(cls, spark: SparkSession, data_dir: str | None = None) -> "Warehouse":
        """Create a warehouse in the shared scratch directory.

        It starts empty, or with the stored logs and users in `data_dir`, which are never modified.
        """
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        if data_dir is not None:
            warehouse.logs.create_if_absent(adopt=table_path(data_dir, "stored_logs"))
            warehouse.users.create_if_absent(adopt=table_path(data_dir, "stored_users"))
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table for `spec`, which need not exist yet."""
        if spec not in self._tables:
            self._tables[spec] = Table(self.spark, f"{self.root}/{spec.name}", spec)
        return self._tables[spec]

    def open(self, name: str) -> Table:
        """Open an existing table using the spec in its latest manifest."""
        manifest = ManifestStore(self.spark, f"{self.root}/{name}").newest()
        if manifest is None:
            raise FileNotFoundError(f"there is no table {name} in {self.root}")
        return self.table(manifest.spec)

    def read_logs(self, window: DateWindow | None = None) -> DataFrame:
        """Read the 14 public columns of the logs table, optionally limited to a date window."""
        return self.logs.read(window and window.days()).drop("arrival")

    def read_users(self) -> DataFrame:
        """Read the users table, which is empty until the first sync."""
        return self.users.create_if_absent().read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and return the written rows."""
        table = self.table(TableSpec(name, df.schema.toNullable()))
        table.replace(df)
        return table.read()
