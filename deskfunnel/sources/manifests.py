"""Manifests: small JSON files that describe a table's contents, one per version."""

import json
import logging
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from deskfunnel.sources.files import Folder
from deskfunnel.sources.layouts import (
    DailyLayout,
    KeyRangeLayout,
    PartitionLayout,
    UnpartitionedLayout,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and key, and the column that partitions it by day or key range."""

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    dated_by: str | None = None
    ranged_by: str | None = None

    def layout(self) -> PartitionLayout:
        """Return the table's partition layout."""
        if self.ranged_by:
            return KeyRangeLayout(self.ranged_by)
        return (
            DailyLayout(self.dated_by) if self.dated_by else UnpartitionedLayout(None)
        )


@dataclass(frozen=True)
class Manifest:
    """One version of a table. Version 0 stands for a table that does not exist yet."""

    spec: TableSpec
    version: int = 0
    # Path to external Parquet data that backs every partition not listed in `partitions`.
    adopted: str | None = None
    # Maps each partition to the write containing its data, or to None if it has been emptied.
    partitions: dict[str, str | None] = field(default_factory=dict)
    progress: int | None = None

    def is_empty(self) -> bool:
        """Return whether this version references no data files."""
        return not (self.adopted or any(self.partitions.values()))


class ManifestStore:
    """Reads and commits the versioned manifests of the table at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/versions")
        self._newest: Manifest | None = None

    def newest(self) -> Manifest | None:
        """Return the latest manifest, even if another job committed it, or None if none exists."""
        if self._newest is None:
            names = [name for name in self._folder.names() if name.endswith(".json")]
            cached = 0
            version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        else:
            cached = version = self._newest.version
        while self._folder.holds(_manifest_file_name(version + 1)):
            version += 1
        if version > cached:
            self._newest = self.at(version)
        return self._newest

    def at(self, version: int) -> Manifest:
        """Read the manifest for the given version."""
        return _parse_manifest(self._folder.read_text(_manifest_file_name(version)))

    def commit(self, updated: Manifest) -> None:
        """Commit `updated` as `updated.version + 1`; fail if that version already exists."""
        manifest = replace(updated, version=updated.version + 1)
        text = json.dumps(
            asdict(manifest), default=StructType.jsonValue, ensure_ascii=False
        )
        self._folder.create(_manifest_file_name(manifest.version), text.encode())
        self._newest = manifest
        _log.info("Committed version %d of %s", manifest.version, manifest.spec.name)


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_manifest(text: str) -> Manifest:
    fields = json.loads(text)
    spec = fields.pop("spec")
    spec |= {"schema": StructType.fromJson(spec["schema"]), "keys": tuple(spec["keys"])}
    return Manifest(TableSpec(**spec), **fields)
