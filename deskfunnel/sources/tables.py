"""Partitioned Parquet tables with atomic, copy-on-write commits.

Overwriting Parquet loses the table if the job fails mid-write, and Spark cannot overwrite a path
it is reading. Each update therefore writes the affected partitions to a new directory with a
regular Spark write, then commits a small JSON manifest that points to that directory:

    logs/versions/0000000007.json     partition-to-directory mapping for version 7
    logs/data/<write>/day=2024-09-12  all rows for one day

Reads are plain Parquet scans. Files are never deleted, and concurrent writers are not supported.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.operators.keyed import in_key_range, join_null_safe
from deskfunnel.sources.files import Folder
from deskfunnel.sources.layouts import FEW_PARTITIONS, Partitions, partition_names
from deskfunnel.sources.manifests import Manifest, ManifestStore, TableSpec

TableTransform = Callable[[DataFrame], DataFrame]


class Table:
    """A versioned table stored at `path`. All write methods are atomic.

    A write can record a `progress` marker, such as a streaming batch ID, in the same commit.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._layout = spec.layout()
        self._manifests = ManifestStore(spark, path)

    @property
    def version(self) -> int:
        """How many changes the table has seen; 0 if it does not exist."""
        return self._current().version

    @property
    def progress(self) -> int | None:
        """The progress marker recorded by the latest commit."""
        return self._current().progress

    def create_if_absent(self, adopt: str | None = None) -> "Table":
        """Create the table if it does not exist, leaving an existing table unchanged.

        A new table is empty unless `adopt` points to existing Parquet data. Those files are
        referenced in place, never copied or modified, and must not be moved.
        """
        if not self.version:
            adopted_path = adopt and Folder(self.spark, adopt).absolute()
            self._manifests.commit(Manifest(self.spec, adopted=adopted_path))
        return self

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later commits do not affect it."""
        return self._rows(self._existing(), partitions)

    def look_up(
        self, batch_df: DataFrame, key: str, partitions: Partitions | None = None
    ) -> DataFrame:
        """Return the rows whose `key` appears in `batch_df`.

        If the table is partitioned by `key`, only the partitions for the batch's keys are read.
        """
        if self._existing().is_empty():
            return self.read()
        if key == self._layout.column:
            stored_df = self.read(self._layout.partitions_of(batch_df))
        else:
            stored_df = self.read(partitions).filter(in_key_range(batch_df, key))
        return join_null_safe(stored_df, batch_df.select(key), [key], "left_semi")

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the target partitions of `df`, plus any that already contain one of its keys."""
        keys = self.spec.keys
        targets = self._layout.partitions_of(df)
        if self._layout.column in (None, *keys) or self._existing().is_empty():
            return targets
        # A correction may move a row to another day, so search the other partitions for its key.
        other_df = self.read().filter(
            in_key_range(df, keys[0]) & ~self._layout.within(targets)
        )
        return targets | self._layout.partitions_of(
            join_null_safe(other_df, df, keys, "left_semi")
        )

    def changed_since(self, version: int) -> set[str] | None:
        """Return the partitions written after `version`, or None if all may have changed."""
        previous = self._manifests.at(version)
        current = self._existing()
        if previous.adopted != current.adopted:
            return None
        return {
            name for name, _ in previous.partitions.items() ^ current.partitions.items()
        }

    def replace(
        self,
        df: DataFrame,
        partition_count: int | None = None,
        progress: int | None = None,
    ) -> None:
        """Overwrite the table with `df`. Passing `partition_count` can avoid a shuffle."""
        version = self.version
        written = self._write(
            df, partition_count is None or partition_count > FEW_PARTITIONS
        )
        self._manifests.commit(Manifest(self.spec, version, None, written, progress))

    def replace_partitions(
        self, df: DataFrame, partitions: Partitions, progress: int | None = None
    ) -> None:
        """Overwrite the given partitions with the rows of `df` that belong to them."""
        filtered_df = df.filter(self._layout.within(partitions))
        self.rewrite(lambda _: filtered_df, partitions, progress=progress)

    def merge(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        touched: Partitions | None = None,
        progress: int | None = None,
    ) -> None:
        """Delete the stored rows in `removed` by key, then upsert `df`.

        Keys in `df` must be unique. Both inputs are read several times, so stage them first. Only
        affected partitions (see `touched_by`) are rewritten; pass them as `touched` if known.
        """
        keys = self.spec.keys
        lookup_columns = list(dict.fromkeys(filter(None, [*keys, self._layout.column])))
        changed_keys_df = df.select(*lookup_columns)
        if removed is not None:
            changed_keys_df = changed_keys_df.union(removed.select(*lookup_columns))

        def apply_merge(stored_df: DataFrame) -> DataFrame:
            unchanged_df = join_null_safe(
                stored_df, changed_keys_df.select(*keys), keys, "left_anti"
            )
            return unchanged_df.union(df.select(*stored_df.columns))

        touched = self.touched_by(changed_keys_df) if touched is None else touched
        self.rewrite(apply_merge, touched, progress=progress)

    def update(
        self, transform: TableTransform, partitions: Partitions | None = None
    ) -> None:
        """Apply a row-wise transform using `rewrite`, normally without a shuffle."""
        self.rewrite(
            transform, partitions, self._layout.needs_regrouping(self.read(partitions))
        )

    def rewrite(
        self,
        transform: TableTransform,
        partitions: Partitions | None = None,
        repartition: bool = True,
        progress: int | None = None,
    ) -> None:
        """Apply `transform` to the given partitions, or the whole table, and commit the result.

        Output rows must belong to the input partitions. With `repartition`, data is shuffled by
        partition before writing, unless at most `FEW_PARTITIONS` partitions are selected.
        """
        manifest = self._existing()
        result_df = transform(self._rows(manifest, partitions))
        if partitions is None:
            manifest = replace(
                manifest, adopted=None, partitions=self._write(result_df, repartition)
            )
        elif names := partition_names(partitions):
            written = self._write(
                result_df, repartition and len(names) > FEW_PARTITIONS
            )
            if unexpected := written.keys() - names:
                raise ValueError(
                    f"the change put rows where it was not given any: {unexpected}"
                )
            updated = {**manifest.partitions, **dict.fromkeys(names), **written}
            manifest = replace(manifest, partitions=updated)
        self._manifests.commit(replace(manifest, progress=progress))

    def unused_folders(self) -> list[str]:
        """List data directories from old versions and failed runs, for a retention job to delete.

        In-progress writes are listed too, so delete only directories no running job can be using.
        """
        current_partitions = self._existing().partitions
        unused = []
        for write_id in Folder(self.spark, self._folder("")).names():
            folder = self._folder(write_id)
            if write_id in current_partitions.values():
                names = self._layout.partitions_in(self.spark, folder)
                outdated = [
                    name for name in names if current_partitions[name] != write_id
                ]
                unused += [self._layout.folder_of(folder, name) for name in outdated]
            else:
                unused.append(folder)
        return sorted(unused)

    def _rows(self, manifest: Manifest, partitions: Partitions | None) -> DataFrame:
        reader = self.spark.read.schema(self.spec.schema)
        names = (
            manifest.partitions if partitions is None else partition_names(partitions)
        )
        folders = [
            self._layout.folder_of(self._folder(write_id), name)
            for name, write_id in manifest.partitions.items()
            if write_id and name in names
        ]
        dfs = [reader.parquet(*folders)] if folders else []
        if manifest.adopted:
            predicate = ~self._layout.within(manifest.partitions)
            if partitions is not None:
                predicate = self._layout.within(partitions) & predicate
            dfs.append(
                reader.parquet(manifest.adopted).filter(predicate).to(self.spec.schema)
            )
        if not dfs:
            return self.spark.createDataFrame([], self.spec.schema).limit(0)
        return reduce(DataFrame.union, dfs)

    def _write(self, df: DataFrame, repartition: bool) -> dict[str, str]:
        write_id = uuid4().hex
        names = self._layout.write(
            df.to(self.spec.schema), self._folder(write_id), repartition
        )
        return dict.fromkeys(names, write_id)

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/data/{write_id}"

    def _existing(self) -> Manifest:
        manifest = self._manifests.newest()
        if manifest is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return manifest

    def _current(self) -> Manifest:
        return self._manifests.newest() or Manifest(self.spec)
