"""Scratch storage that is shared by all executors and survives executor loss.

It is located in the `deskfunnel-<application id>` subdirectory of `spark.checkpoint.dir`.
Results are read lazily, so they are not cleaned up unless `temporary_working_space` is used.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from deskfunnel.sources.files import Folder

# Stored in the session config because the sessions of streaming queries inherit it.
_SCRATCH_DIR_CONF_KEY = "deskfunnel.workingSpace"


def new_scratch_path(spark: SparkSession, purpose: str, lasting: bool = False) -> str:
    """Return a unique, unused path in the shared scratch directory.

    If `lasting` is set, the path is not cleaned up by `temporary_working_space`.
    """
    scratch_dir = (
        _get_application_scratch_dir(spark) if lasting else _get_scratch_dir(spark)
    )
    return f"{scratch_dir}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the shared scratch directory and read them back.

    This truncates the lineage without depending on any executor. It also gives Spark accurate size
    statistics, so a later join broadcasts the result if it is small and shuffles it otherwise.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the context and delete the files on exit."""
    spark = rows.sparkSession
    with Folder(spark, _get_scratch_dir(spark)).temporary_child(purpose) as path:
        yield _materialize_to_parquet(rows, path)


@contextmanager
def successive(purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes each iteration's result, keeping only the latest on disk.

    Each call deletes the previous result after writing its own. The last one is deleted on exit.
    """
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(rows, purpose))

        yield checkpoint


@contextmanager
def temporary_working_space(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit.

    Results that have not been written elsewhere by then can no longer be read.
    """
    with Folder(spark, _get_scratch_dir(spark)).temporary_child("run") as path:
        previous_dir = spark.conf.get(_SCRATCH_DIR_CONF_KEY, "")
        spark.conf.set(_SCRATCH_DIR_CONF_KEY, path)
        try:
            yield
        finally:
            spark.conf.set(_SCRATCH_DIR_CONF_KEY, previous_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost partitions are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_dir(spark: SparkSession) -> str:
    return spark.conf.get(_SCRATCH_DIR_CONF_KEY, None) or _get_application_scratch_dir(
        spark
    )


def _get_application_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = _get_local_temp_dir().name
    return f"{base_dir.rstrip('/')}/deskfunnel-{sc.applicationId}"


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted when Python exits."""
    return TemporaryDirectory(prefix="deskfunnel-", ignore_cleanup_errors=True)
