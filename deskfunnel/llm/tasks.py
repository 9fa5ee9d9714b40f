"""Utilities for running vectorised Python on size-bounded Arrow slices inside Spark tasks."""

import io
import pickle
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from deskfunnel.sources.files import Folder
from deskfunnel.sources.scratch import new_scratch_path

# Approximate number of text bytes a task processes at a time, regardless of Spark's batch size.
SLICE_SIZE = 1 << 20
SLICE_ROWS = 10_000

# A task holds several off-heap copies of each batch, which is costly at Spark's default batch size.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8_000_000


def iter_slices(
    values: pa.Array, size: int = SLICE_SIZE, rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of up to `size` bytes or list items; an oversized value gets its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = np.cumsum(np.append(0, length_fn(values).fill_null(0).to_numpy()))
    start = 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + rows)
        yield slice(start, stop)
        start = stop


def map_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    input_col: Column,
    return_type: pa.DataType,
    size: int = SLICE_SIZE,
    rows: int = SLICE_ROWS,
) -> Column:
    """Apply `func` to `input_col` in an Arrow UDF, one slice at a time.

    The function is broadcast, so if it is a bound method of a model, each Python worker loads
    the model once and reuses it and its caches across tasks.
    """
    broadcast_fn = share(spark, func)

    @arrow_udf(from_arrow_type(return_type))
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, size, rows):
                yield broadcast_fn.value(batch[row_slice]).cast(return_type)

    return apply_to_slices(input_col)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value that may reference this library's classes or caller-defined functions."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(_CloudPickled(value))


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and lower the Arrow batch size unless already set."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path, source in _iter_source_files(files("deskfunnel"), "deskfunnel"):
            archive.writestr(path, source)
    spark = SparkSession.active()
    scratch_dir = Folder(spark, new_scratch_path(spark, "library", lasting=True))
    scratch_dir.create("deskfunnel-library.zip", buffer.getvalue())
    context.addPyFile(f"{scratch_dir.absolute()}/deskfunnel-library.zip")


class _CloudPickled:
    """Unpickles to the wrapped value. Plain broadcasts cannot pickle lambdas or local functions."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for child in directory.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child.read_bytes()
