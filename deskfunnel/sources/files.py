"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system available to the session; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._store = self._new_path(self.path).getFileSystem(hadoop_conf)

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._store.makeQualified(self._new_path(self.path)).toString()

    def names(self) -> list[str]:
        """List the names of the files and subdirectories, non-recursively."""
        path = self._new_path(self.path)
        if not self._store.exists(path):
            return []
        return [status.getPath().getName() for status in self._store.listStatus(path)]

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._store.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._store.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._store.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by somebody else")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield a unique path for a new subdirectory and delete it on exit."""
        name = f"{prefix}-{uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._store.delete(self._child(name), True)

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
