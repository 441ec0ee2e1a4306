"""File-level access to any storage that Spark can read: local disk, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration, intended for small control files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def create_temporary_child(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its URI."""
        temp_dir = self._fs.makeQualified(
            self._path(self._root, f"{prefix}-{uuid.uuid4().hex}")
        )
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def passing_child(self) -> Iterator[str]:
        """Yield the URI of a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self._fs.makeQualified(self._path(self._root, uuid.uuid4().hex))
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(self._root, name))

    def move_below(self, parent: str, name: str) -> None:
        """Move ``name``, if it exists, to ``parent/name``. Never overwrites an existing target."""
        source = self._path(self._root, name)
        target = self._path(self._root, f"{parent}/{name}")
        if self._fs.exists(source):
            self._fs.mkdirs(target.getParent())
            if self._fs.exists(target) or not self._fs.rename(source, target):
                raise OSError(f"{source.toString()} could not be moved")

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        matches = self._fs.globStatus(self._path(self._root, pattern)) or []
        prefix = f"{self.uri}/"
        return [match.getPath().toString().removeprefix(prefix) for match in matches]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return ``False`` if it already exists."""
        temp_file = self._path(self._root, f".{uuid.uuid4().hex}.draft")
        target = self._path(self._root, name)
        stream = self._fs.create(temp_file, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        written = not self._fs.exists(target) and self._fs.rename(temp_file, target)
        if not self._fs.exists(target):
            raise OSError(f"{target.toString()} could not be written")
        return written


def resolve_task_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Spark-formatted URI to a PyArrow file system and path for streaming I/O in Python tasks."""
    scheme, path = uri.split(":", 1)
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")
