"""File operations missing from the DataFrame API, for any filesystem that Spark can read."""

from __future__ import annotations

import os
import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory accessed with the session's Hadoop connectors and credentials."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._spark = spark
        self.uri = uri.rstrip("/")

    def child(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._storage.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._storage.makeQualified(self._path).depth()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob, if any."""
        matches = self._storage.globStatus(self.child(pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self) -> list[str]:
        """List the names of this directory's immediate children."""
        entries = self._storage.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def read_text(self) -> str:
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a file in this directory. Never overwrites.

        Exactly one concurrent writer succeeds on mounts that support hard links, and on filesystems
        with an atomic, non-overwriting rename, such as HDFS. S3 supports neither.
        """
        target = self.child(name)
        temp_file = self.child(f".draft-{uuid.uuid4().hex}")
        stream = self._storage.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            resolved_uri = self._storage.resolvePath(temp_file._path).toUri()
            if resolved_uri.getScheme() == "file":
                os.link(
                    resolved_uri.getPath(),
                    os.path.join(os.path.dirname(resolved_uri.getPath()), name),
                )
            elif target.exists() or not self._storage.rename(
                temp_file._path, target._path
            ):
                raise FileExistsError(f"{target.uri} was written by someone else")
        finally:
            self._storage.delete(temp_file._path, False)

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _storage(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())


class TemporaryFolder(Location):
    """A new, randomly named directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/skyledger-{uuid.uuid4().hex}")
        self._storage.mkdirs(self._path)
        self._storage.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._storage.delete(self._path, True)
        self._storage.cancelDeleteOnExit(self._path)
