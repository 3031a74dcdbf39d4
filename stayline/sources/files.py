"""File utilities built on the Hadoop FileSystem API (HDFS, object stores or local disk)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Intended for metadata only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._new_path(self.path).getFileSystem(hadoop_conf)
        self._own_names: set[str] = set()

    def _child(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._file_system.makeQualified(self._new_path(self.path)).toString()

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted names in the directory or ``subdir``, except hidden and marker files."""
        dir_path = self._child(subdir)
        if not self._file_system.exists(dir_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(dir_path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._file_system.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        matches = self._file_system.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        with closing(self._file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        with closing(self._file_system.create(self._child(temp_name), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_name, name)
        self._own_names.add(name)

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and register it so that ``discard`` can delete it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def discard(self, name: str) -> bool:
        """Delete a path and return ``True`` if this instance created it; otherwise ``False``."""
        if name.partition("/")[0] not in self._own_names:
            return False
        self._file_system.delete(self._child(name), True)
        self._own_names.discard(name)
        return True

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a temporary subdirectory, yield its name and delete it on exit."""
        name = self.new_name("temporary")
        self._file_system.mkdirs(self._child(name))
        try:
            yield name
        finally:
            self.discard(name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file within the directory, failing if the target already exists."""
        target = self._child(new_name)
        if self._file_system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._file_system.rename(self._child(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")
