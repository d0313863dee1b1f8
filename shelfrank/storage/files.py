"""Basic file operations on any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_INVALID_PATH_CHAR = "\0"


class StoragePath:
    """A file or directory path on local, distributed or object storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.handle = self.filesystem.makeQualified(hadoop_path)
        self.uri: str = self.handle.toString()

    def child(self, name: str) -> StoragePath:
        """Return the path of ``name`` under this directory."""
        return StoragePath(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.filesystem.exists(self.handle)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self.filesystem.isDirectory(self.handle)

    def matching(self, pattern: str) -> Iterator[str]:
        """Yield the paths that match a glob pattern, relative to this directory."""
        jvm = self.spark._jvm
        if statuses := self.filesystem.globStatus(self.handle.suffix(f"/{pattern}")):
            # Fetch all paths from the JVM as one string; a Py4J call per path is slow for large directories.
            paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
            joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString(
                _INVALID_PATH_CHAR
            )
            yield from (
                path.removeprefix(f"{self.uri}/")
                for path in joined_paths.split(_INVALID_PATH_CHAR)
            )

    def move_to(self, target: StoragePath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self.filesystem.mkdirs(target.handle.getParent())
        if target.exists() or not self.filesystem.rename(self.handle, target.handle):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self.filesystem.open(self.handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri)
        temp_path = self.handle.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
        stream = self.filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.filesystem.rename(temp_path, self.handle):
            raise OSError(f"could not create {self.uri}")
