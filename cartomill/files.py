"""Small-file I/O through the Hadoop FileSystem API, so it works with any shared storage."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystemClient:
    """Creates directories and reads and writes small files on any storage the session can access."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every machine."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the qualified path as a percent-encoded URI, for readers other than Spark."""
        return self._path(self.qualified(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read(self, path: str) -> bytes:
        """Read the entire contents of a file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move(self, path: str, target_dir: str) -> None:
        """Move a file or directory into ``target_dir``, preserving its name and contents."""
        fs, hadoop_path = self._locate(path)
        self.make_folder(target_dir)
        if not fs.rename(
            hadoop_path, self._path(self._path(target_dir), hadoop_path.getName())
        ):
            raise OSError(f"Could not move {path} to {target_dir}")

    def publish(self, path: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the path exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return True
        fs.delete(temp_path, False)
        return False


class ManagedDirectory:
    """A uniquely named directory owned by this run. The library deletes no other directories."""

    def __init__(self, fs: FileSystemClient, parent_dir: str, prefix: str):
        self._files = fs
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent_dir}/{self.name}"

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        fs, hadoop_path = self._files._locate(self.path)
        fs.delete(hadoop_path, True)
