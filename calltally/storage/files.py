"""Metadata operations on any file system accessible to Spark."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        raw_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._hadoop_path = self._fs.makeQualified(raw_path)
        self.path: str = self._hadoop_path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._hadoop_path).getLen()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )

    def last_match(self, pattern: str) -> Location | None:
        """Return the lexicographically last path in this folder that matches a glob, if any."""
        matches = self._fs.globStatus((self / pattern)._hadoop_path)
        return (
            Location(self.spark, matches[-1].getPath().toString()) if matches else None
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if the path already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(self.path)

    def create_folder(self) -> Location:
        self._fs.mkdirs(self._hadoop_path)
        return self

    def create_session_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = (self / f"{prefix}-{uuid4().hex}").create_folder()
        self._fs.deleteOnExit(folder._hadoop_path)
        return folder
