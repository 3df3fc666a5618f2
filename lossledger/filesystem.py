"""Basic file operations for any file system Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved with the session's Hadoop configuration, like Spark's own paths."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return self.with_suffix(f"/{name}")

    def with_suffix(self, suffix: str) -> HadoopPath:
        new_path = copy(self)
        new_path._location += suffix
        new_path._path = self._path.suffix(suffix)
        return new_path

    def qualified(self) -> str:
        """Return the fully qualified path with its scheme, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically via a temporary file, never overwriting an existing one."""
        temp_path = self.with_suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths created by the running job."""
        self._fs.delete(self._path, True)
