"""Helpers for any file system that Spark can access."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self / name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._new_path(self / name))
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._new_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False without overwriting it if it already exists."""
        temp_path = self._new_path(self / f"{name}.{uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self.has(name) and self._files.rename(
            temp_path, self._new_path(self / name)
        ):
            return True
        if not self.has(name):
            raise OSError(f"Could not create {self / name}")
        return False

    def move(self, name: str, new_name: str) -> None:
        """Rename a subfolder. The destination must not exist."""
        target_path = self._new_path(self / new_name)
        self._files.mkdirs(target_path.getParent())
        if self.has(new_name) or not self._files.rename(
            self._new_path(self / name), target_path
        ):
            raise OSError(f"Could not move {self / name} to {self / new_name}")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        location = self / f"{prefix}-{uuid4().hex}"
        path = self._new_path(location)
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return location

    def discard_temporary(self) -> None:
        """Delete this folder now if this application created it with `make_temporary`; otherwise do nothing."""
        path = self._new_path(self.location)
        if self._files.cancelDeleteOnExit(path):
            self._files.delete(path, True)
