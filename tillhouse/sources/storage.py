"""File operations missing from the DataFrame API, for any Hadoop file system the session can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path. ``str()`` returns the fully qualified path, including the file system scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._spark = spark
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def child_names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def matches(self, pattern: str) -> Iterator[StoragePath]:
        """Yield the paths under this directory that match a glob pattern, in descending name order."""
        statuses = (
            self._system.globStatus(StoragePath(self._spark, f"{self}/{pattern}")._path)
            or ()
        )
        for index in reversed(range(len(statuses))):
            yield StoragePath(self._spark, statuses[index].getPath().toString())

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Write via a temporary file and rename, so no partial file is visible. Return False if the path exists."""
        temp_path = StoragePath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists() and self._system.rename(temp_path, self._path):
            return True
        self._system.delete(temp_path, False)
        return False


class OwnedFolder(StoragePath):
    """A uniquely named directory created by this run. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def discard_on_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless the path exists."""
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"input not found: {path}")


def path_of(file_uri: str) -> str:
    """Convert a percent-encoded file URI reported by Spark to the path format used by ``StoragePath``."""
    return unquote(re.sub(r"\A([\w+.-]+):///", r"\1:/", file_uri))
