"""Directory operations on any Hadoop-compatible file system. This module never deletes data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def qualified_path(self) -> str:
        """Return the fully qualified URI, for code that does not know the default file system."""
        return self._system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_in_bytes(self) -> int:
        return self._system.getContentSummary(self._location).getLength()

    def version(self) -> list[int] | None:
        """Return the size in bytes, file count and modification time, for change detection."""
        if not self.exists():
            return None
        summary = self._system.getContentSummary(self._location)
        mtime = self._system.getFileStatus(self._location).getModificationTime()
        # Object stores report synthetic modification times for directories.
        is_mtime_reliable = self._system.getUri().getScheme() in (
            "file",
            "hdfs",
            "viewfs",
        )
        return [
            summary.getLength(),
            summary.getFileCount(),
            mtime if is_mtime_reliable else 0,
        ]

    def holds(self, name: str) -> bool:
        return self._system.exists(self._path_class(self._location, name))

    def staging_path(self) -> str:
        """Return a unique sibling path that Spark's readers ignore."""
        return f"{self._location.getParent().toString()}/_staging-{uuid.uuid4().hex}"

    def take_over(self, staging_path: str) -> None:
        """Commit staged data by renaming it to this path, which must not exist yet."""
        if self.exists() or not self._system.rename(
            self._path_class(staging_path), self._location
        ):
            raise FileExistsError(
                f"could not publish {self.path}; is another writer at work?"
            )

    def read_text(self, name: str) -> str:
        """Read a small text file in this directory."""
        stream = self._system.open(self._path_class(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        target = Folder(self.spark, f"{self.path}/{name}")
        staging_path = target.staging_path()
        stream = self._system.create(self._path_class(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target.take_over(staging_path)
