"""Basic file operations on any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession

_BUFFER_BYTES = 1 << 20


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI, as libraries other than Spark expect."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._file_system.getContentSummary(self._path).getLength()

    def copy_to(self, path: str) -> None:
        """Copy this file to a new file at `path`, which may be on another file system."""
        target = Location(self._spark, path)
        copy = self._spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        copy(
            self._file_system.open(self._path),
            target._file_system.create(target._path, False),
            _BUFFER_BYTES,
            True,
        )

    def create(self, content: bytes) -> None:
        """Create a small file with the given content. Fails if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
