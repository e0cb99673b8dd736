"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopStorage:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, with its scheme, as Spark's file sources report it."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read(self, path: str) -> bytes:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes = b"") -> None:
        """Create a file atomically by renaming a temporary file. Raises if `path` already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"could not create {path}")
