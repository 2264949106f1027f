"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from cardsignal.session import get_shared_folder


class Files:
    """Wrapper for the Hadoop file system of ``folder``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    @contextmanager
    def scratch_folder(cls, spark: SparkSession) -> Iterator[str]:
        """Yield a temporary directory path on shared storage and delete the directory on exit."""
        folder = f"{get_shared_folder(spark)}/scratch-{uuid4().hex}"
        fs = cls(spark, folder)
        try:
            yield folder
        finally:
            fs._system.delete(fs._path(folder), True)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is an existing directory."""
        return (
            self.exists(path)
            and self._system.getFileStatus(self._path(path)).isDirectory()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
        if not self.exists(path):
            return 0
        return self._system.getContentSummary(self._path(path)).getLength()

    def fingerprint(self, path: str) -> str:
        """Fingerprint a file or directory from each file's path, size and modification time.

        For a directory, Spark lists the files and hashes their metadata without opening them.
        """
        if not self.exists(path):
            return "missing"
        status = self._system.getFileStatus(self._path(path))
        if status.isFile():
            path_hash = zlib.crc32(status.getPath().toString().encode())
            return f"{path_hash:08x}:{status.getLen()}:{status.getModificationTime()}"
        files_df = self._spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
        return ":".join(map(str, files_df.selectExpr("count(*)", digest_expr).first()))

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"Could not rename {path} to {new_path}.")

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
