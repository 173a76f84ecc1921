"""Helpers for small metadata files on any file system accessible to the Spark session."""

import uuid
from urllib.parse import quote

from py4j.java_collections import JavaArray, JavaList
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path, as tasks cannot use the Hadoop API."""
    scheme, _, path = hadoop_path.partition(":")
    return fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{quote(path, '/:@')}")


def to_java_list(spark: SparkSession, array: JavaArray) -> JavaList:
    """Convert a JVM array to a JVM list without fetching its elements into Python."""
    iterator_utils = spark._jvm.org.apache.commons.collections4.IteratorUtils
    return iterator_utils.toList(iterator_utils.getIterator(array))


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size of the directory's files in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def delete_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)

    def write_listing(self, pattern: str, output_path: str) -> bool:
        """Write the paths matching a glob, each NUL-terminated, and return whether any matched."""
        statuses = self._files.globStatus(self._to_path(self._path, pattern))
        if not statuses:
            return False
        apache = self._spark._jvm.org.apache
        listing_path = self._to_path(output_path)
        paths = to_java_list(
            self._spark, apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        stream = listing_path.getFileSystem(self._files.getConf()).create(
            listing_path, False
        )
        try:
            apache.commons.io.IOUtils.writeLines(paths, "\0", stream, "UTF-8")
        finally:
            stream.close()
        return True

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._to_path(self._path, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a temporary file and rename it, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_bytes(temp_name, text.encode())
        if not self._files.rename(
            *(self._to_path(self._path, file_name) for file_name in (temp_name, name))
        ):
            raise OSError(f"Could not publish {name} in {self._path.toString()}.")
