"""Lightweight file utilities for any Hadoop-compatible file system."""

import itertools
import uuid

from py4j.java_gateway import get_java_class
from pyspark.sql import DataFrame, SparkSession

# Larger JVM responses are split into two packets, and the second waits ~40 ms for a delayed ACK.
_BYTES_PER_CALL = 6000


class Listing:
    """The file listing of a Spark file scan. The listing stays in the JVM regardless of its size."""

    def __init__(self, scan_df: DataFrame):
        self._jvm = scan_df.sparkSession._jvm
        file_index = scan_df._jdf.queryExecution().analyzed().relation().location()
        self._files = file_index.allFiles()

    def empty_files(self) -> list[tuple[str, int]]:
        """Return the URI and modification time, in milliseconds, of each zero-byte file."""
        java = self._jvm.java
        invoke = self._jvm.java.lang.invoke
        # Build FileStatus::getLen so the sort runs in the JVM and only empty files are fetched.
        status_class = get_java_class(
            getattr(self._jvm, "org.apache.hadoop.fs.FileStatus")
        )
        signature = invoke.MethodType.methodType(java.lang.Long.TYPE)
        get_length = invoke.MethodHandleProxies.asInterfaceInstance(
            get_java_class(java.util.function.ToLongFunction),
            invoke.MethodHandles.publicLookup().findVirtual(
                status_class, "getLen", signature
            ),
        )
        converters = getattr(self._jvm, "scala.jdk.javaapi.CollectionConverters")
        files = java.util.ArrayList(converters.asJava(self._files))
        java.util.Collections.sort(
            files, java.util.Comparator.comparingLong(get_length)
        )
        empty_files = itertools.takewhile(lambda file: file.getLen() == 0, files)
        return [
            (file.getPath().toUri().toString(), file.getModificationTime())
            for file in empty_files
        ]


class Folder:
    """A location on any Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(path).toString()

    def locate(self, path: str) -> str:
        """Resolve a relative path to a fully qualified URI."""
        return f"{self.uri}/{path}" if path else self.uri

    def exists(self, path: str = "") -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def create(self, path: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"Cannot create {self.locate(path)}")

    def is_partitioned(self) -> bool:
        """Return whether the directory contains Hive-style ``column=value`` partitions."""
        return len(self._fs.globStatus(self._path("*=*")) or ()) > 0

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return b"".join(
                iter(lambda: stream.readNBytes(_BYTES_PER_CALL), b"")
            ).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> bool:
        """Move a file or directory and return whether the move succeeded."""
        return self._fs.rename(self._path(path), self._path(new_path))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path("")).getLength()

    def _path(self, path: str):
        return self._path_class(self.locate(path))


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent`` that is deleted on application exit.

    These are the only directories the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path(""))

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path(""), True)
        self._fs.cancelDeleteOnExit(self._path(""))
