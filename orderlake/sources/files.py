"""File system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Methods take paths relative to it and never delete data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._store = self._hadoop_path(self.path).getFileSystem(self._conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location outside Spark."""
        return self._store.makeQualified(self._locate("")).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._store.mkdirs(self._locate(""))

    def entries(self) -> list[str]:
        """List the directory's entry names. Return an empty list if it is missing, or its own name if it is a file."""
        dir_path = self._locate("")
        statuses = (
            self._store.listStatus(dir_path) if self._store.exists(dir_path) else []
        )
        return [status.getPath().getName() for status in statuses]

    def holds(self, pattern: str) -> bool:
        """Return whether any file or directory matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return self._names(self._glob(pattern), pattern)

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern, keyed and sorted by relative path."""
        matches = self._glob(pattern)
        named_statuses = zip(self._names(matches, pattern), matches, strict=True)
        return {
            name: status.getLen() for name, status in named_statuses if status.isFile()
        }

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path that matches a glob pattern, or None."""
        return max(self.find(pattern), default=None)

    def size_in_bytes(self) -> int:
        """Return the total size of all files in the directory, recursively."""
        return self._store.getContentSummary(self._locate("")).getLength()

    def move(self, source: str, target: str) -> None:
        """Move a fully written file or directory. Raises ``FileExistsError`` if the target exists."""
        destination = self._locate(target)
        if self._store.exists(destination):
            raise FileExistsError(self / target)
        self._store.mkdirs(destination.getParent())
        if not self._store.rename(self._locate(source), destination):
            raise OSError(f"could not move {self / source} to {self / target}")

    def first_line(self, name: str) -> str | None:
        """Return the first non-blank line of a plain or compressed UTF-8 file, or None."""
        path = self._locate(name)
        java_io = self._jvm.java.io
        stream = self._store.open(path)
        codec = self._codecs.getCodec(path)
        stream_reader = java_io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        with closing(java_io.BufferedReader(stream_reader)) as reader:
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip()), None)

    def write_line(self, name: str, line: str) -> None:
        """Atomically create a single-line file."""
        temp_name = self.staging_name()
        with closing(self._store.create(self._locate(temp_name))) as stream:
            stream.write(f"{line}\n".encode())
        self.move(temp_name, name)

    @staticmethod
    def staging_name() -> str:
        """Return a unique staging path that Spark's readers ignore."""
        return f"_staging/{uuid.uuid4().hex}"

    @cached_property
    def _codecs(self):
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        )

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    def _glob(self, pattern: str):
        return self._store.globStatus(self._locate(pattern)) or []

    def _names(self, matches, pattern: str) -> list[str]:
        if not len(matches):
            return []
        # Fetch all paths from the JVM in one Py4J call.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        path_strings = (
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )
        return [
            "/".join(path.split("/")[-pattern.count("/") - 1 :])
            for path in path_strings
        ]


class OwnFolder(Folder):
    """A uniquely named directory whose owner may delete from it. As a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")
        self.name = self.path.rpartition("/")[2]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self, name: str = "") -> None:
        """Recursively delete the directory, or the given path inside it."""
        self._store.delete(self._locate(name), True)
