"""Directory listing and small-file I/O through the Hadoop file system that Spark uses for a path."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def escape_glob_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret `[1]` or `*` as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded path or file name from Spark's `_metadata` column."""
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark, self._jvm = spark, spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, using the cluster's default file system if the path has no scheme."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def subfolder(self, name: str) -> Folder:
        """Return the named subdirectory."""
        return Folder(self._spark, self.child(name))

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._system.exists(self._entry(name))

    def ensure(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._hadoop_path(self.path))

    def size(self, name: str) -> int:
        """Return a file's size in bytes."""
        return self._system.getFileStatus(self._entry(name)).getLen()

    def modified(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._entry(name)).getModificationTime()

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(
            self._system.globStatus(
                self._hadoop_path(f"{escape_glob_path(self.path)}/{pattern}")
            )
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target exists. Both names may include subdirectories."""
        target = self._entry(new_name)
        self._system.mkdirs(target.getParent())
        if self.has(new_name) or not self._system.rename(self._entry(name), target):
            raise OSError(
                f"Could not move {self.child(name)} to {self.child(new_name)}"
            )

    def copy_file(self, name: str, target: Folder, new_name: str) -> None:
        """Copy a file to `new_name` in the target directory, which may be on another file system."""
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._system,
            self._entry(name),
            target._system,
            target._entry(new_name),
            False,
            self._system.getConf(),
        )

    def file_names(self) -> list[str]:
        """Return the sorted names of top-level files. Unlike Spark's listing, this includes empty files."""
        return sorted(
            status.getPath().getName() for status in self._listing() if status.isFile()
        )

    def names(self) -> list[str]:
        """Return the sorted names of top-level files and directories."""
        return sorted(status.getPath().getName() for status in self._listing())

    @contextmanager
    def open_lines(self, name: str) -> Iterator[Iterator[str]]:
        """Open a UTF-8 file as a lazy line iterator. Intended for headers and commit markers, not bulk data."""
        io = self._jvm.java.io
        stream = io.InputStreamReader(self._system.open(self._entry(name)), "UTF-8")
        with closing(io.BufferedReader(stream)) as reader:
            yield iter(reader.readLine, None)

    def create(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f".{name}.draft")
        with closing(self._system.create(temp_path, True)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._system.rename(temp_path, self._entry(name)):
            raise FileExistsError(self.child(name))

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))

    def _listing(self) -> list:
        folder = self._hadoop_path(self.path)
        return (
            list(self._system.listStatus(folder)) if self._system.exists(folder) else []
        )
