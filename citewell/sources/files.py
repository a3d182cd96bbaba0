"""Utilities for folder listings, marker files and small text files on any Hadoop-compatible file system."""

import threading
from collections.abc import Mapping, Sequence
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()
_creation_lock = threading.Lock()
# Paths generated, and therefore owned, by this process. No other paths are ever deleted.
_own_paths: set[str] = set()


class DiskUsage(NamedTuple):
    """Total size in bytes and file count of a folder, including its subfolders."""

    size: int
    files: int


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def usage(self) -> DiskUsage:
        fs, path = self.hadoop()
        summary = fs.getContentSummary(path)
        return DiskUsage(summary.getLength(), summary.getFileCount())

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.hadoop()
        return fs.isFile(path)

    def names(self) -> set[str]:
        """Return the names of the folder's entries, or an empty set if it does not exist."""
        fs, path = self.hadoop()
        return self._names_of(fs.listStatus(path)) if fs.exists(path) else set()

    def _names_of(self, entries) -> set[str]:
        """Return the entry names, fetched as a single string to avoid a slow JVM call per entry."""
        if not entries:
            return set()
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            entries
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return {path.rpartition("/")[2] for path in joined_paths.split("\0")}

    def _matches(self):
        fs, path = self.hadoop()
        return fs.globStatus(path) or ()

    def count_matches(self) -> int:
        """Count the entries matching this path as a glob. Counting happens in the JVM, so it scales to many matches."""
        return len(self._matches())

    def matching_names(self) -> set[str]:
        """Return the names of the entries matching this path as a glob."""
        return self._names_of(self._matches())

    def make_folder(self) -> None:
        fs, path = self.hadoop()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self}")

    def read_text(self) -> str:
        fs, path = self.hadoop()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        fs, path = self.hadoop()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def create_text(self, text: str) -> None:
        """Atomically create a text file and mark it as owned by this process."""
        temp_file = Location(self.spark, f"{self.path}.draft").unique()
        temp_file.write_text(text)
        temp_file.rename(self)
        with _lock:
            _own_paths.discard(temp_file.path)
            _own_paths.add(self.path)

    def create_text_if_missing(self, text: str) -> None:
        with _creation_lock:
            if not self.exists():
                self.create_text(text)

    def rename(self, target: "Location") -> None:
        fs, path = self.hadoop()
        if target.exists() or not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"cannot rename {self} to {target}")

    def rename_entries(self, new_names: Mapping[str, str]) -> None:
        """Rename entries in this folder. The new names must not already exist."""
        fs, folder = self.hadoop()
        for name, new_name in new_names.items():
            if not fs.rename(folder.suffix(f"/{name}"), folder.suffix(f"/{new_name}")):
                raise OSError(f"cannot rename {self / name} to {new_name}")

    def unique(self) -> "Location":
        """Return this path with a random suffix, marked as owned by this process."""
        location = Location(self.spark, f"{self.path}-{uuid4().hex}")
        with _lock:
            _own_paths.add(location.path)
        return location

    def own_names(self) -> set[str]:
        """Return the names of the entries in this folder that this process owns."""
        with _lock:
            split_paths = [path.rpartition("/") for path in _own_paths]
        return {name for parent, _, name in split_paths if parent == self.path}

    def delete_part_if_own(self, part: str) -> None:
        """Delete the child path ``part`` if this process owns the folder; otherwise do nothing."""
        with _lock:
            if self.path not in _own_paths:
                return
        fs, path = (self / part).hadoop()
        fs.delete(path, True)

    def delete_if_own(self) -> None:
        """Delete this path if this process owns it via ``unique`` or ``create_text``; otherwise do nothing."""
        with _lock:
            if self.path not in _own_paths:
                return
            _own_paths.remove(self.path)
        fs, path = self.hadoop()
        fs.delete(path, True)


def read_whole_files(patterns: Sequence[Location], num_tasks: int) -> DataFrame:
    """Read the ``path`` and ``body`` of every matching file in the JVM, using roughly ``num_tasks`` tasks.

    Uses ``wholeTextFiles`` because the DataFrame readers silently skip zero-byte files.
    """
    spark = patterns[0].spark
    files_rdd = spark._jsc.wholeTextFiles(
        ",".join(pattern.path for pattern in patterns), num_tasks
    )
    encoders = getattr(spark._jvm, "org.apache.spark.sql.Encoders")
    files_ds = spark._jsparkSession.createDataset(
        files_rdd.rdd(), encoders.tuple(encoders.STRING(), encoders.STRING())
    )
    return DataFrame(files_ds.toDF(), spark).toDF("path", "body")
