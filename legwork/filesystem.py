"""File operations on any file system available to the Spark session (HDFS, object stores, local)."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool


class TemporaryFolder(NamedTuple):
    """A temporary directory created by this application, with a callback to delete it early."""

    path: str
    remove: Callable[[], None]


class FileSystem:
    """Wrapper around the Hadoop file system for ``location`` that uses plain string paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, with its scheme and no relative segments."""
        return self._fs.makeQualified(self._path(path)).toString()

    def entries(self, folder: str) -> list[FileEntry]:
        """List ``folder`` non-recursively, sorted by name in code point order; empty if it does not exist."""
        if not self.exists(folder):
            return []
        children = [
            (status.getPath(), status.isDirectory())
            for status in self._fs.listStatus(self._path(folder))
        ]
        return sorted(
            FileEntry(path.getName(), path.toString(), is_folder)
            for path, is_folder in children
        )

    def make_folder(self, folder: str) -> None:
        if not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"could not create {folder}")

    def make_empty_file(self, path: str) -> None:
        self._fs.create(self._path(path), False).close()

    def write(self, path: str, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Atomically create a small file, which must not exist yet."""
        temp_path = f"{path}.draft-{uuid.uuid4().hex}"
        self.write(temp_path, content)
        self.move(temp_path, path)

    def last_in_series(self, get_path: Callable[[int], str]) -> int:
        """Return the highest number among files numbered consecutively from 1, or 0 if there are none.

        Uses binary search to avoid a directory listing.
        """
        bound = 1
        while self.exists(get_path(bound)):
            bound *= 2
        return bisect_left(
            range(1, bound),
            True,
            lo=bound // 2,
            key=lambda number: not self.exists(get_path(number)),
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``, recursively."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def make_temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        """Create a randomly named directory in ``parent`` that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        hadoop_path = self._path(folder)
        self.make_folder(folder)
        self._fs.deleteOnExit(hadoop_path)

        def remove() -> None:
            self._fs.delete(hadoop_path, True)
            self._fs.cancelDeleteOnExit(hadoop_path)

        return TemporaryFolder(folder, remove)

    def copy(self, source: str, target_fs: FileSystem, target: str) -> None:
        """Copy one file to the new path ``target`` on ``target_fs``."""
        conf = self._fs.getConf()
        self._hadoop.FileUtil.copy(
            self._fs,
            self._path(source),
            target_fs._fs,
            self._path(target),
            False,
            False,
            conf,
        )

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def strip_scheme(path: str) -> str:
    """Strip the scheme and host from an absolute path, since Spark and Hadoop format them differently."""
    return re.sub(r"\A[a-z][a-z0-9+.-]*:(//[^/]*)?", "", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore files with this name."""
    return name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
