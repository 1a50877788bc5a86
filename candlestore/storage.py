"""File system utilities for any storage that Spark can access, and a log of committed versions."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version while this write was in progress."""


class Storage:
    """A wrapper around the session's Hadoop file systems: local disks, HDFS or an object store."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _matches(self, pattern: str):
        filesystem, hadoop_path = self._resolve(pattern)
        return filesystem.globStatus(hadoop_path) or []

    def exists(self, path: str) -> bool:
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def arrow_address(self, path: str) -> str:
        """Return a URI or local path that `pyarrow.fs` can open from any executor."""
        filesystem, hadoop_path = self._resolve(path)
        uri = filesystem.makeQualified(hadoop_path).toUri()
        scheme = uri.getScheme()
        return (
            uri.getPath()
            if scheme == "file"
            else re.sub("^s3a:", "s3:", uri.toString())
        )

    def has_match(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.getContentSummary(hadoop_path).getLength()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """List the names of the directory entries matching a glob, in ascending order."""
        return [
            entry.getPath().getName()
            for entry in self._matches(f"{literal_glob(folder)}/{pattern}")
        ]

    def paths_below(self, folder: str, pattern: str) -> list[str]:
        """List the paths matching a glob of one or more levels, relative to `folder` and in ascending order."""
        depth = pattern.count("/") + 1
        entries = self._matches(f"{literal_glob(folder)}/{pattern}")
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        ]

    def make_scratch_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        filesystem, hadoop_path = self._resolve(path)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        return path

    def remove_scratch_folder(self, path: str) -> None:
        """Delete a directory early, but only if `make_scratch_folder` created it in this application."""
        filesystem, hadoop_path = self._resolve(path)
        if filesystem.cancelDeleteOnExit(hadoop_path):
            filesystem.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        filesystem, hadoop_path = self._resolve(path)
        stream = filesystem.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, failing if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        filesystem, hadoop_path = self._resolve(temp_path)
        stream = filesystem.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a completed file or directory to its final path, which must not already exist."""
        filesystem, hadoop_path = self._resolve(path)
        if filesystem.exists(hadoop_path) or not filesystem.rename(
            self._path_class(temp_path), hadoop_path
        ):
            raise FileExistsError(path)


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class VersionLog:
    """A commit log of numbered JSON records in a directory. The highest number is the current version.

    Jobs write their data to new directories and then commit a record that references them. Readers
    therefore never see partial writes, and a job that fails midway leaves existing data intact.
    """

    def __init__(self, storage: Storage, folder: str):
        self._storage = storage
        self._folder = folder
        self._known = 0

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest version and its record, or (0, None) if the log is empty.

        Versions are contiguous, so an exponential search finds the latest without listing the directory.
        """
        version, step = self._known, 1
        while self._storage.exists(self._path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._storage.exists(self._path(version + step))
        self._known = version
        return version, (
            json.loads(self._storage.read_text(self._path(version)))
            if version
            else None
        )

    def publish(self, version: int, record: dict[str, Any]) -> None:
        try:
            self._storage.publish_text(self._path(version), json.dumps(record))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {version} of {self._folder} already exists"
            ) from error
