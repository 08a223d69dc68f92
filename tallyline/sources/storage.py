"""File system operations that the DataFrame API does not provide, built on the Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# By default, a file stream skips subdirectories and files more than a week older than the newest file.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def join(base_dir: str, *names: str) -> str:
    """Join the path segments ``names`` onto ``base_dir``."""
    return "/".join([str(base_dir).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool


class Files:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system: JavaObject = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def entries(self, directory: str) -> list[DirectoryEntry]:
        """List a directory's entries, sorted by name."""
        statuses = self._system.listStatus(self._path(directory))
        return sorted(
            DirectoryEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )

    def finished_subfolders(self, directory: str) -> list[str]:
        """Return the names of the subdirectories that contain a Spark ``_SUCCESS`` marker."""
        markers = self._system.globStatus(
            self._path(join(escape_glob(directory), "*", "_SUCCESS"))
        )
        return [marker.getPath().getParent().getName() for marker in markers or []]

    def modified_at(self, path: str) -> datetime:
        """Return a file's modification time in UTC."""
        milliseconds = self._system.getFileStatus(
            self._path(path)
        ).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=milliseconds)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. ``target`` must not exist, but its parent directory must."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(content)


class ManagedDirectory(Files):
    """A uniquely named directory under ``parent_dir`` that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str) -> None:
        super().__init__(spark, parent_dir)
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join(parent_dir, self.name)
        self.make_folder(self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path(self.path), True)
        self._system.cancelDeleteOnExit(self._path(self.path))


class TempDirectory(ManagedDirectory):
    """A :class:`ManagedDirectory` that is deleted on application exit, unless it was removed earlier."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str) -> None:
        super().__init__(spark, parent_dir, f"tallyline-{label}")
        self._system.deleteOnExit(self._path(self.path))


class ProgressCheckpoint:
    """A small JSON checkpoint of a job's progress, so that the job does not need to list its past output.

    Writes alternate between two files, so an interrupted write leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, base_dir: str, **initial: Any) -> None:
        self._files = Files(spark, base_dir)
        self._slots = [join(base_dir, f"_progress-{slot}.json") for slot in range(2)]
        self._initial = initial

    def read(self) -> dict[str, Any]:
        """Return the last saved fields, or their initial values if none were saved."""
        return self._newest()["fields"]

    def update(self, **changes: Any) -> None:
        """Update the given fields atomically."""
        latest = self._newest()
        record = {
            "version": latest["version"] + 1,
            "fields": latest["fields"] | changes,
        }
        self._files.write(
            self._slots[record["version"] % 2], json.dumps(record).encode()
        )

    def _newest(self) -> dict[str, Any]:
        records = [{"version": 0, "fields": self._initial}]
        for slot_path in filter(self._files.exists, self._slots):
            try:
                records.append(json.loads(self._files.read(slot_path)))
            except json.JSONDecodeError:
                continue
            except Py4JJavaError as error:
                if (
                    error.java_exception.getClass().getSimpleName()
                    != "ChecksumException"
                ):
                    raise
        return max(records, key=lambda record: record["version"])


def is_within_file_limits(
    df: DataFrame, max_bytes: int, max_files: int = 10_000
) -> bool:
    """Return whether ``df`` reads between one and ``max_files`` input files totalling at most ``max_bytes``."""
    # Keep the file list in the JVM: fetching a large table's paths one by one over Py4J would take minutes.
    if not 0 < len(df._jdf.inputFiles()) <= max_files:
        return False
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(
            int(scans.apply(index).stats().sizeInBytes())
            for index in range(scans.size())
        )
        <= max_bytes
    )


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan with no transformations, so that rereading it gives the same rows."""
    return (
        df._jdf.queryExecution().analyzed().children().isEmpty()
        and len(df._jdf.inputFiles()) > 0
    )
