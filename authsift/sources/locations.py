"""List directories and read byte ranges from within Spark tasks.

A *location* is a percent-encoded URI on a mounted disk or on one of Arrow's file systems: HDFS, S3, GCS or Azure.
"""

import os
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

from authsift.sources.storage import resolve_uri

DIRECT_FILE_ACCESS = "spark.authsift.directFileAccess"


class FileStatus(NamedTuple):
    size: int
    modified_micros: int


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a listing. ``status`` is None if the listing does not provide it."""

    name: str
    location: str
    is_folder: bool
    status: FileStatus | None


class Storage:
    """Storage client that caches one connection per file system. Each task gets its own copy, which connects lazily."""

    def __init__(self):
        self._connections: dict[str, tuple[FileSystem, str]] = {}

    def entries(self, directory: str) -> Iterator[DirectoryEntry]:
        """Yield a directory's immediate children. On a mounted disk, names are streamed without a stat per file."""
        file_system, path = self._resolve(directory)
        if file_system:
            for info in file_system.get_file_info(FileSelector(path)):
                yield _make_entry(
                    directory,
                    info.base_name,
                    info.type == FileType.Directory,
                    _to_file_status(info),
                )
        else:
            with os.scandir(path) as dir_entries:
                yield from (
                    _make_entry(directory, entry.name, entry.is_dir(), None)
                    for entry in dir_entries
                )

    def status(self, location: str) -> FileStatus | None:
        """Return the status of a file or directory, or None if it does not exist."""
        file_system, path = self._resolve(location)
        if file_system:
            return _to_file_status(file_system.get_file_info(path))
        try:
            stat_result = os.stat(path)
        except FileNotFoundError:
            return None
        return FileStatus(stat_result.st_size, stat_result.st_mtime_ns // 1000)

    def open(self, location: str) -> BinaryIO:
        file_system, path = self._resolve(location)
        return file_system.open_input_file(path) if file_system else open(path, "rb")

    def read(self, location: str, start: int, end: int) -> bytes:
        """Read exactly the given byte range. Raise ``OSError`` on a short read: the file shrank after being listed."""
        if start >= end:
            return b""
        with self.open(location) as file:
            file.seek(start)
            content = file.read(end - start)
        if len(content) < end - start:
            raise OSError(f"{location} changed while it was being read.")
        return content

    def _resolve(self, location: str) -> tuple[FileSystem | None, str]:
        parts = urlsplit(re.sub(r"\As3[an]:", "s3:", location))
        path = unquote(parts.path, errors="surrogateescape")
        if parts.scheme == "file":
            return None, path
        root = f"{parts.scheme}://{parts.netloc}/"
        if root not in self._connections:
            self._connections[root] = FileSystem.from_uri(root)
        file_system, base_path = self._connections[root]
        return file_system, base_path.rstrip("/") + path


def location_of(spark: SparkSession, path: str) -> str | None:
    """Return the location of an existing path, or None if direct file access is unavailable or disabled."""
    location = resolve_uri(spark, path)
    if spark.conf.get(DIRECT_FILE_ACCESS, "true").lower() == "false":
        return None
    try:
        return location if Storage().status(location) else None
    except (OSError, pa.ArrowException):
        return None


def _make_entry(
    parent: str, name: str, is_dir: bool, status: FileStatus | None
) -> DirectoryEntry:
    raw_name = name.encode(errors="surrogateescape")
    return DirectoryEntry(
        raw_name.decode(errors="replace"),
        f"{parent.rstrip('/')}/{quote(raw_name)}",
        is_dir,
        status,
    )


def _to_file_status(info: FileInfo) -> FileStatus | None:
    return (
        None
        if info.type == FileType.NotFound
        else FileStatus(info.size or 0, (info.mtime_ns or 0) // 1000)
    )
