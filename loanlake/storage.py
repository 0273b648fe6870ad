"""Byte-level access to files on a local disk, HDFS or an object store.

All table I/O goes through Spark. This module handles what Spark's file sources cannot: files with
exact names, empty files, names that start with an underscore, and configuration files.
"""

from __future__ import annotations

import errno
import os
import posixpath
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_location(spark: SparkSession, location: str) -> str:
    """Resolve a location against Spark's default filesystem, unless it is already a URI."""
    if _URI.fullmatch(location):
        return location
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get(
        "fs.defaultFS", "file:///"
    )
    if default_fs.startswith("file:"):
        return os.path.abspath(location)
    if not location.startswith("/"):
        raise ValueError(f"Give an absolute path or a full URI instead of {location!r}")
    return default_fs.rstrip("/") + location


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Split a URI or local path into its filesystem and the path within it."""
    uri = _URI.fullmatch(location)
    if uri is None:
        return fs.LocalFileSystem(), os.path.abspath(location)
    if uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"]
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    filesystem, base_path = fs.FileSystem.from_uri(f"{scheme}://{uri['host'] or ''}/")
    return filesystem, base_path.rstrip("/") + (uri["path"] or "")


def open_file(location: str) -> BinaryIO:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_document(location: str | os.PathLike) -> str:
    """Read a configuration file as UTF-8. Raise ``FileNotFoundError`` if it does not exist."""
    with open_file(os.fspath(location)) as stream:
        return stream.read().decode("utf-8")


def is_safe_relative_path(path: str | None) -> bool:
    """Return whether a path is non-empty, relative and free of ``..`` traversal."""
    return bool(path) and not path.startswith("/") and ".." not in path.split("/")


class Folder:
    """A directory whose files are accessed by relative path. Serializable for use in tasks."""

    def __init__(self, spark: SparkSession, location: str):
        self.system, base_path = resolve_filesystem(qualify_location(spark, location))
        self.base = posixpath.normpath(base_path)

    def resolve(self, path: str) -> str:
        """Return the full path. Raise ``ValueError`` if it would escape the base directory."""
        if not is_safe_relative_path(path):
            raise ValueError(f"{path!r} does not lie inside {self.base}")
        return f"{self.base}/{path}"

    def exists(self, path: str = "") -> bool:
        full_path = self.resolve(path) if path else self.base
        return self.system.get_file_info(full_path).type != fs.FileType.NotFound

    def _entry(self, path: str | None) -> fs.FileInfo:
        """Return the ``FileInfo`` for a path, treating unsafe or invalid paths as not found."""
        if is_safe_relative_path(path) and "\0" not in path:
            try:
                return self.system.get_file_info(self.resolve(path))
            except OSError as error:
                if error.errno != errno.ENAMETOOLONG:
                    raise
        return fs.FileInfo("", fs.FileType.NotFound)

    def probe(self, path: str | None) -> tuple[int | None, str | None]:
        """Return the file's size, if it exists, and any path conflict that would block a write."""
        file_info = self._entry(path)
        if file_info.is_file:
            return file_info.size, None
        if file_info.type == fs.FileType.Directory:
            return None, "a folder has this name"
        while file_info.type == fs.FileType.NotFound and is_safe_relative_path(path):
            path = posixpath.dirname(path)
            file_info = self._entry(path)
        return None, f"{path!r} is a file, not a folder" if file_info.is_file else None

    def open(self, path: str) -> BinaryIO:
        return self.system.open_input_file(self.resolve(path))

    def entries(self, path: str = "") -> Iterator[tuple[str, int | None]]:
        """Yield the relative path and size of each direct child. Directories have size ``None``.

        Local disks and mounted shares are listed lazily. Other filesystems return a whole
        directory listing at once.
        """
        full_path, prefix = (
            (self.resolve(path), f"{path}/") if path else (self.base, "")
        )
        if not isinstance(self.system, fs.LocalFileSystem):
            for entry in self.system.get_file_info(
                fs.FileSelector(full_path, allow_not_found=True)
            ):
                yield prefix + entry.base_name, entry.size if entry.is_file else None
        elif os.path.isdir(full_path):
            with os.scandir(full_path) as dir_entries:
                for entry in dir_entries:
                    yield prefix + entry.name, (
                        entry.stat().st_size if entry.is_file() else None
                    )

    def files(self, path: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of every file under a directory."""
        for entry_path, size_bytes in self.entries(path):
            yield from (
                self.files(entry_path)
                if size_bytes is None
                else [(entry_path, size_bytes)]
            )

    def move_folder(self, source: str, target: str) -> None:
        """Move a directory if it exists. Object stores require moving each file individually."""
        if self.system.type_name not in ("local", "hdfs"):
            for path, _ in self.files(source):
                self.system.move(
                    self.resolve(path), self.resolve(target + path[len(source) :])
                )
        elif self.exists(source):
            self.system.create_dir(posixpath.dirname(self.resolve(target)))
            self.system.move(self.resolve(source), self.resolve(target))
