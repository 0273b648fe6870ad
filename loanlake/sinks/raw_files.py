"""Write raw payloads from the executors, preserving their bytes and file names."""

from __future__ import annotations

import io
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from loanlake.storage import CHUNK_BYTES, Folder
from loanlake.tasks import flat_map

TEMP_PREFIX = ".unfinished-"


class AtomicFileWriter:
    """Context manager that writes each file to a directory atomically.

    Tasks write to a hidden temporary subdirectory owned by this writer and move each file into
    place once it is complete. Exiting the ``with`` block deletes that subdirectory, including any
    partial files left by lost or failed tasks.
    """

    def __init__(self, spark: SparkSession, location: str, overwrite: bool):
        self._folder = Folder(spark, location)
        self._overwrite = overwrite
        self._unfinished = self._folder.resolve(TEMP_PREFIX + uuid.uuid4().hex)

    def __enter__(self) -> AtomicFileWriter:
        self._folder.system.create_dir(self._unfinished)
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.system.delete_dir(self._unfinished)

    def has(self, path: str) -> bool:
        return self._folder.exists(path)

    def put(self, path: str, content: BinaryIO) -> bool:
        """Write one file and return whether it was written. Safe to call again on task retry."""
        filesystem = self._folder.system
        target_path = self._folder.resolve(path)
        if not self._overwrite and self.has(path):
            return False
        temp_path = f"{self._unfinished}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            shutil.copyfileobj(content, stream, CHUNK_BYTES)
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(temp_path, target_path)
        return True


def write_document(spark: SparkSession, location: str, name: str, text: str) -> None:
    """Write a small text file to a directory. Raises ``FileExistsError`` if the file exists."""
    with AtomicFileWriter(spark, location, overwrite=False) as writer:
        if not writer.put(name, io.BytesIO(text.encode())):
            raise FileExistsError(f"{location}/{name} already exists")


def write_files(payloads_df: DataFrame, location: str, overwrite: bool = True) -> int:
    """Write each row's ``content`` to its relative ``path`` and return the number of files written.

    Paths should be unique. A path that resolves outside the directory fails the job.
    """
    with AtomicFileWriter(payloads_df.sparkSession, location, overwrite) as writer:

        def write_file(path: str, content: bytes) -> Iterator[tuple]:
            if writer.put(path, io.BytesIO(content)):
                yield (path,)

        return flat_map(
            payloads_df.select("path", "content"), write_file, "path string"
        ).count()
