"""Extraction of nested zip archives.

An archives DataFrame has an ``archive_id`` and either inline ``zip_bytes`` or a file ``location``.
Large files are split at entry boundaries into parts that are extracted by separate tasks; an inline
archive is always a single part. Members are streamed in chunks and may be of any size. Jobs that
join archives first write inline bytes to files, to avoid shuffling the payload.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    map_from_entries,
    startswith,
    when,
)

from loanlake.operators.ranking import with_group_total
from loanlake.storage import CHUNK_BYTES, open_file, is_safe_relative_path
from loanlake.tasks import flat_map, repartition_across_cluster
from loanlake.workspace import materialize

NESTED_SUFFIX = ".zip"

_MEMBERS_SCHEMA = (
    "archive_id bigint, part int, part_pos int, member string, n_bytes bigint, md5 string, "
    "sha256 string, failed boolean, reason string"
)
# Sentinel ``part_pos`` values for a failure row and for the row with a part's uncompressed size.
_FAILURE, _TOTAL = -1, -2
_SIZE_LIMIT_MESSAGE = "unpacks to more than the limits allow"
# Nested zips above this size are streamed from their entry, which is slower but avoids buffering.
_INNER_ZIP_IN_MEMORY = 64 << 20
# Errors raised by a corrupt archive. Any other error is a storage failure and fails the task so
# that Spark retries it.
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class UnpackLimits:
    """Limits that guard against zip bombs. An archive that exceeds one fails and is not truncated.

    ``max_depth`` includes the outer archive, and ``max_bytes`` covers all entries at all levels.
    Each part contains the entries that start within a ``part_bytes`` range of compressed data.
    """

    max_depth: int = 8
    max_bytes: int = 1 << 40
    part_bytes: int = 128 << 20


@dataclass
class MemberReader:
    """Yields the name and an open stream for each member of a part, depth-first in stored order."""

    archive: bytes | str | None
    limits: UnpackLimits
    part: int = 0
    unpacked_bytes: int = 0

    def __iter__(self) -> Iterator[tuple[str, BinaryIO]]:
        archive = self.archive
        if archive is None:
            raise ValueError("the download gave no bytes")
        with (
            open_file(archive) if isinstance(archive, str) else io.BytesIO(archive)
        ) as stream:
            if not (head := stream.read(CHUNK_BYTES)):
                raise ValueError("the download is empty")
            self.unpacked_bytes = 0
            # Reading a very small zip seeks before its start, which Arrow files do not allow.
            yield from self._walk(
                io.BytesIO(head) if len(head) < CHUNK_BYTES else stream, 1
            )

    def _walk(self, stream: BinaryIO, depth: int) -> Iterator[tuple[str, BinaryIO]]:
        if depth > self.limits.max_depth:
            raise ValueError(f"zips nest more than {self.limits.max_depth} deep")
        with zipfile.ZipFile(stream) as zip_file:
            entries = zip_file.infolist()
            if depth == 1 and isinstance(self.archive, str):
                entries = _get_part_entries(
                    self.part, entries, stream.seek(0, io.SEEK_END), self.limits
                )
            for entry in entries:
                self.unpacked_bytes += entry.file_size
                if self.unpacked_bytes > self.limits.max_bytes:
                    raise ValueError(_SIZE_LIMIT_MESSAGE)
                if not is_safe_relative_path(entry.filename):
                    raise ValueError(f"unsafe entry name {entry.filename!r}")
                if entry.is_dir():
                    continue
                with zip_file.open(entry) as content:
                    if not entry.filename.endswith(NESTED_SUFFIX):
                        yield entry.filename, content
                    elif entry.file_size <= _INNER_ZIP_IN_MEMORY:
                        yield from self._walk(io.BytesIO(content.read()), depth + 1)
                    else:
                        # Read to the end to verify the entry's checksum, which seeking would skip.
                        while content.read(CHUNK_BYTES):
                            pass
                        yield from self._walk(content, depth + 1)


def _get_part_entries(
    part: int, entries: list[zipfile.ZipInfo], file_size: int, limits: UnpackLimits
) -> list[zipfile.ZipInfo]:
    offsets = list(accumulate((entry.compress_size for entry in entries), initial=0))
    if offsets[-1] > file_size:
        raise ValueError("the entries claim more bytes than the file has")
    return [
        entry
        for entry, offset in zip(entries, offsets)
        if offset // limits.part_bytes == part
    ]


def flat_map_members(
    files: DataFrame,
    members: DataFrame,
    process_member: Callable[..., Iterable[tuple]],
    schema: str,
    limits: UnpackLimits = UnpackLimits(),
) -> DataFrame:
    """Reopen and flat-map selected members that ``expand_archives`` found in ``files``.

    ``members`` identifies them by ``archive_id``, ``part`` and ``part_pos``. ``process_member``
    receives each member's stream, plus its other columns as keyword arguments, and yields rows.
    All members of a part are processed by one task.
    """
    metadata = F.struct(*members.drop("archive_id", "part", "part_pos").columns)
    members_by_part = members.groupBy("archive_id", "part").agg(
        map_from_entries(collect_list(F.struct("part_pos", metadata))).alias("wanted")
    )
    parts_df = members_by_part.join(files, "archive_id").select(
        "location", "part", "wanted"
    )

    def process_part(
        location: str, part: int, selected_members: list[tuple]
    ) -> Iterator[tuple]:
        metadata_by_pos = dict(selected_members)
        for pos, (_, content) in enumerate(MemberReader(location, limits, part)):
            if pos in metadata_by_pos:
                yield from process_member(content, **metadata_by_pos[pos])

    return flat_map(
        repartition_across_cluster(parts_df, "location", "part"), process_part, schema
    )


def _split_into_parts(files: DataFrame, limits: UnpackLimits) -> DataFrame:
    def list_parts(archive_id: int, location: str | None) -> list[tuple]:
        n_parts = 1
        if location is not None:
            with open_file(location) as stream:
                n_parts += stream.size() // limits.part_bytes
        return [(archive_id, location, part) for part in range(n_parts)]

    locations_df = repartition_across_cluster(
        files.select("archive_id", "location"), "archive_id"
    )
    return flat_map(
        locations_df, list_parts, "archive_id bigint, location string, part int"
    )


def _merge_parts(rows: DataFrame, limits: UnpackLimits) -> DataFrame:
    """Compute ``pos`` and check total size across parts. A failed archive keeps its first error."""
    rows = materialize(rows, "members")
    window = Window.partitionBy("archive_id")
    part = col("part")
    is_member = col("part_pos") >= 0
    is_too_large = F.sum("unpacked").over(window.orderBy(part)) > limits.max_bytes
    parts_df = (
        rows.groupBy("archive_id", "part")
        .agg(
            count_if(is_member).alias("n_members"),
            F.max(when(~is_member, col("n_bytes"))).alias("unpacked"),
            F.max("reason").alias("fault"),
        )
        .withColumn("fault", coalesce("fault", when(is_too_large, _SIZE_LIMIT_MESSAGE)))
        .withColumn(
            "offset", F.sum("n_members").over(window.orderBy(part)) - col("n_members")
        )
        .withColumn("failure", F.min(when(col("fault").isNotNull(), part)).over(window))
        .filter(coalesce("failure", part) == part)
        .select("archive_id", "part", "offset", "fault")
    )
    failed = col("fault").isNotNull()
    pos = when(failed, _FAILURE).otherwise(col("part_pos") + col("offset")).cast("int")
    n_bytes = when(~failed, col("n_bytes"))
    return (
        rows.join(parts_df, ["archive_id", "part"])
        .filter(failed != is_member)
        .withColumns(
            {"pos": pos, "n_bytes": n_bytes, "failed": failed, "reason": col("fault")}
        )
        .drop("offset", "fault")
    )


def _compute_checksums(content: BinaryIO) -> tuple[int, str, str]:
    n_bytes = 0
    md5 = hashlib.md5(usedforsecurity=False)
    sha256 = hashlib.sha256()
    while chunk := content.read(CHUNK_BYTES):
        n_bytes += len(chunk)
        md5.update(chunk)
        sha256.update(chunk)
    return n_bytes, md5.hexdigest(), sha256.hexdigest()


def expand_archives(
    archives: DataFrame,
    with_content: bool = False,
    limits: UnpackLimits = UnpackLimits(),
) -> DataFrame:
    """Return one row per archive member, with its position ``pos``, name, size and checksums.

    Entries ending in lowercase ``.zip`` are extracted recursively, and directories are skipped. An
    archive that is corrupt at any level, contains an absolute or ``..`` path, or exceeds the limits
    produces a single row instead, with ``failed`` true, ``pos`` -1 and a ``reason``.
    ``part`` and ``part_pos`` locate the member for later passes, and ``with_content`` adds its
    bytes as ``content``.
    """

    def expand_part(
        archive_id: int, archive: bytes | str | None, part: int
    ) -> Iterator[tuple]:
        reader = MemberReader(archive, limits, part)
        null_content = (None,) * with_content
        try:
            rows = [
                (archive_id, part, pos, name, *_compute_checksums(content), False, None)
                for pos, (name, content) in enumerate(reader)
            ]
        except (*_CORRUPT_ARCHIVE_ERRORS, OSError) as error:
            if isinstance(error, OSError) and str(error) != _BZIP2_CORRUPTION_MESSAGE:
                raise
            reason = str(error) or repr(error)
            yield archive_id, part, _FAILURE, None, None, None, None, True, reason, *null_content
            return
        if isinstance(archive, str):
            n_bytes = reader.unpacked_bytes
            yield archive_id, part, _TOTAL, None, n_bytes, None, None, False, None, *null_content
        if with_content:
            rows = ((*row, content.read()) for row, (_, content) in zip(rows, reader))
        yield from rows

    schema = f"{_MEMBERS_SCHEMA}, content binary" if with_content else _MEMBERS_SCHEMA
    if "zip_bytes" in archives.columns:
        inline_df = archives.select("archive_id", "zip_bytes", lit(0))
        return flat_map(inline_df, expand_part, schema).withColumn(
            "pos", col("part_pos")
        )
    parts_df = repartition_across_cluster(
        _split_into_parts(archives, limits), "archive_id", "part"
    )
    return _merge_parts(flat_map(parts_df, expand_part, schema), limits)


def build_download_inventory(files: DataFrame) -> DataFrame:
    """Return each download's size and checksum, given its ``archive_id`` and file fingerprint.

    ``looks_like_zip`` distinguishes archives from error pages, and ``first_copy_id`` is the lowest
    id among downloads with identical content.
    """
    looks_like_zip = startswith("head", lit(b"PK")).alias("looks_like_zip")
    metadata_df = files.select("archive_id", "n_bytes", "md5", looks_like_zip, "sha256")
    inventory_df = materialize(metadata_df, "stock")
    return with_group_total(
        inventory_df, "first_copy_id", F.min("archive_id"), ["sha256"]
    ).drop("sha256")
