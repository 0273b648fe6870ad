"""List and read whole files on the executors.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, treat brackets as
glob patterns, and need all paths on the driver. Here the listing is a DataFrame, so it can be
joined and filtered before reading and scales to any number of files.
"""

from __future__ import annotations

import hashlib
import io
import re
from codecs import BOM_UTF8
from collections import deque
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    lit,
    sequence,
    substring_index,
    when,
)

from loanlake.sources.delimited import split_lines
from loanlake.storage import CHUNK_BYTES, Folder, resolve_filesystem, qualify_location
from loanlake.tasks import flat_map, repartition_across_cluster

SPLIT_BYTES = 16 << 20

_PARALLEL_LISTING_THRESHOLD = 32
_LISTING_SCHEMA = "path string, n_bytes bigint"
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")
_METADATA_NAMES = ("_SUCCESS", "_temporary", "_metadata", "_common_metadata")
_FIRST_WILDCARD = re.compile(r"/[^/]*[*?[]")


def build_location(spark: SparkSession, base_dir: str, path: Column | str) -> Column:
    """Build a fully qualified ``location`` column from a path relative to ``base_dir``."""
    return concat(lit(qualify_location(spark, base_dir).rstrip("/") + "/"), path).alias(
        "location"
    )


def list_files(
    spark: SparkSession, location: str, patterns: Sequence[str] = ()
) -> DataFrame:
    """List ``path`` and ``n_bytes`` for every file under a directory, which need not exist.

    Leading path segments must match ``patterns``, one pattern per segment. A single task walks the
    tree until it reaches the parallel listing threshold; the subtrees are then listed in parallel.
    """
    folder = Folder(spark, location)

    def walk(start_dir: str, max_pending: float) -> Iterator[tuple]:
        pending_dirs = deque([start_dir])
        while 0 < len(pending_dirs) < max_pending:
            for path, n_bytes in folder.entries(pending_dirs.popleft()):
                segments = path.split("/")
                if not all(map(fnmatchcase, segments, patterns)):
                    continue
                if n_bytes is None and len(pending_dirs) < max_pending:
                    pending_dirs.append(path)
                elif n_bytes is None or len(segments) >= len(patterns):
                    yield path, n_bytes
        yield from ((path, None) for path in pending_dirs)

    def list_subtree(path: str, n_bytes: int | None) -> Iterator[tuple]:
        return walk(path, float("inf")) if n_bytes is None else [(path, n_bytes)]

    initial_listing_df = flat_map(
        spark.range(1, numPartitions=1),
        lambda _: walk("", _PARALLEL_LISTING_THRESHOLD),
        _LISTING_SCHEMA,
    )
    return flat_map(
        repartition_across_cluster(initial_listing_df, "path"),
        list_subtree,
        _LISTING_SCHEMA,
    )


def is_metadata_file(path: str) -> bool:
    """Return whether a path in a dataset directory is a marker, checksum or temporary file."""
    return any(
        segment.startswith(".") or segment in _METADATA_NAMES
        for segment in path.split("/")
    )


def find_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Resolve paths to data files, returning the ``location`` and ``n_bytes`` of each.

    An existing path is taken literally, regardless of its name. Any other path is treated as a
    glob (``*``, ``?``, ``[...]``), or raises ``FileNotFoundError`` if it has no wildcard.
    """

    def resolve_path(path: str) -> DataFrame:
        root = qualify_location(spark, path).rstrip("/")
        parent, _, name = root.rpartition("/")
        parent_folder = Folder(spark, f"{parent}/")
        patterns = []
        if (n_bytes := parent_folder.probe(name)[0]) is not None:
            return spark.range(1, numPartitions=1).select(
                lit(root), lit(n_bytes).cast("long")
            )
        if not parent_folder.exists(name):
            if not (wildcard := _FIRST_WILDCARD.search(root)):
                raise FileNotFoundError(f"{path} does not exist")
            root, patterns = root[: wildcard.start()], root[
                wildcard.start() + 1 :
            ].split("/")

        def qualify_data_file(relative_path: str, n_bytes: int) -> list[tuple]:
            return (
                []
                if is_metadata_file(relative_path)
                else [(f"{root}/{relative_path}", n_bytes)]
            )

        return flat_map(
            list_files(spark, f"{root}/", patterns), qualify_data_file, _LISTING_SCHEMA
        )

    return reduce(DataFrame.union, map(resolve_path, paths)).toDF("location", "n_bytes")


def fingerprint_files(files_df: DataFrame, location: str) -> DataFrame:
    """Return each file's ``path``, ``n_bytes``, ``md5``, ``sha256`` and ``head`` (first 4 bytes).

    Files are read in chunks, so they may be of any size.
    """
    folder = Folder(files_df.sparkSession, location)

    def fingerprint_file(path: str) -> Iterator[tuple]:
        md5 = hashlib.md5(usedforsecurity=False)
        sha256 = hashlib.sha256()
        head = b""
        with folder.open(path) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                head = head or chunk[:4]
                md5.update(chunk)
                sha256.update(chunk)
            yield path, stream.tell(), md5.hexdigest(), sha256.hexdigest(), head

    schema = f"{_LISTING_SCHEMA}, md5 string, sha256 string, head binary"
    return flat_map(
        repartition_across_cluster(files_df.select("path"), "path"),
        fingerprint_file,
        schema,
    )


def _read_split(location: str, offset: int, split_bytes: int) -> Iterator[bytes]:
    """Yield chunks of whole lines that start within a split. Compressed files are read in full."""
    filesystem, path = resolve_filesystem(location)
    is_compressed = path.endswith(_COMPRESSED_SUFFIXES)
    raw_stream = (
        filesystem.open_input_stream(path)
        if is_compressed
        else filesystem.open_input_file(path)
    )
    with io.BufferedReader(raw_stream) as stream:
        bytes_to_read, bom = split_bytes, b"" if offset else BOM_UTF8
        if offset:
            stream.seek(offset - 1)
            bytes_to_read -= len(stream.readline()) - 1
        while bytes_to_read > 0 and (chunk := stream.read(bytes_to_read)):
            yield (
                chunk if chunk.endswith(b"\n") else chunk + stream.readline()
            ).removeprefix(bom)
            bytes_to_read, bom = split_bytes if is_compressed else 0, b""


def read_lines(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Replace each file's ``location`` and ``n_bytes`` with one ``line_text`` row per line.

    Other columns pass through, so no join is needed to attach file metadata. Files are split into
    byte ranges, so a large file is read by multiple tasks unless it is compressed.
    """
    passthrough_df = files_df.drop("location", "n_bytes")

    def read_chunks(
        location: str, offset: int, *passthrough_values: object
    ) -> Iterator[tuple]:
        return (
            (chunk, *passthrough_values)
            for chunk in _read_split(location, offset, split_bytes)
        )

    is_compressed = concat(lit("."), substring_index("location", ".", -1)).isin(
        *_COMPRESSED_SUFFIXES
    )
    max_offset = when(is_compressed, 0).otherwise(greatest(col("n_bytes") - 1, lit(0)))
    offsets = explode(sequence(lit(0), max_offset, lit(split_bytes))).alias("start")
    splits_df = files_df.filter(col("n_bytes") > 0).select(
        "location", offsets, *passthrough_df.columns
    )
    schema = passthrough_df.select(
        lit(None).cast("binary").alias("text"), "*"
    ).schema.toDDL()
    chunks_df = flat_map(
        repartition_across_cluster(splits_df, "location", "start"), read_chunks, schema
    )
    lines_df = chunks_df.select(
        *passthrough_df.columns, explode(split_lines(col("text"))).alias("line_text")
    )
    return lines_df.filter(col("line_text") != "")
