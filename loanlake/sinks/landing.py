"""The landing zone, which stores each source's raw files exactly as delivered."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from loanlake.operators.archives import UnpackLimits, flat_map_members
from loanlake.sinks.raw_files import TEMP_PREFIX, AtomicFileWriter, write_files
from loanlake.sources.files import fingerprint_files, list_files, build_location
from loanlake.storage import Folder
from loanlake.workspace import passing_folder

_CONCURRENT_LOOKUPS = 16


@contextmanager
def as_files(archives: DataFrame) -> Iterator[DataFrame]:
    """Yield archives with a ``location`` column, so joins do not shuffle their contents.

    Archives stored inline in ``zip_bytes`` are copied to scratch space until the context exits.
    """
    if "zip_bytes" not in archives.columns:
        yield archives
        return
    spark = archives.sparkSession
    has_bytes = col("zip_bytes").isNotNull()
    path = col("archive_id").cast("string").alias("path")
    with passing_folder(spark, "archives") as temp_dir:
        payloads = archives.filter(has_bytes).select(
            path, col("zip_bytes").alias("content")
        )
        write_files(payloads, temp_dir)
        location = when(has_bytes, build_location(spark, temp_dir, path))
        yield archives.withColumn("location", location).drop("zip_bytes")


@dataclass(frozen=True)
class LandingZone:
    spark: SparkSession
    location: str
    limits: UnpackLimits = UnpackLimits()

    def listing(self) -> DataFrame:
        """List ``landing_path`` and ``n_bytes`` of complete files, re-evaluated on each action."""
        files = list_files(self.spark, self.location)
        complete_files = files.filter(~col("path").startswith(TEMP_PREFIX))
        return complete_files.withColumnRenamed("path", "landing_path")

    def probe(self, landing_path: Column | str) -> Column:
        """Return a struct of the file size (``n_bytes``) or any path conflict (``obstacle``).

        Executors look up paths concurrently, so the cost scales with the number of paths requested
        rather than the size of the landing zone.
        """
        folder = Folder(self.spark, self.location)
        result_type = pa.struct({"n_bytes": pa.int64(), "obstacle": pa.string()})

        def probe_paths(paths: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(_CONCURRENT_LOOKUPS) as pool:
                return pa.array(pool.map(folder.probe, paths.to_pylist()), result_type)

        probe_udf = arrow_udf(
            probe_paths, "n_bytes bigint, obstacle string"
        ).asNondeterministic()
        return probe_udf(landing_path)

    def stored_size(self, landing_path: Column | str) -> Column:
        """Return the size of the file at a landing path, or null if it does not exist."""
        return self.probe(landing_path)["n_bytes"]

    def fingerprints(self, files: DataFrame | None = None) -> DataFrame:
        """Return ``landing_path``, ``n_bytes`` and ``md5`` of stored ``files`` (default: all)."""
        files = self.listing() if files is None else files
        checksums = fingerprint_files(
            files.select(col("landing_path").alias("path")), self.location
        )
        return checksums.select(col("path").alias("landing_path"), "n_bytes", "md5")

    def extract(
        self, files: DataFrame, members: DataFrame, overwrite: bool = False
    ) -> int:
        """Extract members that ``expand_archives`` found in ``files`` to their ``landing_path``.

        Content is streamed directly from archive to file. Returns the number of files written.
        """
        members = members.select("archive_id", "part", "part_pos", "landing_path")
        with AtomicFileWriter(self.spark, self.location, overwrite) as writer:

            def write_member(content: BinaryIO, landing_path: str) -> Iterator[tuple]:
                if writer.put(landing_path, content):
                    yield (landing_path,)

            return flat_map_members(
                files, members, write_member, "landing_path string", self.limits
            ).count()
