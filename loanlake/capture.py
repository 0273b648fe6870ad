"""Captures: complete snapshots of a feed, stored as Parquet tables in one directory.

A capture holds the raw inputs (pages, archives, text files and typed records) and the state from
earlier runs (the landing zone, the ledger and the profiles). Named queries run against a capture.
File-based jobs use exact copies restored to scratch space, so the capture is never modified.

Each table is stored as ``<name>.parquet``, and a query requires only the tables it reads:

    loan_performance   record_id, file_name, received_at and the 32 feed columns
    feed_files         file_id, file_path, delivered_at
    feed_lines         line_id, file_id, line_text
    trial_lines        line_id, file_id, line_text
    staged_records     staged_id, file_name, received_at and the 32 feed columns
    pool_lines         line_id, file_path, line_text
    terms_files        terms_file_id, file_path, csv_text
    index_pages        page_id, page_url, fetched_at, html
    feed_archives      archive_id, url, fetched_at, zip_bytes
    landed_files       landing_path, landed_at, file_bytes
    load_ledger        entry_id, run_id, landing_path, load_state, logged_at
    source_profiles    profile_id, source_name, options_doc, schema_doc, mapping_doc
    events             event_id, ts, user_id, event_type, value, props
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, posexplode, xxhash64
from pyspark.sql.types import StructType

from loanlake.layout import TERMS_COLUMNS
from loanlake.operators.histories import loan_months
from loanlake.operators.links import Portal
from loanlake.operators.loan_rules import curate
from loanlake.profiles import SourceProfile, find_profile
from loanlake.sinks.landing import LandingZone
from loanlake.sinks.raw_files import write_files
from loanlake.sources.delimited import DOUBLED_QUOTES, parse_lines, split_lines
from loanlake.sources.feeds import (
    Deliveries,
    read_delivered_lines,
    get_latest_deliveries,
    read_source,
)
from loanlake.workspace import materialize, new_scratch_location

# Fixed run timestamps keep runs on a capture reproducible and comparable.
RUN_TIME = datetime(2025, 1, 1)
NEXT_RUN_TIME = datetime(2025, 2, 1)

TEXT_SOURCE = "alder"
POOL_SOURCE = "birch"
PARQUET_SOURCE = "cedar"
PORTAL = Portal(TEXT_SOURCE, "https://loans.example/portal")


@dataclass(frozen=True)
class Capture:
    """Read-only access to the capture stored at ``location``."""

    spark: SparkSession
    location: str

    def path(self, table: str) -> str:
        return f"{self.location}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def profile(self, source: str) -> SourceProfile:
        return find_profile(self.table("source_profiles"), source)

    def raw_records(self) -> DataFrame:
        """Return the raw typed records with ``record_id``, ``file_name`` and ``received_at``."""
        return self.table("loan_performance")

    def records(self) -> DataFrame:
        """Return records curated with the standard rules, including duplicates and restatements."""
        return curate(self.raw_records(), RUN_TIME)

    def loan_months(self) -> DataFrame:
        return loan_months(self.records())

    def terms(self) -> DataFrame:
        """Parse the origination terms into one row per line, skipping each file's header."""
        lines_df = self.table("terms_files").select(
            "terms_file_id",
            posexplode(split_lines(col("csv_text"))).alias("no", "line_text"),
        )
        data_lines_df = lines_df.filter(col("no") > 0).drop("no")
        return parse_lines(
            data_lines_df, StructType.fromDDL(TERMS_COLUMNS), ",", **DOUBLED_QUOTES
        )

    def read_input(self, profile: SourceProfile) -> DataFrame | None:
        """Read all raw rows of a source using its profile, or return ``None`` if it has no input.

        Rows from text files include the ``file_id`` of their delivery.
        """
        if profile.name == PARQUET_SOURCE:
            return read_source(self.spark, profile, self.path("loan_performance"))
        restore_by_source = {
            TEXT_SOURCE: self.restore_feed_files,
            POOL_SOURCE: self.restore_pool_files,
        }
        if profile.name not in restore_by_source:
            return None
        lines_df = read_delivered_lines(
            self.spark.read, restore_by_source[profile.name]().location
        )
        return parse_lines(lines_df, profile.schema, profile.separator)

    def restore_feed_files(self) -> Deliveries:
        """Restore the text source's deliveries as files."""
        return Deliveries(
            self.table("feed_files"), self._restore_lines(self.table("feed_lines"))
        )

    def restore_feed_file(self, path: str) -> str:
        """Restore a path's latest delivery (empty if there is none) and return its location."""
        delivery_df = get_latest_deliveries(
            self.table("feed_files").filter(col("file_path") == path)
        )
        location = f"{new_scratch_location(self.spark, 'delivery')}/{path}"
        lines_df = self.table("feed_lines").join(delivery_df, "file_id", "left_semi")
        lines_df.select("line_text").write.text(location)
        return location

    def restore_pool_files(self) -> Deliveries:
        """Restore the pool source's files as one delivery per path, with a null ``delivered_at``."""
        lines_df = self.table("pool_lines").withColumn("file_id", xxhash64("file_path"))
        files_df = lines_df.select("file_id", "file_path").distinct()
        files_df = files_df.withColumn("delivered_at", lit(None).cast("timestamp_ntz"))
        return Deliveries(
            materialize(files_df, "pool_files"), self._restore_lines(lines_df)
        )

    def _restore_lines(self, lines_df: DataFrame) -> str:
        """Write lines to scratch space, partitioned by ``file_id``, and return the location.

        Each task writes its own part file, so no file is bottlenecked on a single task.
        """
        location = new_scratch_location(self.spark, "deliveries")
        lines_df.select("file_id", "line_text").write.partitionBy("file_id").text(
            location
        )
        return location

    def restore_terms_files(self) -> str:
        """Restore origination terms files as ``<terms_file_id>.csv`` and return the directory."""
        return self._restore_whole("terms_files", "terms_file_id", "csv_text", ".csv")

    def restore_archives(self) -> str:
        """Restore downloads with non-null bytes as ``<archive_id>.zip`` and return the directory."""
        return self._restore_whole("feed_archives", "archive_id", "zip_bytes", ".zip")

    def _restore_whole(
        self, table: str, key_column: str, content_column: str, suffix: str
    ) -> str:
        location = new_scratch_location(self.spark, table)
        payloads_df = self.table(table).select(
            concat(col(key_column).cast("string"), lit(suffix)).alias("path"),
            col(content_column).cast("binary").alias("content"),
        )
        write_files(payloads_df.filter(col("content").isNotNull()), location)
        return location

    def restore_landing_zone(self) -> LandingZone:
        """Restore a working copy of the landing zone as earlier runs left it."""
        zone = LandingZone(self.spark, new_scratch_location(self.spark, "landing"))
        payloads_df = self.table("landed_files").select(
            col("landing_path").alias("path"), col("file_bytes").alias("content")
        )
        write_files(payloads_df, zone.location)
        return zone
