"""Named queries that read each input type from a capture."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from loanlake.capture import PARQUET_SOURCE, POOL_SOURCE, TEXT_SOURCE, Capture
from loanlake.frames import read_or_empty
from loanlake.layout import FEED_COLUMNS, FEED_SCHEMA, TERMS_COLUMNS
from loanlake.operators.archives import build_download_inventory
from loanlake.profiles import DEFAULT_SEPARATOR
from loanlake.sinks.parquet import write_partitioned
from loanlake.sources.delimited import parse_lines, read_inferred
from loanlake.sources.feeds import read_delivered_lines
from loanlake.sources.files import fingerprint_files, list_files
from loanlake.sources.parquet import read_month_range
from loanlake.sources.quarters import read_delivered_quarters
from loanlake.workspace import new_scratch_location


def scan_delimited(
    spark: SparkSession, data_dir: str, separator: str = DEFAULT_SEPARATOR
) -> DataFrame:
    """Read every delivered text file into the 32 feed columns.

    Returns one row per non-blank line, with its ``file_id``. Unparseable values become null and the
    row is kept, because one malformed line must not block a quarter's data.
    """
    location = Capture(spark, data_dir).restore_feed_files().location
    df = parse_lines(read_delivered_lines(spark.read, location), FEED_SCHEMA, separator)
    return df.select("file_id", *FEED_COLUMNS)


def scan_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pool files using the separator and schema document from their profile.

    The schema is not hardcoded, so adding a feed requires a schema document but no code release.
    """
    capture = Capture(spark, data_dir)
    return capture.read_input(capture.profile(POOL_SOURCE)).drop("file_id")


def scan_source(
    spark: SparkSession, data_dir: str, source: str = PARQUET_SOURCE
) -> DataFrame:
    """Read a source by name, using the format specified by its first profile."""
    capture = Capture(spark, data_dir)
    df = capture.read_input(capture.profile(source))
    if df is None:
        raise ValueError(f"The capture holds no input of source {source!r}")
    return df.drop("file_id")


def scan_parquet(
    spark: SparkSession,
    data_dir: str,
    start_month: date = date(2007, 7, 1),
    end_month: date = date(2012, 6, 1),
) -> DataFrame:
    """Write the curated records partitioned by month, then read a range with partition pruning.

    Both bounds are inclusive. The schema comes from the files, and year and month come from the
    partition directory names.
    """
    records_df = Capture(spark, data_dir).records()
    location = new_scratch_location(spark, "by_month")
    write_partitioned(records_df, location)
    return read_or_empty(
        spark,
        lambda: read_month_range(spark, location, start_month, end_month),
        records_df.schema,
    )


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the origination terms files, with column names from the header and inferred types.

    Returns one row per data line, with its ``terms_file_id``. Intended for small side inputs that
    have no schema document.
    """
    location = Capture(spark, data_dir).restore_terms_files()
    file_id = (
        substring_index("_metadata.file_name", ".", 1)
        .cast("bigint")
        .alias("terms_file_id")
    )
    fallback_schema = StructType.fromDDL(f"terms_file_id bigint, {TERMS_COLUMNS}")
    return read_or_empty(
        spark,
        lambda: read_inferred(spark, location).select(file_id, "*"),
        fallback_schema,
    )


def scan_quarter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quarterly files for the configured years, parsing year and quarter from file names."""
    capture = Capture(spark, data_dir)
    profile = capture.profile(TEXT_SOURCE)
    return read_delivered_quarters(capture.restore_feed_files(), profile).drop(
        "file_path"
    )


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the size and checksum of each file in a download directory.

    Identifies duplicate downloads and error pages saved as archives before any time is spent on
    extraction.
    """
    location = Capture(spark, data_dir).restore_archives()
    files_df = fingerprint_files(list_files(spark, location), location)
    archive_id = substring_index("path", ".", 1).cast("bigint")
    return build_download_inventory(files_df.withColumn("archive_id", archive_id))
