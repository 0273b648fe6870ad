"""Named queries for the column rules, links, archives and path names of a capture."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from loanlake.capture import PORTAL, RUN_TIME, TEXT_SOURCE, Capture
from loanlake.functions import paths
from loanlake.layout import EXIT_CODE, PERIOD, RAW_STATUS, STATUS
from loanlake.operators import archives, links, mapping
from loanlake.operators.links import Portal
from loanlake.operators.loan_rules import curate


def curate_performance(
    spark: SparkSession, data_dir: str, run_time: datetime | None = RUN_TIME
) -> DataFrame:
    """Transform the typed feed into the curated table used by all analyses.

    Parses months as dates, proceeds as an amount and the status as a number, and adds three flags,
    the run time and the partition columns. Unparseable values become null and no rows are dropped.
    """
    return curate(Capture(spark, data_dir).raw_records(), run_time)


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a JSON mapping of SQL column rules to an events table.

    Each rule can reference the output of earlier rules. Nothing here is specific to loans.
    """
    events_df = Capture(spark, data_dir).table("events")
    return mapping.apply_mapping(events_df, mapping.bundled_mapping("event_tags"))


def apply_mapping_across_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rules that count and rank each file's records, then explode them by balance type.

    Returns two rows per record. The count and rank rules come first in the document, so they are
    computed before the explode.
    """
    raw_df = Capture(spark, data_dir).raw_records()
    rules = mapping.bundled_mapping("balance_ranks")
    mapped_df = mapping.apply_mapping(raw_df, rules)
    return mapped_df.select("record_id", "file_name", "current_actual_upb", *rules)


def _compare_raw_and_curated(
    spark: SparkSession, data_dir: str, raw_column: str, target: str
) -> DataFrame:
    """Return each record's raw value alongside its curated value under the standard rules."""
    raw_df = (
        Capture(spark, data_dir).raw_records().withColumn("raw_value", col(raw_column))
    )
    return curate(raw_df, RUN_TIME).select("record_id", "raw_value", target)


def parse_reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month as raw ``yyyyMM`` text and as a date."""
    return _compare_raw_and_curated(spark, data_dir, PERIOD, PERIOD)


def parse_defect_settlement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defect settlement month as raw ``yyyyMM`` text and as a date."""
    return _compare_raw_and_curated(
        spark, data_dir, "defect_settlement_date", "defect_settlement_date"
    )


def parse_zero_balance_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan's exit month as raw ``yyyyMM`` text and as a date."""
    column = "zero_balance_effective_date"
    return _compare_raw_and_curated(spark, data_dir, column, column)


def parse_ddlpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the due month of the last paid instalment as raw ``yyyyMM`` text and as a date."""
    return _compare_raw_and_curated(spark, data_dir, "ddlpi", "ddlpi")


def clean_net_sale_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sale proceeds, which may be a code, and the parsed amount."""
    return _compare_raw_and_curated(
        spark, data_dir, "net_sale_proceeds", "net_sale_proceeds"
    )


def delinquency_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw status and the parsed number of months delinquent."""
    return _compare_raw_and_curated(spark, data_dir, RAW_STATUS, STATUS)


def is_delinquent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw status and the derived ``is_delinquent`` flag."""
    return _compare_raw_and_curated(spark, data_dir, RAW_STATUS, "is_delinquent")


def is_prepaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit code and the derived ``is_prepaid`` flag."""
    return _compare_raw_and_curated(spark, data_dir, EXIT_CODE, "is_prepaid")


def is_defaulted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit code and the derived ``is_defaulted`` flag."""
    return _compare_raw_and_curated(spark, data_dir, EXIT_CODE, "is_defaulted")


def processing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's arrival time and processing timestamp."""
    return (
        Capture(spark, data_dir)
        .records()
        .select("record_id", "received_at", "processing_date")
    )


def reporting_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reporting period and the derived year partition value."""
    return _compare_raw_and_curated(spark, data_dir, PERIOD, "reporting_year")


def reporting_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reporting period and the derived month partition value."""
    return _compare_raw_and_curated(spark, data_dir, PERIOD, "reporting_month")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the href and position of each anchor on the crawled pages.

    Duplicate links are kept; anchor markup inside comments and scripts is ignored.
    """
    pages = Capture(spark, data_dir).table("index_pages")
    return links.extract_links(pages.select("page_id", "html"))


def select_download_links(
    spark: SparkSession, data_dir: str, portal: Portal = PORTAL
) -> DataFrame:
    """Return the links to performance archives, with their download URLs and landing paths.

    A link is selected if its href contains the portal's marker.
    """
    pages = Capture(spark, data_dir).table("index_pages")
    return links.filter_download_links(pages.select("page_id", "html"), portal)


def index_link_changes(
    spark: SparkSession, data_dir: str, portal: Portal = PORTAL
) -> DataFrame:
    """Return the archive links added to or removed from each page since its previous crawl.

    One row per crawl and changed URL, used to find releases to fetch or removals to investigate.
    """
    return links.detect_link_changes(
        Capture(spark, data_dir).table("index_pages"), portal
    )


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in all archives, including nested zips, with size and checksum.

    A corrupt or unsafe archive produces one row marked ``failed`` and does not affect the others.
    """
    members_df = archives.expand_archives(
        Capture(spark, data_dir).table("feed_archives")
    )
    return members_df.select("archive_id", "pos", "member", "n_bytes", "md5", "failed")


def landing_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing path of every download (null ``pos``) and of each of its members."""
    downloads_df = Capture(spark, data_dir).table("feed_archives")
    archive_names_df = downloads_df.select(
        "archive_id", paths.last_path_segment("url").alias("member")
    )
    members_df = archives.expand_archives(downloads_df).filter(~col("failed"))
    return members_df.unionByName(archive_names_df, allowMissingColumns=True).select(
        "archive_id",
        "pos",
        paths.landing_path(TEXT_SOURCE, "member").alias("landing_path"),
    )


def dataset_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target dataset and line count of each feed file."""
    capture = Capture(spark, data_dir)
    line_counts_df = (
        capture.table("feed_lines").groupBy("file_id").agg(count("*").alias("n_lines"))
    )
    return (
        capture.table("feed_files")
        .select(
            "file_id", "file_path", paths.dataset_name("file_path").alias("dataset")
        )
        .join(line_counts_df, "file_id", "left")
        .fillna({"n_lines": 0})
    )
