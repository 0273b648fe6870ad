"""Named queries that run end-to-end jobs on a capture in scratch storage and return the output."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    octet_length,
    when,
)

from loanlake.capture import (
    NEXT_RUN_TIME,
    PARQUET_SOURCE,
    POOL_SOURCE,
    PORTAL,
    RUN_TIME,
    TEXT_SOURCE,
    Capture,
)
from loanlake.functions.dates import utc_literal
from loanlake.functions.paths import is_feed_file
from loanlake.functions.states import flag_counts
from loanlake.layout import (
    BALANCE,
    FEED_SCHEMA,
    LOAN_ID,
    MONTH_PARTITION_COLUMNS,
    PERIOD,
)
from loanlake.operators.archives import expand_archives
from loanlake.operators.histories import LOAN_MONTH_KEYS
from loanlake.operators.latest import received_before
from loanlake.operators.links import Portal
from loanlake.operators.loan_rules import curate, build_standard_rules
from loanlake.operators.mapping import bundled_mapping
from loanlake.plans import all_sources, ledger, quarantine
from loanlake.plans.acquire import (
    acquire,
    land_archives,
    landed_files,
    plan_landing,
    preview_downloads,
    preview_landing,
)
from loanlake.plans.conform import SourceRows, conform
from loanlake.plans.incremental import CurrentRecords, MonthlyTotals, StateHistory
from loanlake.plans.ingest import Ingest
from loanlake.plans.ledger import LOADED, Ledger
from loanlake.plans.maintenance import compact_files, deduplicate_table
from loanlake.plans.reports import store_histories
from loanlake.plans.resumable import ResumableLoad
from loanlake.plans.rollback import roll_back
from loanlake.sinks.landing import as_files
from loanlake.sinks.parquet import write_partitioned
from loanlake.sinks.quarters import write_quarter_layout
from loanlake.sinks.warehouse import CatalogTable
from loanlake.sources.delimited import parse_lines, split_lines
from loanlake.sources.feeds import get_earliest_deliveries, get_latest_deliveries
from loanlake.sources.parquet import read_with_schema
from loanlake.sources.quarters import read_delivered_quarters
from loanlake.workspace import new_scratch_location, staged


def monthly_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delinquent, prepaid and defaulted records per month from the raw feed text.

    This is the minimal end-to-end pipeline: it parses and curates the latest delivery of each path,
    writes the rows partitioned by month, and aggregates the written data.
    """
    capture = Capture(spark, data_dir)
    location = new_scratch_location(spark, "by_month")
    profile = capture.profile(TEXT_SOURCE)
    deliveries = capture.restore_feed_files()
    raw_df = deliveries.only(
        get_latest_deliveries(deliveries.files).select("file_id")
    ).read(profile)
    curated_df = profile.curate(raw_df, RUN_TIME, per="file_id").drop("file_id")
    write_partitioned(curated_df, location)
    stored_df = read_with_schema(spark, location, curated_df.schema)
    return stored_df.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        count("*").alias("n_rows"), *flag_counts()
    )


def skip_landed(
    spark: SparkSession, data_dir: str, portal: Portal = PORTAL
) -> DataFrame:
    """List the archive URLs that still need to be downloaded.

    Returns one row per URL whose landing path does not exist yet, with how often and when the index
    pages linked to it.
    """
    capture = Capture(spark, data_dir)
    return preview_downloads(
        capture.table("index_pages"), capture.table("landed_files"), portal
    )


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for a dry run of landing all downloads.

    Contains one row per landing path, with the number of archive members and distinct contents that
    map to it, and one row per archive that would fail.
    """
    capture = Capture(spark, data_dir)
    members = expand_archives(capture.table("feed_archives"))
    manifest = preview_landing(members, capture.table("landed_files"), TEXT_SOURCE)
    return manifest.select(
        "archive_id", "landing_path", "status", "n_members", "n_contents"
    )


def acquire_to_landing(
    spark: SparkSession, data_dir: str, portal: Portal = PORTAL
) -> DataFrame:
    """Land the linked archives, and list each outcome with the checksum of the stored file.

    A path's status is ``new``, ``existing`` or, if it is not a usable file path, ``refused``.
    Failed archives are marked ``failed``, and links without a download are marked ``missing``.
    """
    capture = Capture(spark, data_dir)
    zone = capture.restore_landing_zone()
    manifest = acquire(
        capture.table("index_pages"), capture.table("feed_archives"), zone, portal
    )
    checksums = zone.fingerprints(landed_files(manifest))
    manifest_columns = ["url", "archive_id", "landing_path", "status"]
    joined_df = manifest.select(manifest_columns).join(
        checksums, "landing_path", "left"
    )
    return joined_df.select(*manifest_columns, "n_bytes", "md5")


def sink_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the landing zone by extracting every archive member and overwriting existing files.

    Normal landing only checks file names, so it never repairs a truncated or modified file. Returns
    each file in the zone as ``created``, ``replaced`` or ``kept``.
    """
    capture = Capture(spark, data_dir)
    zone = capture.restore_landing_zone()
    manifest = land_archives(
        capture.table("feed_archives"), zone, TEXT_SOURCE, overwrite=True
    )
    status = col("status")
    action = when(status == "new", "created").when(status == "existing", "replaced")
    return (
        zone.fingerprints()
        .join(manifest.select("landing_path", "status"), "landing_path", "left")
        .select(
            "landing_path", action.otherwise("kept").alias("action"), "n_bytes", "md5"
        )
    )


def resume_interrupted_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interruption after each archive's first file, resume, and list the landed files.

    File writes are atomic, so the landing zone itself serves as the checkpoint.
    """
    capture = Capture(spark, data_dir)
    archives = capture.table("feed_archives")
    zone = capture.restore_landing_zone()
    with as_files(archives) as files:
        with staged(
            plan_landing(expand_archives(files), zone, TEXT_SOURCE), "plan"
        ) as plan:
            zone.extract(
                files, plan.filter((col("status") == "new") & (col("pos") == 0))
            )
        land_archives(files, zone, TEXT_SOURCE)
    existing_df = capture.table("landed_files").select(
        "landing_path", lit("existing").alias("origin")
    )
    return (
        zone.fingerprints()
        .join(existing_df, "landing_path", "left")
        .fillna({"origin": "new"})
        .select("landing_path", "origin", "n_bytes", "md5")
    )


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of landed text files without a completed load.

    The attempt count, failure count and last logged state distinguish files that were never
    attempted from files that fail repeatedly.
    """
    capture = Capture(spark, data_dir)
    landed_df = capture.table("landed_files").select(
        "landing_path", octet_length("file_bytes").cast("bigint").alias("n_bytes")
    )
    return ledger.find_pending_loads(
        landed_df, capture.table("load_ledger"), TEXT_SOURCE
    )


def conform_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three sources into one table of current loan months with a common schema and units.

    Each source is deduplicated by keeping its latest line or record.
    """
    capture = Capture(spark, data_dir)
    table = CatalogTable.scratch(spark, "loan_months")

    def parse_and_curate(source: str, lines: DataFrame, group_column: str) -> DataFrame:
        profile = capture.profile(source)
        return profile.curate(
            parse_lines(lines, profile.schema, profile.separator),
            RUN_TIME,
            group_column,
        )

    feed_lines = capture.table("feed_lines")
    feed_lines = feed_lines.join(
        get_latest_deliveries(capture.table("feed_files")), "file_id"
    )
    feed_df = parse_and_curate(TEXT_SOURCE, feed_lines, "file_id")
    pool_df = parse_and_curate(POOL_SOURCE, capture.table("pool_lines"), "file_path")
    profile = capture.profile(PARQUET_SOURCE)
    parquet_df = profile.curate(capture.read_input(profile), RUN_TIME)
    feed_mapping, pool_mapping = map(
        bundled_mapping, ("shared_from_feed", "shared_from_pools")
    )
    sources = [
        SourceRows(
            TEXT_SOURCE, feed_df, feed_mapping, ["delivered_at", "file_id", "line_id"]
        ),
        SourceRows(POOL_SOURCE, pool_df, pool_mapping, ["file_path", "line_id"]),
        SourceRows(
            PARQUET_SOURCE, parquet_df, feed_mapping, ["received_at", "record_id"]
        ),
    ]
    conform(sources, table)
    return table.read()


def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each configured source into its own table.

    Returns one row per source, with its table's counts or the reason it was rejected. An invalid
    profile must not prevent the other sources from loading.
    """
    capture = Capture(spark, data_dir)
    return all_sources.load_all_sources(
        capture.table("source_profiles"),
        capture.read_input,
        lambda profile: CatalogTable.scratch(spark),
        RUN_TIME,
    )


def backfill_quarter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the quarterly files for the configured years into ``year=/quarter=`` partitions.

    Use this to backfill history in a single run. Year and quarter come from the file name, and
    quarters without a file are skipped.
    """
    capture = Capture(spark, data_dir)
    location = new_scratch_location(spark, "by_quarter")
    profile = capture.profile(TEXT_SOURCE)
    raw_df = read_delivered_quarters(capture.restore_feed_files(), profile)
    curated_df = profile.curate(raw_df, RUN_TIME, per="file_path").drop("file_path")
    write_quarter_layout(curated_df, profile, location)
    return read_with_schema(spark, location, curated_df.schema)


class _SimulatedCrash(Exception):
    """Injected failure that aborts the first run of a recovery scenario."""


class _CrashingLedger(Ledger):
    """Ledger that injects a worst-case failure: after an append, before it is marked complete."""

    def record(self, files: DataFrame, state: str, run_id: int) -> None:
        if state == LOADED and not files.isEmpty():
            raise _SimulatedCrash
        super().record(files, state, run_id)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines that match the schema, quarantine the rest, and return each validation result.

    Use this strict variant of the standard load when coercing malformed values to null would be
    misleading. Rejected lines keep their raw text so they can be corrected and resubmitted.
    """
    capture = Capture(spark, data_dir)
    accepted_df, quarantined_df = quarantine.load_with_quarantine(
        capture.table("feed_lines").select("line_id", "file_id", "line_text"),
        capture.profile(TEXT_SOURCE),
        new_scratch_location(spark, "by_month"),
        new_scratch_location(spark, "quarantine"),
        RUN_TIME,
    )
    accepted_results = accepted_df.select(
        "line_id", "file_id", lit(quarantine.ACCEPTED).alias("verdict")
    )
    return quarantined_df.unionByName(accepted_results, allowMissingColumns=True)


def upsert_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches, out of order and with one replayed, into one row per loan and month.

    The most recently received record replaces the entire row, regardless of batch order.
    """
    records = Capture(spark, data_dir).records()
    is_early = received_before(2012)
    is_late = ~received_before(2021)
    batch_filters = [is_early, ~is_early & ~is_late, is_late]
    target = CurrentRecords(spark, new_scratch_location(spark, "current"))
    for batch_id in (0, 2, 1, 2):
        target.merge(batch_id, records.filter(batch_filters[batch_id]))
    return target.table.read(records.schema)


def _merge_old_then_new(
    target: MonthlyTotals | StateHistory, records: DataFrame
) -> DataFrame:
    """Initialize the target with the records received before 2021, then merge in the rest."""
    is_old = received_before(2021)
    target.merge(0, records.filter(is_old))
    target.merge(1, records.filter(~is_old))
    return target.read()


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly totals, then incrementally refresh the months affected by later records.

    ``refreshed`` flags those months. The result matches a full recomputation from all records.
    """
    totals = MonthlyTotals(spark, new_scratch_location(spark, "totals"))
    return _merge_old_then_new(totals, Capture(spark, data_dir).records()).select(
        "month",
        "n_loans",
        "n_delinquent",
        "upb",
        (col("last_batch") > 0).alias("refreshed"),
    )


def loan_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each loan's SCD Type 2 history, then merge later records that close and split versions.

    A version is a range of months with the same status, rate and exit code. This supports
    point-in-time lookups with far fewer rows than the feed.
    """
    history = StateHistory(spark, new_scratch_location(spark, "history"))
    return _merge_old_then_new(history, Capture(spark, data_dir).records())


def store_loan_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the loan months, bucketed by loan so that analyses avoid a shuffle."""
    table = CatalogTable.scratch(spark, "histories")
    store_histories(Capture(spark, data_dir).records(), table)
    return table.read().select(
        *LOAN_MONTH_KEYS, "record_id", "file_name", "state", BALANCE
    )


def dedupe_warehouse_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every delivery as of its arrival time, then deduplicate the redelivered rows.

    Returns the deduplicated table, where ``n_copies`` is the number of rows each row replaces.
    """
    capture = Capture(spark, data_dir)
    table = CatalogTable.scratch(spark)
    lines = capture.table("feed_lines").join(capture.table("feed_files"), "file_id")
    raw_df = parse_lines(lines.select("delivered_at", "line_text"), FEED_SCHEMA)
    table.write(curate(raw_df, col("delivered_at")).drop("delivered_at"))
    deduplicate_table(table, new_scratch_location(spark, "repaired"))
    return table.read()


def consolidate_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one small dataset per landed file, compact them by month, and summarize the result.

    Compaction avoids the overhead of opening thousands of small files. Returns one row per month,
    including its file count after compaction.
    """
    landed_df = Capture(spark, data_dir).table("landed_files")
    lines = landed_df.filter(is_feed_file(TEXT_SOURCE, col("landing_path"))).select(
        "landing_path", explode(split_lines(col("file_bytes"))).alias("line_text")
    )
    curated_df = curate(parse_lines(lines, FEED_SCHEMA), RUN_TIME)
    small_files_path = new_scratch_location(spark, "by_file")
    write_partitioned(curated_df, small_files_path, ["landing_path"])
    compacted_df = compact_files(
        read_with_schema(spark, small_files_path, curated_df.schema),
        new_scratch_location(spark, "by_month"),
    )
    return compacted_df.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        count("*").alias("n_rows"),
        count_distinct("landing_path").alias("n_sources"),
        F.sum(BALANCE).alias("upb"),
        count_distinct("_metadata.file_path").alias("n_files"),
    )
