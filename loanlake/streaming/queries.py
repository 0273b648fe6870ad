"""Named queries that replay a capture through each streaming job, with restarts between batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlake.capture import RUN_TIME, TEXT_SOURCE, Capture
from loanlake.layout import BALANCE, LOAN_ID, PERIOD, RATE, STATUS
from loanlake.operators.loan_rules import RULE_INPUTS, curate
from loanlake.sinks.warehouse import CatalogTable
from loanlake.streaming.base import StreamJob
from loanlake.streaming.files import ArchiveLander, FeedLoader, LoadLatency
from loanlake.streaming.records import (
    ArrivalMonitor,
    DelinquencyAlerts,
    LatestLoanState,
    LiveMonthlyTotals,
    RecordDeduplicator,
)
from loanlake.streaming.replay import replay, split_by_time
from loanlake.workspace import new_scratch_location

# Raw columns required by the curation rules and the monitoring jobs.
_MONITORED_COLUMNS = (
    "record_id",
    "file_name",
    "received_at",
    LOAN_ID,
    BALANCE,
    RATE,
    *RULE_INPUTS,
)


def _replay_records(
    job: StreamJob, data_dir: str, columns: Sequence[str] = _MONITORED_COLUMNS
) -> DataFrame:
    """Replay raw records through the standard curation rules into a job and return its output."""
    batches = split_by_time(
        Capture(job.spark, data_dir).raw_records().select(*columns), "received_at"
    )
    replay(lambda raw_df: job.start(curate(raw_df, RUN_TIME)), batches)
    return job.read()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records into a table, deduplicating by ``record_id``."""
    job = RecordDeduplicator(
        spark, new_scratch_location(spark, "repeats"), CatalogTable.scratch(spark)
    )
    return _replay_records(job, data_dir, columns=["*"]).select(
        "record_id", "received_at", LOAN_ID, col(PERIOD).alias("month"), BALANCE, STATUS
    )


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and invalid-month records per file and arrival week.

    This surfaces stalled sources and format changes long before the monthly reports do.
    """
    return _replay_records(
        ArrivalMonitor(spark, new_scratch_location(spark, "arrivals")), data_dir
    )


def stream_latest_loan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records into a table that holds the latest record for each loan.

    A late-arriving record for an older month can move ``first_month`` earlier, but never replaces
    the latest record.
    """
    return _replay_records(
        LatestLoanState(spark, new_scratch_location(spark, "latest")), data_dir
    )


def stream_monthly_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records into monthly counts of total, delinquent, prepaid and defaulted loans.

    A restatement retracts the previous record's contribution, no matter how late it arrives.
    """
    totals_df = _replay_records(
        LiveMonthlyTotals(spark, new_scratch_location(spark, "totals")), data_dir
    )
    return totals_df.select(
        "month", "n_loans", "n_delinquent", "n_prepaid", "n_defaulted"
    )


def stream_delinquency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records and log an alert whenever a loan becomes seriously delinquent.

    A loan does not alert again until it has first dropped below three months delinquent.
    """
    return _replay_records(
        DelinquencyAlerts(spark, new_scratch_location(spark, "alerts")), data_dir
    )


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch an input directory and load each feed file exactly once into Parquet and the table.

    Return the table's rows with their ``file_id``.
    """
    capture = Capture(spark, data_dir)
    input_dir = new_scratch_location(spark, "inbox")
    profile = capture.profile(TEXT_SOURCE)
    table = CatalogTable.scratch(spark)
    job = FeedLoader(
        spark, new_scratch_location(spark, "loader"), profile, table, RUN_TIME
    )
    lines_df = capture.table("feed_lines").select("file_id", "line_text")
    for files_df in split_by_time(capture.table("feed_files"), "delivered_at"):
        batch_lines_df = lines_df.join(files_df, "file_id", "left_semi")
        batch_lines_df.write.mode("append").partitionBy("file_id").text(input_dir)
        job.start(job.watch(input_dir)).awaitTermination()
    loaded_df = job.read()
    return loaded_df.select("file_id", *loaded_df.drop("file_id").columns)


def stream_archives_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archives to the landing zone in download order and return the newly added files.

    On a name collision, the file from the earliest download is kept.
    """
    capture = Capture(spark, data_dir)
    zone = capture.restore_landing_zone()
    job = ArchiveLander(zone, new_scratch_location(spark, "lander"), TEXT_SOURCE)
    replay(job.start, split_by_time(capture.table("feed_archives"), "fetched_at"))
    new_files_df = (
        job.read().filter(col("status") == "new").select("landing_path", "archive_id")
    )
    return new_files_df.join(zone.fingerprints(new_files_df), "landing_path")


def stream_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load latency per landed text file, flagging files not loaded within 24 hours."""
    capture = Capture(spark, data_dir)
    job = LoadLatency(spark, new_scratch_location(spark, "latency"))
    replay(
        partial(job.start, source=TEXT_SOURCE),
        split_by_time(capture.table("landed_files").drop("file_bytes"), "landed_at"),
        split_by_time(capture.table("load_ledger"), "logged_at"),
    )
    return job.read()
