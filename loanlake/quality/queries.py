"""Named queries that run data quality checks on a capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.capture import RUN_TIME, TEXT_SOURCE, Capture
from loanlake.operators.loan_rules import curate
from loanlake.quality import batches, columns, deliveries, identities, records


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and value length of each raw column per file.

    Returns one row per file and column, with exact counts. Start here when debugging a bad file.
    """
    return columns.profile_columns(Capture(spark, data_dir).raw_records())


def rule_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that curation converts to null, with their frequency and location.

    The rules never raise on invalid values, so new codes or date formats surface here.
    """
    return columns.audit_nullified_values(Capture(spark, data_dir).raw_records())


def duplicate_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loan months that have more than one row.

    A single version means exact duplicates; with several, metrics depend on which record is kept.
    """
    return records.find_duplicate_loan_months(Capture(spark, data_dir).raw_records())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each range of missing months between a loan's reported months.

    Month-over-month metrics, such as roll rates, exclude these loans at the gap.
    """
    return records.reporting_gaps(Capture(spark, data_dir).records())


def history_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loan months that are inconsistent internally or with the loan's earlier months.

    Returns one row per loan month and failed check, with the ``record_id`` to report upstream.
    """
    return records.history_checks(Capture(spark, data_dir).loan_months())


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's originally reported metrics with their latest values.

    The differences indicate how reliable a newly reported month is.
    """
    return records.compute_restatement_impact(Capture(spark, data_dir).records())


def quarter_coverage(
    spark: SparkSession, data_dir: str, years: range = range(1999, 2024)
) -> DataFrame:
    """Report row and loan counts, date range and missing months per expected quarterly file.

    Quarters that were never delivered are included with zero counts.
    """
    curated = Capture(spark, data_dir).records()
    return records.quarter_coverage(curated, years, "loans_%dQ%d.parquet")


def unusual_batches(
    spark: SparkSession, data_dir: str, staged: bool = False
) -> DataFrame:
    """Flag monthly batches whose size, nulls or values deviate from their file's recent batches.

    With ``staged``, check unpublished batches using the published ones as the baseline.
    """
    capture = Capture(spark, data_dir)
    if not staged:
        return batches.detect_batch_anomalies(capture.records())
    staged_records = curate(capture.table("staged_records"), RUN_TIME)
    return batches.detect_batch_anomalies(staged_records, published=capture.records())


def loan_number_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lowercase or space-padded loan numbers, which split a loan's history across keys."""
    return identities.find_loan_number_variants(Capture(spark, data_dir).raw_records())


def terms_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans in each file with missing or conflicting origination terms."""
    capture = Capture(spark, data_dir)
    return identities.compute_terms_coverage(capture.raw_records(), capture.terms())


def layout_drift(spark: SparkSession, data_dir: str, trials: bool = False) -> DataFrame:
    """Detect schema drift by comparing each delivery's field counts with the declared schema.

    With ``trials``, check the trial deliveries of a new export, which have no file paths.
    """
    capture = Capture(spark, data_dir)
    files = capture.table("feed_files")
    lines = capture.table("feed_lines")
    if trials:
        files = files.limit(0)
        lines = capture.table("trial_lines")
    return deliveries.detect_schema_drift(files, lines, capture.profile(TEXT_SOURCE))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivery of a file against the previous delivery.

    Returns one row per added, removed or changed loan month, with the columns that differ.
    """
    capture = Capture(spark, data_dir)
    return deliveries.diff_redeliveries(
        capture.table("feed_files"), capture.table("feed_lines")
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the contents of landed files against their source archives.

    The landing step assumes any file with the expected name is valid. Returns one row per path
    that is expected, present or both.
    """
    capture = Capture(spark, data_dir)
    archives = capture.table("feed_archives")
    landed_files = capture.table("landed_files")
    return deliveries.audit_landing_zone(archives, landed_files, TEXT_SOURCE)
