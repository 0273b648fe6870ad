"""Loan histories with one row per loan and month, used as the input to the analyses.

Raw records can be heavily skewed towards one loan number, such as a masked one, whereas a history
has at most one row per calendar month. Records are therefore deduplicated first, map-side, and all
per-loan windows run on the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import bool_or, col, count, desc, lag, lead, when, xxhash64

from loanlake.functions.dates import month_index
from loanlake.functions.states import payment_state
from loanlake.layout import EXIT_CODE, FEED_COLUMNS, LOAN_ID, PERIOD
from loanlake.operators.latest import deduplicate_by_key, latest_per_key

LOAN_MONTH_KEYS = [LOAN_ID, "month"]


def with_arrival_metadata(df: DataFrame) -> DataFrame:
    """Add any of the three arrival metadata columns that a warehouse table is missing.

    Text feeds have none of them. The file name defaults to the dataset, the arrival time to the
    load time, and the record id to a hash of the values, which breaks ties deterministically.
    """
    defaults = {
        "record_id": xxhash64(*FEED_COLUMNS),
        "file_name": col("dataset"),
        "received_at": col("processing_date"),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_columns)


def has_valid_key() -> Column:
    """Return whether a curated record has both a loan id and a valid month."""
    return col(LOAN_ID).isNotNull() & col(PERIOD).isNotNull()


def keyed_records(curated_df: DataFrame) -> DataFrame:
    """Filter to records with a valid key and rename the reporting period to ``month``."""
    return curated_df.filter(has_valid_key()).withColumnRenamed(PERIOD, "month")


def loan_months(curated_df: DataFrame) -> DataFrame:
    """Return the last record received for each loan and month, with ``month_no`` and ``state``."""
    latest_df = latest_per_key(
        keyed_records(curated_df).withColumn("state", payment_state()), LOAN_MONTH_KEYS
    )
    return latest_df.withColumn("month_no", month_index("month"))


def latest_first_order() -> list[Column]:
    """Return the sort order that puts a loan's latest record first: by month, then by arrival."""
    return [desc("month"), desc("received_at"), desc("record_id")]


def get_latest_records(curated_df: DataFrame) -> DataFrame:
    """Return each loan's record for its latest month, without building the full history."""
    return deduplicate_by_key(
        keyed_records(curated_df), [LOAN_ID], latest_first_order()
    )


def history() -> WindowSpec:
    """Return a per-loan window ordered by month. Its range frames count calendar months."""
    return Window.partitionBy(LOAN_ID).orderBy("month_no")


def full_history_window() -> WindowSpec:
    """Return a window over all of a loan's months, ordered to share a pass with ``history``."""
    return history().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def prior_months_window() -> WindowSpec:
    """Return a window over all of a loan's months before the current one."""
    return history().rowsBetween(Window.unboundedPreceding, -1)


def lag_one_month(value: Column | str) -> Column:
    """Return the loan's value in the previous calendar month, or null if that month is missing."""
    is_consecutive = lag("month_no").over(history()) == col("month_no") - 1
    return when(is_consecutive, lag(value).over(history()))


def lead_one_month(value: Column | str) -> Column:
    """Return the loan's value in the next calendar month, or null if that month is missing."""
    is_consecutive = lead("month_no").over(history()) == col("month_no") + 1
    return when(is_consecutive, lead(value).over(history()))


def after_exit() -> Column:
    """Return whether the loan has an exit code in an earlier month."""
    return count(EXIT_CODE).over(prior_months_window()) > 0


def truncate_at_exit(months: DataFrame) -> DataFrame:
    """Keep each loan's months up to and including its first exit."""
    return months.withColumn("_gone", after_exit()).filter(~col("_gone")).drop("_gone")


def filter_loans_with_event(months: DataFrame, event: Column) -> DataFrame:
    """Keep the full histories of loans with a rare event, as a prefilter for costlier windows."""
    flagged_df = months.withColumn(
        "_has_event", bool_or(event).over(full_history_window())
    )
    return flagged_df.filter("_has_event").drop("_has_event")


def first_defaults(months: DataFrame) -> DataFrame:
    """Return the earliest month in which each defaulted loan is reported as defaulted."""
    return deduplicate_by_key(months.filter("is_defaulted"), [LOAN_ID], ["month"])
