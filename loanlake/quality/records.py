"""Checks for duplicates, restatements, gaps and inconsistencies in loan histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from loanlake.functions.dates import is_late_arrival, months_elapsed
from loanlake.functions.money import MONEY, cents, money_sum
from loanlake.functions.parsing import parse_month
from loanlake.layout import BALANCE, EXIT_CODE, FEED_COLUMNS, LOAN_ID, PERIOD
from loanlake.operators.histories import (
    LOAN_MONTH_KEYS,
    after_exit,
    history,
    keyed_records,
)
from loanlake.operators.latest import arrival_sort_key
from loanlake.workspace import materialize

_BALANCE_COMPONENTS = ("current_deferred_upb", "interest_bearing_upb")
_EXPENSE_COMPONENTS = (
    "legal_costs",
    "maintenance_and_preservation_costs",
    "taxes_and_insurance",
    "miscellaneous_expenses",
)


def find_duplicate_loan_months(raw: DataFrame) -> DataFrame:
    """Return duplicate loan months with their row, record and distinct version counts.

    Duplicates are first found using just the key columns, so only their rows are fully compared.
    """
    keyed = raw.withColumn("month", parse_month(col(PERIOD)))
    duplicate_keys = (
        keyed.groupBy(*LOAN_MONTH_KEYS).count().filter(col("count") > 1).drop("count")
    )
    duplicates = keyed.join(
        materialize(duplicate_keys.dropna(), "repeated"), LOAN_MONTH_KEYS, "left_semi"
    )
    stats = duplicates.groupBy(*LOAN_MONTH_KEYS).agg(
        count("*").alias("n_rows"),
        count_distinct("record_id").alias("n_records"),
        F.max(arrival_sort_key())["record_id"].alias("latest_record_id"),
    )
    versions = duplicates.select("month", *FEED_COLUMNS).distinct()
    version_counts = versions.groupBy(*LOAN_MONTH_KEYS).agg(
        count("*").alias("n_versions")
    )
    count_columns = ["n_rows", "n_records", "n_versions"]
    return stats.join(version_counts, LOAN_MONTH_KEYS).select(
        *LOAN_MONTH_KEYS, *count_columns, "latest_record_id"
    )


def reporting_gaps(curated: DataFrame) -> DataFrame:
    """Return each range of calendar months missing between a loan's reported months."""
    months = col("months")
    # collect_set is bounded by the number of calendar months and is partially aggregated map-side.
    month_pairs = (
        keyed_records(curated)
        .groupBy(LOAN_ID)
        .agg(sort_array(collect_set("month")).alias("months"))
        .withColumn("following", F.slice(months, 2, size(months)))
        .select(
            LOAN_ID, inline(arrays_zip("months", "following")).alias("before", "after")
        )
    )
    return month_pairs.select(
        LOAN_ID,
        add_months("before", 1).alias("gap_start"),
        add_months("after", -1).alias("gap_end"),
        (months_elapsed("before", "after") - 1).alias("n_missing"),
    ).filter(col("n_missing") > 0)


def history_checks(months: DataFrame) -> DataFrame:
    """Return one row per loan month and failed consistency check. Checks with a null input pass."""

    def diff_from_previous(name: str) -> Column:
        return col(name).cast("bigint") - lag(name).over(history())

    balance, deferred, interest_bearing = map(col, (BALANCE, *_BALANCE_COMPONENTS))
    # Rounding to cents is slow, so short-circuit the common case with a cheap comparison.
    is_split = (deferred != 0) | (interest_bearing != balance)
    checks = {
        "after_exit": after_exit(),
        "exit_with_balance": when(col(EXIT_CODE).isNotNull(), cents(balance) != 0),
        "negative_balance": when(balance < 0, cents(balance) < 0),
        "balance_split": when(
            is_split, cents(balance) != cents(deferred) + cents(interest_bearing)
        ),
        "expense_sum": cents("expenses") != sum(map(cents, _EXPENSE_COMPONENTS)),
        "age_step": diff_from_previous("loan_age") != diff_from_previous("month_no"),
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    return (
        months.select(*LOAN_MONTH_KEYS, failed_checks.alias("failed"), "record_id")
        .select(*LOAN_MONTH_KEYS, explode("failed").alias("check_name"), "record_id")
        .filter(col("check_name").isNotNull())
    )


def compute_restatement_impact(curated: DataFrame) -> DataFrame:
    """Compare monthly metrics computed from the first and the latest record of each loan month."""
    record = struct("received_at", "record_id", "is_delinquent", BALANCE)
    first, last = col("first"), col("last")
    return (
        keyed_records(curated)
        .select(*LOAN_MONTH_KEYS, record.alias("record"))
        .groupBy(*LOAN_MONTH_KEYS)
        .agg(F.min("record").alias("first"), F.max("record").alias("last"))
        .groupBy("month")
        .agg(
            count("*").alias("n_loans"),
            count_if(is_late_arrival("month", first["received_at"])).alias("n_late"),
            count_if(first["record_id"] != last["record_id"]).alias("n_restated"),
            count_if(first["is_delinquent"]).alias("first_delinquent"),
            count_if(last["is_delinquent"]).alias("last_delinquent"),
            money_sum(cents(first[BALANCE])).alias("first_upb"),
            money_sum(cents(last[BALANCE])).alias("last_upb"),
        )
        .withColumn("upb_change", (col("last_upb") - col("first_upb")).cast(MONEY))
    )


def quarter_coverage(curated: DataFrame, years: range, name_format: str) -> DataFrame:
    """Summarize each expected quarterly file and count the months missing within its date range.

    ``name_format`` formats a year and quarter as a file name, e.g. ``loans_%dQ%d.parquet``.
    """
    expected_files = (
        curated.sparkSession.range(years.start, years.stop, numPartitions=1)
        .select(col("id").cast("int").alias("year"))
        .withColumn("quarter", explode(lit([1, 2, 3, 4])))
        .withColumn("file_name", format_string(name_format, "year", "quarter"))
    )
    file_stats = curated.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count_distinct(LOAN_ID).alias("n_loans"),
        F.min(PERIOD).alias("first_month"),
        F.max(PERIOD).alias("last_month"),
        count_distinct(PERIOD).alias("n_months"),
    )
    n_missing = months_elapsed("first_month", "last_month") + 1 - col("n_months")
    return (
        expected_files.join(file_stats, "file_name", "left")
        .withColumn("n_missing_months", n_missing.cast("int"))
        .fillna(0)
        .drop("file_name", "n_months")
    )
