"""Delinquency metrics and loan outcomes after modification or borrower assistance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    lag,
    last,
    least,
    lit,
    lpad,
    max_by,
    month,
    repeat,
    row_number,
    translate,
    when,
)

from loanlake.analytics.lifetimes import MODIFIED_NOW
from loanlake.functions.states import DELINQUENT_STATES, EXIT_STATES, SERIOUS_STATES
from loanlake.functions.tallies import share_of_group_total
from loanlake.layout import LOAN_ID, RATE, STATUS
from loanlake.operators.histories import (
    LOAN_MONTH_KEYS,
    prior_months_window,
    history,
    filter_loans_with_event,
    lead_one_month,
)

# The feed's assistance codes for forbearance, a repayment plan and a trial period.
PLAN_CODES = ("F", "R", "T")

MONTHS_PER_YEAR = 12


def delinquency_episodes(months: DataFrame) -> DataFrame:
    """Return each loan's runs of consecutive delinquent months and the state that ended each."""
    # Gaps and islands: month number minus row number is constant within an episode.
    episode_key = col("month_no") - row_number().over(history())
    episodes = (
        months.withColumn(
            "next_state", coalesce(lead_one_month("state"), lit("no_row"))
        )
        .filter(col("state").isin(*DELINQUENT_STATES))
        .withColumn("spell", episode_key)
        .groupBy(LOAN_ID, "spell")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            count("*").cast("int").alias("n_months"),
            F.max(STATUS).alias("worst_status"),
            max_by("next_state", "month").alias("ended_by"),
        )
    )
    episode_no = row_number().over(Window.partitionBy(LOAN_ID).orderBy("spell"))
    return episodes.withColumn("spell", episode_no).withColumnRenamed(
        "spell", "episode_no"
    )


def trailing_delinquency(months: DataFrame) -> DataFrame:
    """Compute the trailing 12-month payment string and delinquency metrics for each loan month.

    The string has one character per calendar month, oldest first: the status clamped to 0-9,
    ``X`` if the status is unknown, or ``-`` if the month has no record.
    """
    trailing_window = history().rangeBetween(1 - MONTHS_PER_YEAR, 0)
    delinquent_month = when(col("is_delinquent"), col("month_no"))
    months_since_delinquent = col("month_no") - F.max(delinquent_month).over(history())
    return months.select(
        *LOAN_MONTH_KEYS,
        _decode_pay_string(F.sum(_encode_status_digit()).over(trailing_window)).alias(
            "pay_string"
        ),
        count_if("is_delinquent")
        .over(trailing_window)
        .cast("int")
        .alias("n_delinquent"),
        F.max(STATUS).over(trailing_window).alias("worst_status"),
        months_since_delinquent.alias("months_since_delinquent"),
    )


def _encode_status_digit() -> Column:
    """Encode a month's status as one of 12 hex digits, January first; 0 means no record.

    Twelve consecutive months occupy distinct positions, so a window sum packs them into one
    integer and avoids collecting an array for every row.
    """
    clamped = least(greatest(col(STATUS), lit(0)), lit(9))
    digit = when(col(STATUS).isNull(), 11).otherwise(clamped + 1).cast("bigint")
    return call_function("shiftleft", digit, 4 * (MONTHS_PER_YEAR - month("month")))


def _decode_pay_string(packed_statuses: Column) -> Column:
    """Decode packed statuses into a payment string that ends with the current row's month."""
    repeated_hex = repeat(lpad(F.hex(packed_statuses), MONTHS_PER_YEAR, "0"), 2)
    rotated_hex = repeated_hex.substr(month("month") + 1, lit(MONTHS_PER_YEAR))
    return translate(rotated_hex, "0123456789AB", "-0123456789X")


def modification_redefault(months: DataFrame) -> DataFrame:
    """Return each modification's rate change and first redefault month in the following year."""
    is_modification = col("modification_flag") == MODIFIED_NOW
    next_year_window = history().rangeBetween(1, MONTHS_PER_YEAR)
    serious_month = when(col("state").isin(*SERIOUS_STATES), col("month"))
    modified_histories = filter_loans_with_event(months, is_modification).select(
        *LOAN_MONTH_KEYS,
        "modification_flag",
        last(RATE, ignorenulls=True).over(prior_months_window()).alias("rate_before"),
        col(RATE).alias("rate_after"),
        count("*").over(next_year_window).cast("int").alias("n_followed"),
        F.min(serious_month).over(next_year_window).alias("redefault_month"),
    )
    return modified_histories.filter(is_modification).drop("modification_flag")


def assistance_outcomes(months: DataFrame) -> DataFrame:
    """Count outcomes one year after assistance starts, by plan type and disaster flag.

    The outcome is the first exit within the year, else the state 12 months later, else ``no_row``.
    """
    code = col("borrower_assistance_status_code")
    state = col("state")
    plan = col("plan_code")
    first_exit = first(when(state.isin(*EXIT_STATES), state), ignorenulls=True)
    outcome = coalesce(
        first_exit.over(history().rangeBetween(0, MONTHS_PER_YEAR)),
        first(state).over(history().rangeBetween(MONTHS_PER_YEAR, MONTHS_PER_YEAR)),
        lit("no_row"),
    )
    with_plan_code = months.withColumn("plan_code", when(code.isin(*PLAN_CODES), code))
    return (
        filter_loans_with_event(with_plan_code, plan.isNotNull())
        .select(
            plan,
            col("delinquency_due_to_disaster").eqNullSafe("Y").alias("in_disaster"),
            outcome.alias("outcome"),
            lag(plan).over(history()).alias("previous_plan"),
        )
        .filter(plan.isNotNull() & ~plan.eqNullSafe(col("previous_plan")))
        .groupBy("plan_code", "in_disaster", "outcome")
        .agg(count("*").alias("n_starts"))
        .withColumn(
            "share", share_of_group_total("n_starts", "plan_code", "in_disaster")
        )
    )
