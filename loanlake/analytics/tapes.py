"""Point-in-time loan tapes for backtesting without look-ahead bias."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from loanlake.functions.dates import months_elapsed
from loanlake.layout import BALANCE, EXIT_CODE, LOAN_ID, STATUS
from loanlake.operators.histories import keyed_records, latest_first_order
from loanlake.operators.latest import deduplicate_by_key


def loan_tape_as_of(curated_df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return each loan's latest record among those received before each cutoff date.

    Records are first deduplicated per loan between consecutive cutoffs. Only the latest record in
    each interval is exploded to later cutoffs, so adding cutoffs does not multiply the full input.
    """
    cutoff_dates = sorted(set(cutoffs))
    received_date = col("received_at").cast("date")
    next_cutoff = coalesce(
        *(when(received_date < cutoff, lit(cutoff)) for cutoff in cutoff_dates)
    )
    known_df = (
        keyed_records(curated_df)
        .filter(received_date < cutoff_dates[-1])
        .withColumn("known_by", next_cutoff)
    )
    candidates_df = (
        deduplicate_by_key(known_df, [LOAN_ID, "known_by"], latest_first_order())
        .withColumn("cutoff", explode(lit(cutoff_dates)))
        .filter(col("cutoff") >= col("known_by"))
    )
    return deduplicate_by_key(
        candidates_df, [LOAN_ID, "cutoff"], latest_first_order()
    ).select(
        "cutoff",
        LOAN_ID,
        "record_id",
        "month",
        BALANCE,
        STATUS,
        EXIT_CODE,
        months_elapsed("month", "cutoff").alias("months_stale"),
    )
