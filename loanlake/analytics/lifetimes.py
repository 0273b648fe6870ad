"""Loan lifetime summaries and cohort analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    lag,
    min_by,
    product,
    sequence,
    when,
    year,
)

from loanlake.functions.dates import months_elapsed
from loanlake.functions.states import SERIOUS_DELINQUENCY_MONTHS
from loanlake.layout import BALANCE, EXIT_CODE, LOAN_ID, STATUS
from loanlake.operators.histories import truncate_at_exit
from loanlake.operators.latest import deduplicate_by_key

# The feed's flags for a modification in the current month and in a prior month.
MODIFIED_NOW, MODIFIED_EARLIER = "Y", "P"

_CREDIT_SCORE_BAND_WIDTH = 50


def loan_outcome() -> Column:
    """Aggregate a loan's months, truncated at exit, into its exit type or ``active``."""
    return (
        when(bool_or("is_prepaid"), "prepaid")
        .when(bool_or("is_defaulted"), "defaulted")
        .when(F.count(EXIT_CODE) > 0, "removed")
        .otherwise("active")
    )


def loan_lifetimes(months: DataFrame) -> DataFrame:
    """Return one row per loan: vintage, duration, outcome, worst delinquency and modification flag.

    Months reported after a loan's first exit are ignored.
    """
    is_modified = col("modification_flag").isin(MODIFIED_NOW, MODIFIED_EARLIER)
    serious_month = when(col(STATUS) >= SERIOUS_DELINQUENCY_MONTHS, col("month"))
    return (
        truncate_at_exit(months)
        .groupBy(LOAN_ID)
        .agg(
            min_by("file_name", "month").alias("file_name"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            months_elapsed(F.min("month"), F.max("month")).alias("duration"),
            F.count("*").alias("n_months"),
            min_by(BALANCE, "month").alias("first_upb"),
            loan_outcome().alias("outcome"),
            count_if("is_delinquent").alias("n_delinquent"),
            F.max(STATUS).alias("worst_status"),
            F.min(serious_month).alias("first_serious_month"),
            (count_if(is_modified) > 0).alias("ever_modified"),
        )
    )


def _outcome_counts() -> list[Column]:
    return [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in ("prepaid", "defaulted")
    ]


def vintage_curves(loans: DataFrame) -> DataFrame:
    """Compute each vintage's cumulative prepayments and defaults at every age up to its maximum."""
    vintage_window = Window.partitionBy("file_name")
    age_window = vintage_window.orderBy("duration")
    duration = col("duration")
    # Explode each row to cover the ages since the previous duration; only the last gets its events.
    counts_by_age = (
        loans.groupBy("file_name", "duration")
        .agg(F.count("*").alias("n_loans"), *_outcome_counts())
        .withColumns(
            {
                "from_age": lag(duration + 1, default=0).over(age_window),
                "n_loans": F.sum("n_loans").over(vintage_window),
                "all_prepaid": F.sum("n_prepaid").over(age_window),
                "all_defaulted": F.sum("n_defaulted").over(age_window),
            }
        )
        .withColumn("age", explode(sequence("from_age", "duration")))
    )
    is_gap_age = col("age") < duration
    counts = {
        kind: col(f"all_{kind}") - when(is_gap_age, col(f"n_{kind}")).otherwise(0)
        for kind in ("prepaid", "defaulted")
    }
    return counts_by_age.select(
        "file_name",
        "age",
        "n_loans",
        *(count.alias(f"n_{kind}") for kind, count in counts.items()),
        *(
            (count / col("n_loans")).alias(f"{kind}_share")
            for kind, count in counts.items()
        ),
    )


def survival_curves(loans: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival and Aalen-Johansen incidence per exit type, by start year.

    Loans that are still active or were sold are censored at their duration.
    """
    age_window = Window.partitionBy("start_year").orderBy("duration")
    at_risk = col("n_at_risk")
    exits = col("n_prepaid") + col("n_defaulted")

    def cumulative_incidence(count_col: str) -> Column:
        return F.sum(col("entering") * col(count_col) / at_risk).over(age_window)

    return (
        loans.groupBy(year("first_month").alias("start_year"), "duration")
        .agg(F.count("*").alias("n_loans"), *_outcome_counts())
        .withColumn(
            "n_at_risk", F.sum("n_loans").over(age_window.orderBy(desc("duration")))
        )
        .withColumn("survival", product(1 - exits / at_risk).over(age_window))
        .withColumn("entering", lag("survival", default=1.0).over(age_window))
        .select(
            "start_year",
            "duration",
            "n_at_risk",
            "n_prepaid",
            "n_defaulted",
            (col("n_loans") - exits).alias("n_censored"),
            "survival",
            cumulative_incidence("n_prepaid").alias("prepaid_incidence"),
            cumulative_incidence("n_defaulted").alias("default_incidence"),
        )
    )


def get_latest_terms(terms: DataFrame) -> DataFrame:
    """Return each loan's origination terms from the latest file that lists it."""
    priority_cols = ["terms_file_id", "servicer_name", "credit_score"]
    sort_cols = priority_cols + [
        c for c in terms.columns if c not in (LOAN_ID, *priority_cols)
    ]
    return deduplicate_by_key(terms, [LOAN_ID], [desc_nulls_last(c) for c in sort_cols])


def servicer_performance(loans: DataFrame, terms: DataFrame) -> DataFrame:
    """Aggregate outcomes by servicer and credit score band, with each band's overall default rate.

    Loans without matching terms are kept, with a null servicer and band.
    """
    band = (
        floor(col("credit_score") / _CREDIT_SCORE_BAND_WIDTH) * _CREDIT_SCORE_BAND_WIDTH
    ).try_cast("int")
    band_window = Window.partitionBy("score_band")
    band_rate = F.sum("n_defaulted").over(band_window) / F.sum("n_loans").over(
        band_window
    )
    return (
        loans.join(get_latest_terms(terms), LOAN_ID, "left")
        .groupBy("servicer_name", band.alias("score_band"))
        .agg(
            F.count("*").alias("n_loans"),
            F.count("first_serious_month").alias("n_serious"),
            *_outcome_counts(),
        )
        .withColumn("default_rate", col("n_defaulted") / col("n_loans"))
        .withColumn("band_default_rate", band_rate)
    )
