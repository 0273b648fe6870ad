"""Named queries that analyse the loan histories of a capture.

Most read the loan months dataset, which holds the latest record received for each loan and month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlake.analytics import (
    delinquency,
    lifetimes,
    losses,
    portfolio,
    projections,
    sketches,
    tapes,
    yields,
)
from loanlake.capture import Capture
from loanlake.layout import TEXT_COLUMNS
from loanlake.operators.histories import first_defaults
from loanlake.workspace import materialize, new_scratch_location

_TAPE_CUTOFFS = tuple(date(year, 1, 1) for year in range(2005, 2026, 5))


def portfolio_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and composition of the active portfolio by month.

    Rate, age and remaining term are weighted by balance.
    """
    return portfolio.portfolio_by_month(Capture(spark, data_dir).loan_months())


def delinquency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan count and balance by month and payment state, with each state's share."""
    return portfolio.delinquency_buckets(Capture(spark, data_dir).loan_months())


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly payment state transition counts and probabilities by year.

    A rising probability of rolling to the next delinquency state is an early sign of credit stress.
    """
    return portfolio.roll_rates(Capture(spark, data_dir).loan_months())


def prepayment_default_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prepayment and default rates as shares of each month's opening balance.

    Annual rates are compounded from the monthly rates.
    """
    return portfolio.exit_speeds(Capture(spark, data_dir).loan_months())


def balance_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's opening balance to its closing balance, exact to the cent.

    The change is broken down into new loans, paydown, prepayments, defaults and other exits.
    """
    return portfolio.balance_roll_forward(Capture(spark, data_dir).loan_months())


def prepayment_by_rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refinancing curve: prepayments by a loan's rate spread over new loans.

    Returns one row per 50 basis point bucket.
    """
    return portfolio.prepayment_by_rate_gap(Capture(spark, data_dir).loan_months())


def performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute counts for every combination of vintage, year and loan-to-value band.

    Distinct loan counts are not additive, so each subtotal has its own row.
    """
    return portfolio.performance_cube(Capture(spark, data_dir).loan_months())


def loan_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per loan with its reporting period, worst delinquency and outcome."""
    return lifetimes.loan_lifetimes(Capture(spark, data_dir).loan_months())


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative prepayment and default rates by vintage and age.

    Aligning by age makes recent vintages comparable with older ones.
    """
    return lifetimes.vintage_curves(loan_lifetime_summary(spark, data_dir))


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan survival probability by start year and duration in months.

    Active loans are censored at their last observation to avoid bias in favour of recent cohorts.
    """
    return lifetimes.survival_curves(loan_lifetime_summary(spark, data_dir))


def servicer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each servicer's default rate with that of all loans in the same credit score band.

    Banding controls for differences in borrower credit quality between servicers.
    """
    terms = Capture(spark, data_dir).terms()
    return lifetimes.servicer_performance(loan_lifetime_summary(spark, data_dir), terms)


def loan_tape_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = _TAPE_CUTOFFS
) -> DataFrame:
    """Return each loan's latest record as of each cutoff date.

    Records received after the cutoff are excluded to avoid look-ahead bias in backtests.
    """
    return tapes.loan_tape_as_of(Capture(spark, data_dir).records(), cutoffs)


def delinquency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delinquency episode with its duration, worst status and subsequent state."""
    return delinquency.delinquency_episodes(Capture(spark, data_dir).loan_months())


def trailing_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 12-month payment string and delinquency metrics for each loan month."""
    return delinquency.trailing_delinquency(Capture(spark, data_dir).loan_months())


def modification_redefault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the interest rate before and after each modification, and any redefault.

    ``n_followed`` is the number of months observed out of the next twelve.
    """
    return delinquency.modification_redefault(Capture(spark, data_dir).loan_months())


def assistance_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loan outcomes one year after the start of each type of borrower assistance.

    Disaster-related assistance is counted separately.
    """
    return delinquency.assistance_outcomes(Capture(spark, data_dir).loan_months())


def loss_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the proceeds, recoveries, costs and losses of settled defaults by year and exit code.

    ``severity`` is the loss as a share of the defaulted balance.
    """
    return losses.loss_severity(first_defaults(Capture(spark, data_dir).loan_months()))


def top_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vintage's ten largest default losses, with their share of its total loss."""
    return losses.top_losses(first_defaults(Capture(spark, data_dir).loan_months()))


def liquidation_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and p90 months from the last payment to liquidation.

    Returns one row per year and exit code. Longer timelines increase costs and unpaid interest.
    """
    return losses.liquidation_timelines(
        first_defaults(Capture(spark, data_dir).loan_months())
    )


def state_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many of each vintage's active loans will be in each state over 36 months.

    Assumes that the transition probabilities estimated from the full history stay constant.
    """
    return projections.state_projection(Capture(spark, data_dir).loan_months())


def lifetime_exit_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each year's roll rates into lifetime probabilities for each exit type.

    Returns one row per year and starting state, making benign and stressed years comparable.
    """
    return projections.lifetime_exit_probabilities(roll_rate_matrix(spark, data_dir))


def cash_flow_projection(
    spark: SparkSession, data_dir: str, monthly_prepayment: float = 0.01
) -> DataFrame:
    """Forecast each vintage's interest and principal, month by month until maturity.

    Assumes level payments, with ``monthly_prepayment`` of the remaining balance prepaid each month.
    """
    return projections.cash_flow_projection(
        Capture(spark, data_dir).records(), monthly_prepayment
    )


def realized_loan_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prepaid or defaulted loan's internal rate of return, as a monthly factor.

    Unlike the note rate, it accounts for missed interest and default recoveries.
    """
    return yields.realized_loan_yield(Capture(spark, data_dir).loan_months())


def approx_distinct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per month, and estimate distinct loans per month, year and overall.

    Sketches are mergeable, so other periods can be estimated without rescanning the records.
    """
    monthly_sketches = sketches.build_monthly_loan_sketches(
        Capture(spark, data_dir).records()
    )
    return sketches.estimate_distinct_loans(
        materialize(monthly_sketches, "loan_sketches")
    )


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of the positive balances, per file and over all files.

    Runs in a single pass without sorting.
    """
    return sketches.estimate_balance_quantiles(Capture(spark, data_dir).raw_records())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values with a frequency of at least 0.1% in each text column.

    This detects masked loan numbers and other hot keys before they skew a join.
    """
    return sketches.find_frequent_values(
        Capture(spark, data_dir).raw_records(), TEXT_COLUMNS
    )


def sample_loan_histories(
    spark: SparkSession, data_dir: str, seed: int = 0, location: str | None = None
) -> DataFrame:
    """Write a 10% sample of each vintage's loans, with full histories, as a development dataset.

    Returns every loan with its sample flag and weight. Sampling is deterministic for a given seed.
    """
    raw = Capture(spark, data_dir).raw_records()
    sample_flags = materialize(sketches.flag_sampled_loans(raw, seed), "draw")
    sketches.get_sampled_histories(raw, sample_flags).write.parquet(
        location or new_scratch_location(spark, "sample")
    )
    return sample_flags
