"""Monthly portfolio metrics: size, payment states and balance flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    grouping_id,
    lit,
    sequence,
    when,
    year,
    zeroifnull,
)

from loanlake.functions.money import MONEY, cents, money_sum
from loanlake.functions.states import EXIT_STATES, flag_counts
from loanlake.functions.tallies import lower_quantile, share_of_group_total
from loanlake.layout import BALANCE, EXIT_CODE, LOAN_ID, RATE
from loanlake.operators.histories import lead_one_month, lag_one_month
from loanlake.workspace import materialize

# The feed's sentinel value for an unknown loan-to-value ratio.
UNKNOWN_LTV = 999

NEW_LOAN_AGES = (0, 3)
_RATE_GAP_BUCKET_BP = 50


def is_active() -> Column:
    """Return whether the loan has no exit code and a positive balance."""
    return col(EXIT_CODE).isNull() & (col(BALANCE) > 0)


def portfolio_by_month(months: DataFrame) -> DataFrame:
    """Aggregate active loans by month: count, balance, delinquent share and weighted averages."""

    def balance_weighted_avg(col_name: str) -> Column:
        weight = when(col(col_name).isNotNull(), col(BALANCE))
        return F.sum(col(col_name) * col(BALANCE)) / F.sum(weight)

    return (
        months.filter(is_active())
        .groupBy("month")
        .agg(
            count("*").alias("n_active"),
            F.sum(BALANCE).alias("upb"),
            (count_if("is_delinquent") / count("*")).alias("delinquent_share"),
            balance_weighted_avg(RATE).alias("avg_rate"),
            balance_weighted_avg("loan_age").alias("avg_age"),
            balance_weighted_avg("remaining_months_to_legal_maturity").alias(
                "avg_remaining"
            ),
        )
    )


def delinquency_buckets(months: DataFrame) -> DataFrame:
    """Aggregate loan count and balance by month and state, with each state's share of loans."""
    return (
        months.groupBy("month", "state")
        .agg(count("*").alias("n_loans"), F.sum(zeroifnull(BALANCE)).alias("upb"))
        .withColumn("share", share_of_group_total("n_loans", "month"))
    )


def previous_open_state() -> Column:
    """Return the loan's state in the previous calendar month, or null if that is an exit state."""
    return lag_one_month(when(~col("state").isin(*EXIT_STATES), col("state")))


def roll_rates(months: DataFrame) -> DataFrame:
    """Compute month-to-month state transition counts and probabilities by year."""
    transitions = months.select(
        year("month").alias("year"),
        previous_open_state().alias("from_state"),
        col("state").alias("to_state"),
        zeroifnull(lag_one_month(BALANCE)).alias("from_upb"),
    )
    return (
        transitions.filter(col("from_state").isNotNull())
        .groupBy("year", "from_state", "to_state")
        .agg(count("*").alias("n_moves"), F.sum("from_upb").alias("from_upb"))
        .withColumn(
            "probability", share_of_group_total("n_moves", "year", "from_state")
        )
    )


def exit_speeds(months: DataFrame) -> DataFrame:
    """Compute monthly and annualised prepayment and default rates, weighted by opening balance."""
    weight = col("weight")

    def weighted_rate(flag_col: str) -> Column:
        return F.sum(when(col(flag_col), weight).otherwise(0.0)) / F.sum(weight)

    rates = {
        "prepay_rate": weighted_rate("is_prepaid"),
        "default_rate": weighted_rate("is_defaulted"),
    }
    return (
        months.withColumn("weight", lag_one_month(when(is_active(), col(BALANCE))))
        .filter(weight.isNotNull())
        .groupBy("month")
        .agg(
            count("*").alias("n_exposed"),
            F.sum(weight).alias("start_upb"),
            *(value.alias(name) for name, value in rates.items()),
        )
        .withColumns({f"annual_{name}": 1 - (1 - col(name)) ** 12 for name in rates})
    )


def balance_roll_forward(months: DataFrame) -> DataFrame:
    """Reconcile each calendar month's opening balance to its closing balance, exact to the cent.

    ``other_out`` covers loans that were sold or stopped reporting. It is the residual opening
    balance after subtracting continuing, prepaid and defaulted loans.
    """
    open_upb = when(col(EXIT_CODE).isNull(), col(BALANCE))
    current_upb = col("now")
    previous_upb = col("then")
    flows = {
        "added": when(previous_upb.isNull(), current_upb),
        "paid_down": previous_upb - current_upb,
        "prepaid": when(col("is_prepaid"), previous_upb),
        "defaulted": when(col("is_defaulted"), previous_upb),
        "closing": current_upb,
    }
    monthly_flows = (
        months.withColumns(
            {"now": cents(open_upb), "then": cents(lag_one_month(open_upb))}
        )
        .groupBy("month")
        .agg(*(money_sum(amount).alias(name) for name, amount in flows.items()))
    )
    monthly_flows = materialize(monthly_flows, "flows")

    month_range = sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    calendar = monthly_flows.agg(month_range.alias("span")).select(
        explode("span").alias("month")
    )
    opening_balances = monthly_flows.select(
        add_months("month", 1).alias("month"), col("closing").alias("opening")
    )
    reconciled = sum(map(col, ("paid_down", "prepaid", "defaulted", "closing")))
    return (
        calendar.join(opening_balances, "month", "left")
        .join(monthly_flows, "month", "left")
        .withColumns({name: zeroifnull(name) for name in ("opening", *flows)})
        .withColumn(
            "other_out", (col("opening") + col("added") - reconciled).cast(MONEY)
        )
        .select(
            "month",
            "opening",
            "added",
            "paid_down",
            "prepaid",
            "defaulted",
            "other_out",
            "closing",
        )
    )


def prepayment_by_rate_gap(months: DataFrame) -> DataFrame:
    """Aggregate next-month prepayments by the gap between a loan's rate and the year's market rate.

    The market rate is the lower median rate of new loans. Loan months are counted by year and rate
    in a single pass, and both medians and gaps are derived from those counts.
    """
    prepaid_next = lead_one_month(col("is_prepaid").eqNullSafe(True))
    rate_counts = (
        months.withColumn("outcome", when(col(EXIT_CODE).isNull(), prepaid_next))
        .filter(col(RATE).isNotNull())
        .groupBy(
            year("month").alias("year"),
            col(RATE).try_cast("decimal(18,3)").alias("rate"),
        )
        .agg(
            count_if(col("loan_age").between(*NEW_LOAN_AGES)).alias("n_new"),
            count("outcome").alias("n_observed"),
            count_if("outcome").alias("n_prepaid"),
        )
    )
    gap = (col("rate") - col("market_rate")) * 100
    return (
        rate_counts.transform(
            lower_quantile, "market_rate", 50, "rate", "n_new", ["year"]
        )
        .filter(gap.isNotNull() & (col("n_observed") > 0))
        .groupBy(
            (floor(gap / _RATE_GAP_BUCKET_BP) * _RATE_GAP_BUCKET_BP)
            .cast("bigint")
            .alias("gap_bp")
        )
        .agg(
            F.sum("n_observed").alias("n_observed"),
            F.sum("n_prepaid").alias("n_prepaid"),
        )
        .withColumn("prepay_rate", col("n_prepaid") / col("n_observed"))
    )


def ltv_band() -> Column:
    ltv = col("estimated_ltv")
    return (
        when(ltv.isNull() | (ltv == UNKNOWN_LTV), "unknown")
        .when(ltv <= 60, "low")
        .when(ltv <= 80, "medium")
        .when(ltv <= 100, "high")
        .otherwise("underwater")
    )


def performance_cube(months: DataFrame) -> DataFrame:
    """Build a cube of loan-month, exact distinct loan and flag counts by vintage, year and LTV band.

    ``level`` is the grouping ID: 4, 2 and 1 mark a rolled-up vintage, year and band respectively.
    Pre-aggregating per loan reduces the cube's input to about a tenth of the rows.
    """
    dimensions = ["file_name", "reporting_year", "ltv_band"]
    per_loan = (
        months.withColumn("ltv_band", ltv_band())
        .groupBy(LOAN_ID, *dimensions)
        .agg(count("*").alias("n_months"), *flag_counts())
    )
    flags = ["n_delinquent", "n_prepaid", "n_defaulted"]
    # A cube over empty input has no rows, so add an all-zero row, kept only in the grand total.
    zeros = months.sparkSession.range(1).select(
        *(lit(0).alias(n) for n in ("n_months", *flags))
    )
    return (
        per_loan.unionByName(zeros, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            count_distinct(LOAN_ID).alias("n_loans"),
            *(F.sum(name).alias(name) for name in ("n_months", *flags)),
        )
        .filter((col("n_months") > 0) | (col("level") == 2 ** len(dimensions) - 1))
        .select("level", *dimensions, "n_months", "n_loans", *flags)
    )
