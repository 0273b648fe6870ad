"""Credit risk models for serious delinquency, prepayment and loss severity.

Each model has a feature set and a function that builds examples from loan histories. Labels are
forward-looking; to avoid leakage, features only use data up to and including the example's month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    last,
    lit,
    log,
    log1p,
    nullif,
    when,
    zeroifnull,
)

from loanlake.analytics.delinquency import PLAN_CODES, MONTHS_PER_YEAR
from loanlake.analytics.lifetimes import (
    MODIFIED_EARLIER,
    MODIFIED_NOW,
    get_latest_terms,
)
from loanlake.analytics.losses import EXPOSURE, ACTUAL_LOSS
from loanlake.analytics.portfolio import NEW_LOAN_AGES, UNKNOWN_LTV
from loanlake.functions.dates import months_elapsed
from loanlake.functions.states import DELINQUENT_STATES, SERIOUS_STATES
from loanlake.layout import BALANCE, EXIT_CODE, LOAN_ID, RATE, STATUS
from loanlake.models.training import (
    EventClassifier,
    FractionRegressor,
    is_test,
    clip,
    with_recent_mean,
)
from loanlake.operators.histories import (
    LOAN_MONTH_KEYS,
    prior_months_window,
    first_defaults,
    history,
    lead_one_month,
)
from loanlake.operators.loan_rules import DEFAULT_CODES
from loanlake.workspace import materialize

_AT_RISK_STATES = ("current", "late1", "late2")


def _known_ltv() -> Column:
    return nullif(col("estimated_ltv"), lit(UNKNOWN_LTV))


def _forward_fill(value: Column | str) -> Column:
    return last(value, ignorenulls=True).over(history())


def _log_balance(column_name: str) -> Column:
    return log(clip(column_name, 10_000, 2_000_000, missing=200_000))


def delinquency_examples(months: DataFrame, terms: DataFrame) -> DataFrame:
    """Build examples from loan months that are at most two payments past due.

    The label indicates whether the loan becomes seriously delinquent within twelve months. It is
    null if the outcome is censored: no event or exit is observed and the twelfth month is missing.
    """
    state = col("state")
    month_no = col("month_no")
    next_year = history().rangeBetween(1, MONTHS_PER_YEAR)
    outcome = when(state.isin(*SERIOUS_STATES), True).when(
        col(EXIT_CODE).isNotNull(), False
    )
    has_full_horizon = F.max(month_no).over(next_year) == month_no + MONTHS_PER_YEAR
    delinquent_month = when(state.isin(*DELINQUENT_STATES), month_no)
    observations = months.select(
        *LOAN_MONTH_KEYS,
        is_test(),
        coalesce(F.max(outcome).over(next_year), when(has_full_horizon, False)).alias(
            "label"
        ),
        state,
        RATE,
        "loan_age",
        _forward_fill(_known_ltv()).alias("ltv"),
        count(delinquent_month).over(prior_months_window()).alias("times_behind"),
        (month_no - F.max(delinquent_month).over(prior_months_window())).alias(
            "since_behind"
        ),
        col("modification_flag").isin(MODIFIED_NOW, MODIFIED_EARLIER).alias("modified"),
        col("borrower_assistance_status_code").isin(*PLAN_CODES).alias("assisted"),
    )
    borrowers = get_latest_terms(terms).select(
        LOAN_ID, "credit_score", "first_time_buyer"
    )
    examples = observations.filter(state.isin(*_AT_RISK_STATES)).join(
        borrowers, LOAN_ID, "left"
    )
    examples = materialize(examples, "delinquency_examples")
    return with_recent_mean(
        examples, "market_late_share", (state != "current").cast("int")
    )


def _delinquency_features() -> dict[str, Column]:
    is_current = col("state") == "current"
    scaled_score = (clip("credit_score", 300, 850, missing=720) - 720) / 100
    return {
        "is_late1": col("state") == "late1",
        "is_late2": col("state") == "late2",
        "score": scaled_score,
        "score_while_current": when(is_current, scaled_score).otherwise(0),
        "has_no_score": col("credit_score").isNull(),
        "is_first_time_buyer": col("first_time_buyer").eqNullSafe(True),
        "leverage": clip("ltv", 0, 200, missing=70),
        "rate": clip(RATE, 0, 20, missing=5),
        "log_age": log1p(clip("loan_age", 0, 480)),
        "log_times_behind": log1p("times_behind"),
        "recently_behind": zeroifnull(exp(-col("since_behind") / 6)),
        "is_modified": col("modified").eqNullSafe(True),
        "is_assisted": col("assisted").eqNullSafe(True),
        "market_stress": log(clip("market_late_share", 0.005, 0.5)),
    }


def prepayment_examples(months: DataFrame) -> DataFrame:
    """Build examples from active loan months, labelled with next-month prepayment if reported."""
    examples = months.select(
        *LOAN_MONTH_KEYS,
        is_test(),
        lead_one_month(col("is_prepaid").eqNullSafe(True)).alias("label"),
        "state",
        "loan_age",
        RATE,
        BALANCE,
        EXIT_CODE,
    )
    active_months = examples.filter(col(EXIT_CODE).isNull()).drop(EXIT_CODE)
    is_new_loan = col("loan_age").between(*NEW_LOAN_AGES) & col(RATE).between(0, 20)
    new_loan_rate = when(is_new_loan, col(RATE))
    return with_recent_mean(
        materialize(active_months, "prepayment_examples"), "market_rate", new_loan_rate
    )


def _prepayment_features() -> dict[str, Column]:
    """Return prepayment features, with a piecewise linear rate gap to fit its S-curve response."""
    rate_gap = col(RATE) - col("market_rate")
    state = col("state")
    return {
        "gap_far_below": clip(rate_gap, -4, -1),
        "gap_below": clip(rate_gap, -1, 0),
        "gap_above": clip(rate_gap, 0, 1.5),
        "gap_far_above": clip(rate_gap, 1.5, 4),
        "seasoning": log1p(clip("loan_age", 0, 12, missing=12)),
        "log_balance": _log_balance(BALANCE),
        "is_late": state.isin("late1", "late2"),
        "is_serious": state.isin(*SERIOUS_STATES),
    }


def severity_examples(months: DataFrame) -> DataFrame:
    """Build examples from defaults with positive exposure, labelled with severity once settled.

    Fields only known at settlement, such as proceeds or costs, are excluded to avoid leakage.
    """
    filled_columns = {
        "ltv": _forward_fill(_known_ltv()),
        "last_rate": _forward_fill(RATE),
        "last_status": _forward_fill(STATUS),
    }
    defaults = first_defaults(months.withColumns(filled_columns)).filter(
        col(EXPOSURE) > 0
    )
    examples = defaults.select(
        *LOAN_MONTH_KEYS,
        is_test(),
        (-col(ACTUAL_LOSS) / col(EXPOSURE)).alias("label"),
        coalesce(months_elapsed("ddlpi", "month"), "last_status").alias(
            "months_unpaid"
        ),
        "ltv",
        "last_rate",
        "loan_age",
        EXPOSURE,
        EXIT_CODE,
    )
    return materialize(examples, "severity_examples")


def _severity_features() -> dict[str, Column]:
    months_unpaid = clip("months_unpaid", 0, 60, missing=9)
    rate = clip("last_rate", 0, 20, missing=5)
    return {
        "leverage": clip("ltv", 0, 200, missing=70),
        "has_no_ltv": col("ltv").isNull(),
        "time_unpaid": months_unpaid,
        "rate": rate,
        "rate_by_time_unpaid": rate * months_unpaid,
        "log_balance": _log_balance(EXPOSURE),
        "log_age": log1p(clip("loan_age", 0, 480, missing=36)),
        **{f"is_code_{code}": col(EXIT_CODE) == code for code in DEFAULT_CODES[1:]},
    }


DELINQUENCY_MODEL = EventClassifier(_delinquency_features)
PREPAYMENT_MODEL = EventClassifier(_prepayment_features)
SEVERITY_MODEL = FractionRegressor(_severity_features)
