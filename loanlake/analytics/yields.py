"""Realized yield (internal rate of return) of prepaid and defaulted loans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    last,
    lit,
    min_by,
    struct,
    when,
)

from loanlake.analytics.lifetimes import loan_outcome
from loanlake.layout import BALANCE, LOAN_ID, RATE
from loanlake.operators.histories import prior_months_window, truncate_at_exit

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-13


def _solve_discount_factors(
    price: pa.Array, total: pa.Array, flows: pa.Array
) -> pa.Array:
    """Solve for each loan's ``g`` so its cash flows, discounted by ``g ** t``, sum to its price.

    The log of the present value is convex and decreasing in ``log g``, so Newton's method
    converges from any initial guess. Iterations are vectorized across all loans in the batch.
    """
    price, total = price.to_numpy(), total.to_numpy()
    loan_idx = np.repeat(np.arange(len(flows)), flows.value_lengths().to_numpy())
    payments = flows.flatten()
    t = payments.field("t").to_numpy()
    log_cash_to_price = np.log(payments.field("cash").to_numpy()) - np.log(
        price[loan_idx]
    )
    paying_loan_idx, offsets, group_idx = np.unique(
        loan_idx, return_index=True, return_inverse=True
    )

    log_factor = np.zeros(len(paying_loan_idx))
    for _ in range(_MAX_ITERATIONS):
        exponent = log_cash_to_price - t * log_factor[group_idx]
        max_exponent = np.maximum.reduceat(exponent, offsets)
        weight = np.exp(exponent - max_exponent[group_idx])
        weight_sum = np.add.reduceat(weight, offsets)
        step = (
            (max_exponent + np.log(weight_sum))
            * weight_sum
            / np.add.reduceat(weight * t, offsets)
        )
        log_factor += step
        if np.all(np.abs(step) <= _TOLERANCE * (1 + np.abs(log_factor))):
            break
    else:
        raise ArithmeticError(
            f"The yields have not converged after {_MAX_ITERATIONS} steps"
        )

    factor = np.full(len(price), np.nan)
    factor[paying_loan_idx] = np.exp(log_factor)
    # Floating-point error must not turn a break-even loan into a gain, or the reverse.
    factor = np.where(
        total > price, np.maximum(factor, np.nextafter(1, 2)), np.minimum(factor, 1)
    )
    return pa.array(factor, from_pandas=True)


def _monthly_cash_flow() -> Column:
    """Return the cash flow for a loan month, treating null or negative amounts as zero."""

    def clip_to_zero(amount: Column) -> Column:
        return greatest(amount, lit(0.0))

    prior_balance = last(BALANCE, ignorenulls=True).over(prior_months_window())
    interest = when(col("is_delinquent"), 0.0).otherwise(
        clip_to_zero(prior_balance * col(RATE) / 1200)
    )
    payment = clip_to_zero(prior_balance - col(BALANCE)) + interest
    return when(col("is_defaulted"), clip_to_zero(col("net_sale_proceeds"))).otherwise(
        payment
    )


def realized_loan_yield(months: DataFrame) -> DataFrame:
    """Compute each prepaid or defaulted loan's monthly growth factor, priced at its first balance.

    Monthly cash flow is the balance decrease, plus interest unless the loan is delinquent. In a
    default month it is only the net sale proceeds. The factor is null for loans with no cash flows.
    """
    age = col("month_no") - F.min("month_no").over(prior_months_window())
    has_cash_flow = col("t").isNotNull() & (col("cash") > 0)
    solver_udf = arrow_udf(_solve_discount_factors, "double")
    return (
        truncate_at_exit(months.withColumns({"t": age, "cash": _monthly_cash_flow()}))
        .groupBy(LOAN_ID)
        .agg(
            loan_outcome().alias("outcome"),
            min_by(BALANCE, "month_no").alias("first_upb"),
            F.sum(when(has_cash_flow, col("cash")).otherwise(0.0)).alias("total_cash"),
            collect_list(when(has_cash_flow, struct("t", "cash"))).alias("flows"),
        )
        .where(col("outcome").isin("prepaid", "defaulted") & (col("first_upb") > 0))
        .withColumn("monthly_factor", solver_udf("first_upb", "total_cash", "flows"))
        .drop("flows")
    )
