"""Exact decimal arithmetic for the feed's floating-point monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

MONEY = "decimal(20,2)"


def cents(amount: Column | str) -> Column:
    """Round to the nearest cent (half away from zero) as a decimal, for order-independent sums."""
    return (col(amount) if isinstance(amount, str) else amount).try_cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts already rounded to cents, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY)
