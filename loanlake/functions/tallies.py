"""Window functions for group shares and exact quantiles, intended for pre-aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def share_of_group_total(amount: str, *group: str) -> Column:
    """Return each row's ``amount`` as a fraction of its group's total."""
    return col(amount) / F.sum(amount).over(Window.partitionBy(*group))


def lower_quantile(
    tally: DataFrame,
    name: str,
    percent: int,
    value: str,
    count: str,
    group: Sequence[str],
) -> DataFrame:
    """Add each group's smallest value whose cumulative count reaches ``percent`` of the total.

    ``tally`` has one row per group and value. The result is null for groups with no positive count.
    """
    window = Window.partitionBy(*group)
    meets_threshold = (
        F.sum(count).over(window.orderBy(value)) * 100
        >= F.sum(count).over(window) * percent
    )
    candidates_df = tally.withColumn(
        name, when(meets_threshold & (col(count) > 0), col(value))
    )
    return candidates_df.withColumn(name, F.min(name).over(window))
