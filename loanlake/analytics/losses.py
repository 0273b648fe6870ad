"""Default losses and liquidation timelines. ``defaults`` is the output of ``first_defaults``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from loanlake.functions.dates import months_elapsed
from loanlake.functions.money import cents, money_sum
from loanlake.functions.tallies import lower_quantile
from loanlake.layout import EXIT_CODE, LOAN_ID
from loanlake.workspace import materialize

ACTUAL_LOSS = "actual_loss_calculation"
EXPOSURE = "zero_balance_removal_upb"

_COHORT_KEYS = ["reporting_year", EXIT_CODE]


def loss_severity(defaults: DataFrame) -> DataFrame:
    """Sum settled default amounts by year and exit code, and compute severity (loss / exposure)."""
    is_settled = col(ACTUAL_LOSS).isNotNull() & (col(EXPOSURE) > 0)

    def sum_settled(*amounts: Column | str) -> Column:
        return money_sum(
            when(is_settled, sum(zeroifnull(cents(amount)) for amount in amounts))
        )

    return (
        defaults.groupBy(*_COHORT_KEYS)
        .agg(
            count("*").alias("n_defaults"),
            count_if(col("net_sale_proceeds").isNull()).alias("n_unknown_proceeds"),
            count_if(is_settled).alias("n_settled"),
            sum_settled(EXPOSURE).alias("exposure"),
            sum_settled("net_sale_proceeds").alias("proceeds"),
            sum_settled("mi_recoveries", "non_mi_recoveries").alias("recoveries"),
            sum_settled(-col("expenses")).alias("costs"),
            sum_settled(-col(ACTUAL_LOSS)).alias("loss"),
        )
        .withColumn("severity", try_divide(col("loss").cast("double"), col("exposure")))
    )


def top_losses(defaults: DataFrame, per_vintage: int = 10) -> DataFrame:
    """Return the largest losses per vintage, each with its share of the vintage's total loss."""
    losses = defaults.filter(col(ACTUAL_LOSS) < 0).select(
        "file_name", LOAN_ID, "month", (-col(ACTUAL_LOSS)).alias("loss")
    )
    losses = materialize(losses, "losses")
    totals = losses.groupBy("file_name").agg(F.sum("loss").alias("total"))
    # Filtering on a standalone rank enables a map-side limit, avoiding skew from large vintages.
    rank = row_number().over(
        Window.partitionBy("file_name").orderBy(desc("loss"), LOAN_ID)
    )
    share = col("loss") / col("total")
    return (
        losses.withColumn("loss_rank", rank)
        .filter(col("loss_rank") <= per_vintage)
        .join(totals, "file_name")
        .select(
            "file_name", "loss_rank", LOAN_ID, "month", "loss", share.alias("share")
        )
    )


def liquidation_timelines(defaults: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 months from the last paid instalment to liquidation."""
    elapsed = months_elapsed("ddlpi", "zero_balance_effective_date")
    histogram = (
        defaults.withColumn("timeline", when(elapsed >= 0, elapsed))
        .groupBy(*_COHORT_KEYS, "timeline")
        .agg(
            count("*").alias("n_defaults"),
            count("timeline").alias("n_usable"),
            count("defect_settlement_date").alias("n_defects"),
        )
    )
    quantiles = {"median_months": 50, "p90_months": 90}
    for name, percent in quantiles.items():
        histogram = lower_quantile(
            histogram, name, percent, "timeline", "n_usable", _COHORT_KEYS
        )
    mean = try_divide(F.sum(col("timeline") * col("n_usable")), F.sum("n_usable"))
    return histogram.groupBy(*_COHORT_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n_defaults", "n_usable", "n_defects")),
        mean.alias("mean_months"),
        *(F.min(name).alias(name) for name in quantiles),
    )
