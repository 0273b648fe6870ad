"""Build multiple reports from one materialized table of loan histories.

Run separately, each analysis shuffles the feed twice: once to deduplicate and once to group by
loan. A table bucketed by loan precomputes both steps, so a report that reads it only shuffles its
own small result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame

from loanlake.analytics import (
    delinquency,
    lifetimes,
    losses,
    portfolio,
    projections,
    yields,
)
from loanlake.layout import LOAN_ID
from loanlake.operators.histories import first_defaults, loan_months
from loanlake.quality.records import history_checks
from loanlake.sinks.warehouse import CatalogTable
from loanlake.sizing import small_tasks, estimate_task_count
from loanlake.workspace import run_concurrently

# Maps each report name to the transformations that build it from the loan months.
REPORTS: dict[str, list[Callable[[DataFrame], DataFrame]]] = {
    "portfolio_by_month": [portfolio.portfolio_by_month],
    "delinquency_buckets": [portfolio.delinquency_buckets],
    "roll_rate_matrix": [portfolio.roll_rates],
    "prepayment_default_speeds": [portfolio.exit_speeds],
    "balance_roll_forward": [portfolio.balance_roll_forward],
    "prepayment_by_rate_gap": [portfolio.prepayment_by_rate_gap],
    "performance_cube": [portfolio.performance_cube],
    "loan_lifetime_summary": [lifetimes.loan_lifetimes],
    "vintage_curves": [lifetimes.loan_lifetimes, lifetimes.vintage_curves],
    "survival_curves": [lifetimes.loan_lifetimes, lifetimes.survival_curves],
    "delinquency_episodes": [delinquency.delinquency_episodes],
    "trailing_delinquency": [delinquency.trailing_delinquency],
    "modification_redefault": [delinquency.modification_redefault],
    "assistance_outcomes": [delinquency.assistance_outcomes],
    "loss_severity": [first_defaults, losses.loss_severity],
    "top_losses": [first_defaults, losses.top_losses],
    "liquidation_timelines": [first_defaults, losses.liquidation_timelines],
    "state_projection": [projections.state_projection],
    "lifetime_exit_probabilities": [
        portfolio.roll_rates,
        projections.lifetime_exit_probabilities,
    ],
    "realized_loan_yield": [yields.realized_loan_yield],
    "history_checks": [history_checks],
}


def store_histories(
    records: DataFrame, table: CatalogTable, n_buckets: int | None = None
) -> None:
    """Overwrite a table with the ``loan_months`` of curated records, bucketed by loan.

    Each bucket maps to one file and one read task, so the default ``n_buckets`` scales with the row
    count. A single loan cannot skew its bucket because it has at most one row per month.
    """
    spark = records.sparkSession
    n_rows = records.count()
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = n_buckets or min(estimate_task_count(spark, n_rows), max_buckets)
    writer = loan_months(records).repartition(n_buckets, LOAN_ID).write
    writer = (
        writer.bucketBy(n_buckets, LOAN_ID)
        .sortBy(LOAN_ID, "month_no")
        .mode("overwrite")
    )
    with small_tasks(spark, n_rows):
        writer.format(table.format).options(**table.options).saveAsTable(table.name)


def build_report(loan_months_df: DataFrame, name: str) -> DataFrame:
    """Build the named report in ``REPORTS`` from stored or newly computed loan months."""
    return reduce(lambda df, transform: transform(df), REPORTS[name], loan_months_df)


def publish_reports(
    records: DataFrame, location: str, names: Iterable[str] = REPORTS
) -> None:
    """Stage histories in a scratch table and write each report to a new ``<location>/<name>``."""
    spark = records.sparkSession
    history_table = CatalogTable.scratch(spark, "histories")
    store_histories(records, history_table)
    loan_months_df = history_table.read()

    def write_report(name: str) -> None:
        build_report(loan_months_df, name).write.parquet(f"{location}/{name}")

    try:
        run_concurrently(spark, [partial(write_report, name) for name in names])
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": history_table.name})
