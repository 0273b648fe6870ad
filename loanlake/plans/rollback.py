"""Roll back bad loads without rereading source files or rewriting unaffected data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from loanlake.frames import build_range_filter
from loanlake.plans.load import Outputs
from loanlake.plans.outcomes import store_outcomes
from loanlake.sources.feeds import get_latest_deliveries
from loanlake.workspace import staged


def _filter_partitions(
    df: DataFrame, partitions: DataFrame, partition_column: str
) -> DataFrame:
    """Filter rows to the given partitions, using a range predicate to enable partition pruning."""
    in_range = build_range_filter(partitions, partition_column)
    return df.filter(in_range).join(
        partitions.filter(in_range), partition_column, "left_semi"
    )


def roll_back(report: DataFrame, is_withdrawn: Column, outputs: Outputs) -> DataFrame:
    """Remove deliveries from both outputs and return the report with them marked ``withdrawn``.

    ``report`` comes from ``load_deliveries`` or the previous rollback, and the table must be
    partitioned by ``file_id``. Each dataset is restored from the table to the latest remaining
    delivery for its path. Those table rows are never modified, so a failed rollback is safe to
    retry, and rerunning a completed one is a no-op.
    """
    if getattr(outputs.table, "partitioned_by", None) != "file_id":
        raise ValueError(
            "Deliveries can be withdrawn only from a table partitioned by file_id"
        )
    is_loaded = col("status") == "loaded"
    status = when(is_loaded & is_withdrawn, "withdrawn").otherwise(col("status"))
    report = report.withColumn("status", status).drop("is_last")
    report, _ = store_outcomes(
        report, "deliveries", ["loaded", "withdrawn"], ["collision"]
    )
    withdrawn_df = report.filter(col("status") == "withdrawn")
    table_df = outputs.table.read()

    remaining_df = get_latest_deliveries(
        report.filter(is_loaded).join(withdrawn_df, "dataset", "left_semi")
    )
    with staged(remaining_df, "remaining") as remaining_df:
        restored_df = _filter_partitions(table_df, remaining_df, "file_id")
        current_df = _filter_partitions(
            outputs.datasets.read(table_df.schema), withdrawn_df, "dataset"
        )
        expected_keys, actual_keys = (
            df.select("dataset", "file_id").distinct()
            for df in (restored_df, current_df)
        )
        mismatched_keys = (
            expected_keys.union(actual_keys)
            .groupBy("dataset", "file_id")
            .count()
            .filter("count = 1")
        )
        with staged(mismatched_keys.select("dataset"), "outdated") as stale_datasets:
            if not stale_datasets.isEmpty():
                outputs.datasets.replace(
                    restored_df.join(stale_datasets, "dataset", "left_semi"),
                    stale_datasets,
                )
    outputs.table.withdraw(withdrawn_df)
    return report
