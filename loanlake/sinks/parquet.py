"""Write partitioned Parquet with few files per partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from loanlake.layout import MONTH_PARTITION_COLUMNS
from loanlake.session import isolate_appends

MODES = ("overwrite", "append")


def validate_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"Unknown write mode {mode!r}; use one of {MODES}")
    return mode


def write_partitioned(
    df: DataFrame,
    location: str,
    partition_columns: Sequence[str] = MONTH_PARTITION_COLUMNS,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` partitioned by the given columns; null values get their own partition.

    ``overwrite`` replaces the entire target, including partitions absent from ``df``, regardless
    of the session's partition overwrite mode.
    """
    if validate_mode(mode) == "append":
        isolate_appends(df.sparkSession)
    writer = build_rebalanced_writer(df, partition_columns).mode(mode)
    writer.option("partitionOverwriteMode", "static").parquet(location)


def overwrite_partitions(
    df: DataFrame, location: str, partition_columns: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df``, committing once all are written."""
    writer = build_rebalanced_writer(df, partition_columns).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(location)


def build_rebalanced_writer(
    df: DataFrame, partition_columns: Sequence[str]
) -> DataFrameWriter:
    """Return a partitioned writer, rebalanced to keep each task from writing to every partition.

    Unlike a plain repartition, rebalancing lets Spark split a large partition across many tasks.
    """
    return df.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
