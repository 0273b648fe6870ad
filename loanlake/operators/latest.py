"""Deduplication of repeated and restated records to one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from loanlake.functions.dates import utc_literal


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key in the given order, with all its columns.

    Spark plans this pattern with a partial group limit: each map task shuffles at most one row per
    key, so even a hot key with billions of duplicates puts little load on its reducer.
    Columns that the caller does not use are still pruned at the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def arrival_sort_key() -> Column:
    """Return a key that sorts records by arrival. The highest value takes precedence."""
    return struct("received_at", "record_id")


def received_before(year: int) -> Column:
    """Return a predicate for records received before ``year``, in a form that allows pushdown."""
    return col("received_at") < utc_literal(datetime(year, 1, 1))


def latest_per_key(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the most recently received record for each key."""
    return deduplicate_by_key(records, keys, [desc("received_at"), desc("record_id")])
