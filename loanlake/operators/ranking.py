"""Skew-resistant aggregates and ranks for groups of any size.

A SQL window processes each group in a single task. These operators return the same results while
keeping each group distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
)

from loanlake.frames import make_unique_column_name
from loanlake.sizing import with_join_hint
from loanlake.workspace import materialize


def with_preceding_row_count(
    df: DataFrame,
    output_col: str,
    group: Sequence[str],
    order: Sequence[str | Column],
    weight: Column | None = None,
    size: str | None = None,
) -> DataFrame:
    """Add the count, or total weight, of the rows that precede each row in its group.

    ``order`` should be unique within a group. Rows are range-partitioned into evenly sized slices.
    Each slice computes a local running total, and only the slice subtotals are combined per group.
    ``size`` optionally names an extra column for the count of the whole group.
    """
    weight = lit(1) if weight is None else weight
    slice_col, partition_id_col, subtotal_col, offset_col = (
        make_unique_column_name([*df.columns, output_col, size or ""], base_name)
        for base_name in ("_slice", "_number", "_size", "_offset")
    )
    sliced_df = df.repartitionByRange(*group, *order).withColumn(
        slice_col, struct(*group, spark_partition_id().alias(partition_id_col))
    )
    sliced_df = materialize(sliced_df, "slices")

    group_window = Window.partitionBy(*group)
    offset = F.sum(subtotal_col).over(
        group_window.orderBy(col(slice_col)[partition_id_col])
    ) - col(subtotal_col)
    size_exprs = [F.sum(subtotal_col).over(group_window).alias(size)] if size else []
    offsets_df = (
        sliced_df.groupBy(slice_col, *group)
        .agg(F.sum(weight).alias(subtotal_col))
        .select(slice_col, offset.alias(offset_col), *size_exprs)
    )
    running_window = (
        Window.partitionBy(slice_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.join(offsets_df.hint("merge"), slice_col)
        .withColumn(
            output_col, col(offset_col) + F.sum(weight).over(running_window) - weight
        )
        .drop(slice_col, offset_col)
    )


def with_group_total(
    df: DataFrame, output_col: str, aggregate: Column, group: Sequence[str]
) -> DataFrame:
    """Add ``aggregate OVER (PARTITION BY group)``."""
    group_key = struct(*group)
    return _join_lookup(df, output_col, group_key, df.groupBy(group_key).agg(aggregate))


def with_group_rank(
    df: DataFrame,
    output_col: str,
    value: Column,
    group: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``rank() OVER (PARTITION BY group ORDER BY value NULLS LAST)`` as a 64-bit integer."""
    value_col, count_col, preceding_col = (
        make_unique_column_name(group, base_name)
        for base_name in ("_value", "_ties", "_before")
    )
    counts_df = df.groupBy(*group, value.alias(value_col)).agg(
        count("*").alias(count_col)
    )
    order = desc_nulls_last(value_col) if descending else asc_nulls_last(value_col)
    ranks_df = with_preceding_row_count(
        counts_df, preceding_col, group, [order], col(count_col)
    )
    ranks_df = ranks_df.select(struct(*group, value_col), col(preceding_col) + 1)
    return _join_lookup(
        df, output_col, struct(*group, value.alias(value_col)), ranks_df
    )


def _join_lookup(
    df: DataFrame, output_col: str, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left-join a key-value lookup to ``df``. The join key is a struct, so the join is null-safe.

    The lookup is materialized so that its actual size determines whether it is broadcast. If it is
    too large, it gets its own shuffle, which adaptive query execution needs to split a hot key.
    """
    key_col, value_col = (
        make_unique_column_name([*df.columns, output_col], base_name)
        for base_name in ("_key", "_found")
    )
    lookup_df = with_join_hint(
        materialize(lookup_df.toDF(key_col, value_col), "answers")
    )
    return (
        df.join(lookup_df, join_key == col(key_col), "left")
        .withColumn(output_col, col(value_col))
        .drop(key_col, value_col)
    )
