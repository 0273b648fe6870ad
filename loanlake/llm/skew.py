"""Skew mitigation: salted joins for hot keys and round-robin partitioning for expensive groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from loanlake.frames import make_unique_column_name
from loanlake.llm.scratch import materialise
from loanlake.tasks import get_parallelism

MIN_ROWS_PER_SALT = 32


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
    *,
    row_counts: str | None = None,
    measure_table: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key, salting the hottest keys.

    The number of salted keys is capped at the cluster's parallelism. This bounds the size of the
    single broadcast, and any other key has at most an average task's share of rows. Salts come from
    a hash of ``salt_by``, so they are deterministic across task retries. Keys must not be null.

    ``row_counts`` names a column of ``lookup`` with precomputed row counts per key. When it is set,
    ``lookup`` must contain every key with more than ``MIN_ROWS_PER_SALT`` rows.
    ``measure_table`` materialises the salted lookup first so that Spark knows its size. If it is
    below the broadcast threshold, this avoids shuffling wide rows in ``df``.
    """
    keys, parallelism = list(keys), get_parallelism(df.sparkSession)
    salt_col = make_unique_column_name([*df.columns, *lookup.columns], "salt")
    if row_counts:
        key_counts = lookup.select(*keys, col(row_counts).alias(salt_col))
    else:
        key_counts = df.groupBy(*keys).agg(count("*").alias(salt_col))
    hot_keys = (
        key_counts.filter(col(salt_col) > MIN_ROWS_PER_SALT)
        .orderBy(desc(salt_col), *keys)
        .limit(parallelism)
        .withColumn(
            salt_col, least(ceil(col(salt_col) / MIN_ROWS_PER_SALT), lit(parallelism))
        )
    )

    def add_salt(input_df: DataFrame, salt_expr: Column) -> DataFrame:
        return input_df.join(broadcast(hot_keys), keys, "left").withColumn(
            salt_col, salt_expr
        )

    n_salts = coalesce(col(salt_col), lit(1))
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    if measure_table:
        salted_lookup = materialise(salted_lookup, "salted_table")
    salted_df = add_salt(df, pmod(xxhash64(salt_by), n_salts))
    return salted_df.join(salted_lookup, [*keys, salt_col], how).drop(salt_col)


def group_round_robin(df: DataFrame, group_id_col: str) -> GroupedData:
    """Group rows by a sequential id and assign the groups to partitions round-robin.

    Hash partitioning would give some tasks several groups and others none. The grouped data has an
    extra partition id column.
    """
    parallelism = get_parallelism(df.sparkSession)
    partition_col = make_unique_column_name(df.columns, "task")
    assigned = df.withColumn(
        partition_col, pmod(group_id_col, lit(parallelism)).cast("int")
    )
    return assigned.repartitionById(parallelism, partition_col).groupBy(
        partition_col, group_id_col
    )
