"""Approximate aggregations using mergeable sketches, and stratified sampling of loans."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from loanlake.layout import BALANCE, LOAN_ID, MONTH_PARTITION_COLUMNS
from loanlake.operators.histories import has_valid_key
from loanlake.operators.ranking import with_preceding_row_count
from loanlake.workspace import materialize

# 2 ** 14 registers take at most 16 KiB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

_SUMMARY_SCHEMA = pa.schema(
    {"column_name": pa.string(), "raw_value": pa.string(), "estimate": pa.int64()}
)


def build_monthly_loan_sketches(curated_df: DataFrame) -> DataFrame:
    """Return each month's row count and HyperLogLog sketches of all loans and delinquent loans."""
    loan_hash = xxhash64(LOAN_ID)
    delinquent_loan_hash = when(col("is_delinquent"), loan_hash)
    return (
        curated_df.filter(has_valid_key())
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(loan_hash, _HLL_LG_CONFIG_K).alias("loans"),
            hll_sketch_agg(delinquent_loan_hash, _HLL_LG_CONFIG_K).alias(
                "delinquent_loans"
            ),
        )
    )


def estimate_distinct_loans(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct loans per month, per year and overall by merging the monthly sketches."""

    def estimate_cardinality(name: str) -> Column:
        # Union the sketch with itself so the estimate does not depend on insertion order.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(name)

    level = when(grouping_id() == 0, "month").when(grouping_id() == 1, "year")
    return (
        sketches_df.rollup(*MONTH_PARTITION_COLUMNS)
        .agg(
            level.otherwise("all").alias("level"),
            F.sum("n_rows").alias("n_rows"),
            estimate_cardinality("loans"),
            estimate_cardinality("delinquent_loans"),
        )
        .select(
            "level", *MONTH_PARTITION_COLUMNS, "n_rows", "loans", "delinquent_loans"
        )
    )


def estimate_balance_quantiles(
    raw_df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of positive balances per file and overall (null ``file_name``)."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        raw_df.filter(col(BALANCE) > 0)
        .rollup("file_name")
        .agg(
            count("*").alias("n_values"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx(BALANCE, fractions, _QUANTILE_ACCURACY).alias("balance"),
        )
        .select("file_name", "n_values", inline(arrays_zip("percentile", "balance")))
        .select("file_name", "percentile", "n_values", "balance")
    )


def _merge_counters(summaries: list[pa.Table], capacity: int) -> pa.Table:
    """Sum Misra-Gries counters, then decrement them until at most ``capacity`` remain positive."""
    merged = pa.concat_tables(summaries).group_by("values", use_threads=False)
    merged = merged.aggregate([("counts", "sum")])
    counts = merged["counts_sum"].to_numpy()
    if len(counts) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return pa.table({"values": merged["values"], "counts": counts}).filter(counts > 0)


def find_frequent_values(
    raw_df: DataFrame, columns: Sequence[str], support: float = 0.001
) -> DataFrame:
    """Find the values that make up at least ``support`` of a string column's non-null values.

    Each task keeps a Misra-Gries summary per column, so even a column of unique values shuffles
    only a few thousand counters per task. ``estimate`` never overcounts, and undercounts by at most
    a quarter of the support. Values within that margin below the threshold may also be returned.
    """
    max_error = support / 4
    capacity = math.ceil(1 / max_error)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters: dict[str, list[pa.Table]] = {}
        n_values = dict.fromkeys(columns, 0)
        for batch in batches:
            for name, column in zip(columns, batch.columns):
                values = column.drop_null().cast(pa.string())
                batch_counts = pa.Table.from_struct_array(pc.value_counts(values))
                counters[name] = [
                    _merge_counters([*counters.get(name, ()), batch_counts], capacity)
                ]
                n_values[name] += len(values)
        for name, (summary,) in counters.items():
            # Emit the column's exact non-null count in a sentinel row with a null value.
            values = summary["values"].to_pylist()
            counts = summary["counts"].to_pylist()
            arrays = [
                [name] * (len(summary) + 1),
                [None, *values],
                [n_values[name], *counts],
            ]
            yield pa.record_batch(arrays, schema=_SUMMARY_SCHEMA)

    value = col("raw_value")
    estimate = col("estimate")
    counts_df = (
        raw_df.select(*columns)
        .mapInArrow(
            summarise_partition, "column_name string, raw_value string, estimate bigint"
        )
        .groupBy("column_name", "raw_value")
        .agg(F.sum(estimate).alias("estimate"))
    )
    counts_df = materialize(counts_df, "counters")
    totals_df = counts_df.filter(value.isNull()).select(
        "column_name", estimate.alias("n_values")
    )
    return (
        counts_df.join(broadcast(totals_df), "column_name")
        .filter(
            value.isNotNull() & (estimate >= (support - max_error) * col("n_values"))
        )
        .select("column_name", "raw_value", "n_values", "estimate")
    )


def flag_sampled_loans(raw_df: DataFrame, seed: int, one_in_n: int = 10) -> DataFrame:
    """Flag exactly ``1 / one_in_n`` of each file's loans, rounded up, as ``sampled``.

    Loans are ranked by a seeded hash, so the sample does not depend on row order.
    ``weight`` scales sample aggregates back up to the full file.
    """
    loans = raw_df.filter(col(LOAN_ID).isNotNull()).groupBy("file_name", LOAN_ID)
    loans = loans.agg(count("*").alias("n_rows"))
    sort_key = xxhash64(lit(seed), "file_name", LOAN_ID)
    ranked_df = with_preceding_row_count(
        loans, "place", ["file_name"], [sort_key, LOAN_ID], size="n_loans"
    )
    n_sampled = ceil(col("n_loans") / one_in_n)
    return ranked_df.select(
        "file_name",
        LOAN_ID,
        "n_rows",
        (col("n_loans") / n_sampled).alias("weight"),
        (col("place") < n_sampled).alias("sampled"),
    )


def get_sampled_histories(raw_df: DataFrame, sample_flags_df: DataFrame) -> DataFrame:
    """Return all records for the sampled loans."""
    sampled_df = raw_df.join(
        sample_flags_df.filter("sampled"), ["file_name", LOAN_ID], "left_semi"
    )
    return sampled_df.select(raw_df.columns)
