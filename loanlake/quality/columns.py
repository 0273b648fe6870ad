"""Profile raw feed columns and audit the values that lenient parsing converts to null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from loanlake.functions.parsing import parse_amount, parse_month, parse_whole_number
from loanlake.layout import FEED_COLUMNS, RAW_STATUS, TEXT_COLUMNS
from loanlake.operators.loan_rules import MONTH_COLUMNS

# Documented sentinel codes in otherwise numeric feed columns.
_KNOWN_CODES = {"net_sale_proceeds": ("U", "C"), RAW_STATUS: ("RA",)}

_CONVERSIONS = {
    **dict.fromkeys(MONTH_COLUMNS, parse_month),
    "net_sale_proceeds": parse_amount,
    RAW_STATUS: parse_whole_number,
}


def _unpivot_values(
    df: DataFrame, values: Mapping[str, Column], *id_columns: str
) -> DataFrame:
    """Unpivot to ``column_name`` and ``raw_value``, with one row per non-null string value."""
    wide_df = df.select(
        *id_columns, *(value.alias(name) for name, value in values.items())
    )
    long_df = wide_df.unpivot(
        list(id_columns), list(values), "column_name", "raw_value"
    )
    return long_df.filter(col("raw_value").isNotNull())


def _profile_column_group(
    raw_df: DataFrame, columns: list[str], *aggregations: Column
) -> DataFrame:
    """Compute per-file counts and ``aggregations`` over ``value`` for columns of the same type."""
    return (
        raw_df.select(
            "file_name", posexplode(array(*columns)).alias("column_no", "value")
        )
        .filter(col("value").isNotNull())
        .groupBy("file_name", "column_no", "value")
        .count()
        .groupBy("file_name", "column_no")
        .agg(
            F.sum("count").alias("n_filled"),
            count("*").alias("n_distinct"),
            *aggregations,
        )
        .withColumn("column_name", lit(columns)[col("column_no")])
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count, min/max and max length per file and feed column.

    All statistics are derived from value counts. String and numeric columns are profiled
    separately, so each feed column is read once and shuffled in its native type.
    """
    columns = list(FEED_COLUMNS)
    numeric_value = col("value").cast("double")
    string_stats = _profile_column_group(
        raw_df, list(TEXT_COLUMNS), F.max(length("value")).alias("max_length")
    )
    numeric_stats = _profile_column_group(
        raw_df,
        [name for name in columns if name not in TEXT_COLUMNS],
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )
    column_stats = string_stats.unionByName(numeric_stats, allowMissingColumns=True)
    file_columns_df = (
        raw_df.groupBy("file_name")
        .agg(count("*").alias("n_rows"))
        .withColumn("column_name", explode(lit(columns)))
    )
    return file_columns_df.join(
        column_stats, ["file_name", "column_name"], "left"
    ).select(
        "file_name",
        "column_name",
        "n_rows",
        (col("n_rows") - zeroifnull("n_filled")).alias("n_null"),
        zeroifnull("n_distinct").alias("n_distinct"),
        "min_number",
        "max_number",
        "max_length",
    )


def audit_nullified_values(raw_df: DataFrame) -> DataFrame:
    """Report the raw values that the standard rules convert to null, and where they occur.

    ``is_known_code`` flags documented codes that are nullified intentionally.
    """
    nullified_values = {
        name: when(convert(col(name)).isNull(), col(name))
        for name, convert in _CONVERSIONS.items()
    }
    is_known_code = lit(False)
    for name, codes in _KNOWN_CODES.items():
        is_known_code |= (col("column_name") == name) & col("raw_value").isin(*codes)
    return (
        _unpivot_values(raw_df, nullified_values, "file_name", "record_id")
        .groupBy("column_name", "raw_value")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("file_name").alias("n_files"),
            F.min("record_id").alias("first_record_id"),
        )
        .withColumn("is_known_code", is_known_code)
    )
