"""Strict loading: lines that fail schema validation are quarantined instead of coerced."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from loanlake.frames import named
from loanlake.functions.parsing import parse_month
from loanlake.layout import LOAN_ID, PERIOD
from loanlake.plans.load import curate_for_load
from loanlake.profiles import SourceProfile
from loanlake.sinks.parquet import write_partitioned
from loanlake.sources.delimited import (
    count_fields,
    is_non_blank,
    is_number,
    split_fields,
    build_cast_exprs,
)
from loanlake.sources.parquet import read_with_schema
from loanlake.workspace import staged

ACCEPTED = "accepted"


def validate_lines(lines: DataFrame, profile: SourceProfile) -> DataFrame:
    """Parse non-blank lines into the schema's columns and add a ``verdict`` column.

    ``verdict`` is the first failed check out of ``header``, ``field_count``, ``no_loan``,
    ``bad_month`` and ``bad_number``, or ``accepted`` if all checks pass.
    """
    fields = col("fields")
    n_fields = count_fields(col("line_text"), profile.separator)
    has_invalid_number = lit(False)
    for numeric_field in filter(is_number, profile.schema):
        has_invalid_number |= (
            fields[numeric_field.name].isNotNull() & named(numeric_field.name).isNull()
        )
    validation_status = (
        when(fields[LOAN_ID] == LOAN_ID, "header")
        .when(n_fields != len(profile.schema), "field_count")
        .when(fields[LOAN_ID].isNull(), "no_loan")
        .when(parse_month(fields[PERIOD]).isNull(), "bad_month")
        .when(has_invalid_number, "bad_number")
        .otherwise(ACCEPTED)
    )
    return (
        lines.filter(is_non_blank("line_text"))
        .withColumn(
            "fields", split_fields("line_text", profile.schema, profile.separator)
        )
        .selectExpr("*", *build_cast_exprs("fields", profile.schema))
        .withColumn("verdict", validation_status)
        .drop("fields")
    )


def load_with_quarantine(
    lines: DataFrame,
    profile: SourceProfile,
    dataset_path: str,
    quarantine_path: str,
    run_time: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append curated valid lines to ``dataset_path`` and invalid lines to ``quarantine_path``.

    Returns both outputs as read back from storage. Input columns other than ``line_text``,
    including ``file_id``, are written to both outputs to preserve lineage.
    """
    spark = lines.sparkSession
    lineage_cols = [name for name in lines.columns if name != "line_text"]
    is_valid = col("verdict") == ACCEPTED
    validated_df = validate_lines(lines, profile)
    validated_df = validated_df.withColumn(
        "line_text", when(~is_valid, col("line_text"))
    )
    with staged(validated_df, "verdicts") as validated_df:
        valid_df = validated_df.filter(is_valid).select(
            *lineage_cols, *profile.schema.names
        )
        valid_df = curate_for_load(valid_df, profile, run_time, "file_id")
        invalid_df = validated_df.filter(~is_valid).select(
            *lineage_cols, "verdict", "line_text"
        )
        write_partitioned(valid_df, dataset_path, mode="append")
        invalid_df.write.mode("append").parquet(quarantine_path)
    return read_with_schema(spark, dataset_path, valid_df.schema), read_with_schema(
        spark, quarantine_path, invalid_df.schema
    )
