"""Named queries that write a capture's records to each sink type and summarize the output."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from loanlake.capture import NEXT_RUN_TIME, RUN_TIME, TEXT_SOURCE, Capture
from loanlake.functions.states import SERIOUS_DELINQUENCY_MONTHS, flag_counts
from loanlake.layout import BALANCE, MONTH_PARTITION_COLUMNS, PERIOD, STATUS
from loanlake.operators.latest import received_before
from loanlake.operators.loan_rules import curate, build_standard_rules
from loanlake.operators.mapping import apply_mapping
from loanlake.sinks.parquet import write_partitioned
from loanlake.sinks.quarters import write_quarter_layout
from loanlake.sinks.warehouse import CatalogTable, build_table_from_config
from loanlake.sources.parquet import read_with_schema
from loanlake.sources.quarters import read_delivered_quarters
from loanlake.workspace import new_scratch_location


def _count_rows() -> Column:
    return count("*").alias("n_rows")


def _sum_upb() -> Column:
    return F.sum(BALANCE).alias("upb")


def sink_partitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records partitioned by month, overwrite with recent ones, then append the oldest.

    Returns monthly totals of the stored data. The overwrite replaces the entire target, so records
    from the intervening years are dropped.
    """
    records = Capture(spark, data_dir).records()
    location = new_scratch_location(spark, "by_month")
    write_partitioned(records, location)
    write_partitioned(records.filter(~received_before(2015)), location)
    write_partitioned(records.filter(received_before(2005)), location, mode="append")
    return (
        read_with_schema(spark, location, records.schema)
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(_count_rows(), count_distinct("record_id").alias("n_records"), _sum_upb())
    )


def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all records to a new table in each of two runs and return totals by run and file.

    The table is append-only: nothing is merged, and ``processing_date`` identifies each run.
    """
    raw = Capture(spark, data_dir).raw_records()
    table = CatalogTable.scratch(spark)
    for run_time in (RUN_TIME, NEXT_RUN_TIME):
        table.write(curate(raw, run_time))
    return (
        table.read()
        .groupBy("processing_date", "file_name")
        .agg(
            _count_rows(),
            count_if(col(PERIOD).isNull()).alias("n_null_month"),
            _sum_upb(),
        )
    )


def append_with_added_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve a dataset's schema by appending with a mapping that adds the ``is_serious`` flag.

    Existing files are not rewritten, so their rows read as null in the new column. Returns counts
    by year and flag.
    """
    raw = Capture(spark, data_dir).raw_records()
    location = new_scratch_location(spark, "by_month")
    is_old = received_before(2015)
    rules = build_standard_rules(RUN_TIME)
    write_partitioned(apply_mapping(raw.filter(is_old), rules), location)

    extended_rules = {**rules, "is_serious": col(STATUS) >= SERIOUS_DELINQUENCY_MONTHS}
    new_records = apply_mapping(raw.filter(~is_old), extended_rules)
    write_partitioned(new_records, location, mode="append")
    return (
        read_with_schema(spark, location, new_records.schema)
        .groupBy("reporting_year", "is_serious")
        .agg(_count_rows(), count_if("is_delinquent").alias("n_delinquent"))
    )


def append_to_remote_warehouse(
    spark: SparkSession, data_dir: str, destination: Mapping | None = None
) -> DataFrame:
    """Append all records via a staging directory and a connector, and return loaded totals by file.

    ``destination`` has the same structure as the ``table`` config section. By default, rows are
    written to scratch space using Spark's ORC connector.
    """
    destination = destination or {
        "format": "orc",
        "options": {"path": new_scratch_location(spark, "destination")},
        "staging": new_scratch_location(spark, "staging"),
    }
    table = build_table_from_config(spark, destination)
    table.write(Capture(spark, data_dir).records())
    return (
        table.read().groupBy("file_name").agg(_count_rows(), *flag_counts(), _sum_upb())
    )


def sink_quarter_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw quarterly files to ``year=/quarter=`` Parquet partitions and return their totals."""
    capture = Capture(spark, data_dir)
    location = new_scratch_location(spark, "by_quarter")
    profile = capture.profile(TEXT_SOURCE)
    raw = read_delivered_quarters(capture.restore_feed_files(), profile).drop(
        "file_path"
    )
    write_quarter_layout(raw, profile, location)
    stored = read_with_schema(spark, location, raw.schema)
    return stored.groupBy("year", "quarter").agg(_count_rows(), _sum_upb())
