"""Tests for sinks, load jobs, job restarts and output maintenance."""

import io
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, explode, lit, month

from loanlake.layout import LOAN_ID
from loanlake.plans import maintenance
from loanlake.plans.incremental import CurrentRecords, MonthlyTotals, StateHistory
from loanlake.plans.quarantine import validate_lines
from loanlake.profiles import ProfileError
from loanlake.sinks.keyed import KeyedTable
from loanlake.sinks.parquet import write_partitioned
from loanlake.sinks.quarters import parse_quarter_layout
from loanlake.sinks.warehouse import CatalogTable, build_table_from_config
from loanlake.sources.feeds import Deliveries
from loanlake.sources.parquet import read_monthly
from loanlake.workspace import generate_unique_name
from tests.builders import (
    PROFILE,
    RUN_TIME,
    make_curated_df,
    read_files,
    make_df,
    line,
    record,
    text,
)
from tests.support import assert_same_rows, collect_rows, session_settings

JANUARY = line("A", "202001")
FEBRUARY = line("A", "202002")
NO_MONTH = line("A", "n/a")


def count_by_dataset_month(df):
    return Counter(collect_rows(df.select("dataset", "reporting_month")))


def list_parquet_files(directory):
    return {path for path in read_files(directory) if path.endswith(".parquet")}


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_partitioned(
            make_curated_df(spark, record(1, "A", "202001")), str(tmp_path)
        )
        write_partitioned(make_curated_df(spark, record(2, "A", None)), str(tmp_path))
    stored_df = read_monthly(spark, str(tmp_path)).select("record_id", "reporting_year")
    assert (collect_rows(stored_df), stored_df.dtypes[1][1]) == ([(2, None)], "int")
    with pytest.raises(ValueError, match="mode"):
        write_partitioned(stored_df, str(tmp_path), ["reporting_year"], mode="ignore")


def test_merge_schema_reads_existing_and_appended_files(spark, tmp_path):
    write_partitioned(make_curated_df(spark, record(1, "A", "202001")), str(tmp_path))
    initial_files = list_parquet_files(tmp_path)
    evolved_df = make_curated_df(spark, record(2, "A", "202001")).withColumn(
        "extra", lit(True)
    )
    write_partitioned(evolved_df, str(tmp_path), mode="append")
    stored_df = read_monthly(spark, str(tmp_path), merge_schema=True)
    assert_same_rows(
        collect_rows(stored_df.select("record_id", "extra")), [(1, None), (2, True)]
    )
    assert initial_files < list_parquet_files(tmp_path)


def test_catalog_table_supports_schema_evolution(spark):
    table = CatalogTable.scratch(spark)
    table.write(make_df(spark, "a int, b int", (1, 2)))
    table.write(make_df(spark, "c string, A int", ("x", 3)))
    assert_same_rows(collect_rows(table.read()), [(1, 2, None), (3, None, "x")])
    table.write(make_df(spark, "d int", (4,)), mode="overwrite")
    assert collect_rows(table.read()) == [(4,)]


def test_table_missing_from_catalog_preserves_existing_rows(spark, tmp_path):
    append_options, stream_options = (
        {"path": f"{tmp_path}/it's {kind}"} for kind in ("plain", "batched")
    )
    for batch_id in range(2):
        df = spark.range(batch_id, batch_id + 1)
        append_table = CatalogTable(
            spark, generate_unique_name("plain"), options=append_options
        )
        append_table.write(df)
        stream_table = CatalogTable(
            spark, generate_unique_name("batched"), options=stream_options
        )
        stream_table.create_for_batches(df.schema)
        stream_table.write_batch(df, batch_id)
    assert sorted(collect_rows(append_table.read())) == [(0,), (1,)]
    assert sorted(collect_rows(stream_table.read())) == [(0, 0), (1, 1)]


def test_connector_writes_staged_rows_and_clears_staging(spark, tmp_path):
    destination = {"format": "json", "options": {"path": tmp_path / "out"}}
    table = build_table_from_config(spark, {**destination, "staging": f"{tmp_path}/in"})
    assert not table.exists()
    for _ in range(2):
        table.write(spark.range(2))
    assert_same_rows(collect_rows(table.read()), [(0,), (1,)] * 2)
    assert not list((tmp_path / "in").iterdir())


def test_file_based_table_merges_schemas_across_appends(spark, tmp_path):
    table = build_table_from_config(
        spark, {"format": "parquet", "options": {"path": tmp_path}}
    )
    table.write(make_df(spark, "a int", (1,)))
    table.write(make_df(spark, "b int", (2,)))
    assert_same_rows(
        collect_rows(table.read().select("a", "b")), [(1, None), (None, 2)]
    )


def test_output_pattern_is_parsed_into_root_and_partition_columns():
    profile = replace(
        PROFILE, output_pattern="s3a://lake/x/quarter={quarter}/year={year}/"
    )
    assert parse_quarter_layout(profile) == ("s3a://lake/x", ["quarter", "year"])
    with pytest.raises(ProfileError):
        parse_quarter_layout(
            replace(PROFILE, output_pattern="{year}/quarter={quarter}")
        )


def replace_datasets(spark, store, n_datasets, months):
    datasets_df = spark.range(n_datasets).select(
        concat(lit("d"), "id").alias("dataset")
    )
    partition_columns = {
        "reporting_year": lit(2020),
        "reporting_month": explode(months),
    }
    store.replace(
        datasets_df.withColumns({"value": lit(1), **partition_columns}), datasets_df
    )


NONDETERMINISTIC_RULES = {"loaded_at": "current_timestamp()", "lot": "uuid()"}


def test_validate_lines_reports_first_failed_check(spark):
    # The malformed lines are synthetic test data.
    expected = {
        JANUARY: "accepted",
        line('"A|B"', "202001", upb=" 1e2 ", interest_bearing_upb='"1"'): "accepted",
        f'"{LOAN_ID}"|x': "header",
        JANUARY + "|": "field_count",
        "|bad": "field_count",
        line('""', "bad"): "no_loan",
        line("A", "202013", upb="x"): "bad_month",
        line("A", "202001", loan_age=" 1"): "bad_number",
        line("A", "202001", interest_bearing_upb=" "): "bad_number",
    }
    validated_df = validate_lines(
        make_df(spark, "line_text string", *zip([*expected, "", "  "])), PROFILE
    )
    assert dict(collect_rows(validated_df.select("line_text", "verdict"))) == expected


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    current = CurrentRecords(spark, str(tmp_path))
    initial_df = make_curated_df(
        spark, record(5, "A", "202001"), record(6, "A", "202002", upb=1.0)
    )
    current.merge(0, initial_df)
    january_files = list_parquet_files(
        tmp_path / "records/reporting_year=2020/reporting_month=1"
    )

    updates_df = make_curated_df(
        spark, record(1, "A", "202001"), record(7, "A", "202002"), record(8, None, "")
    )
    for _ in range(2):
        current.merge(1, updates_df)
    stored_df = current.table.read(initial_df.schema).select(
        "record_id", "current_actual_upb"
    )
    assert_same_rows(collect_rows(stored_df), [(5, None), (7, None)])
    assert (
        list_parquet_files(tmp_path / "records/reporting_year=2020/reporting_month=1")
        == january_files
    )
    assert collect_rows(
        current.rejects.read(initial_df.schema).select("record_id")
    ) == [(8,)]


def test_upsert_into_thousands_of_partitions_prunes_unaffected_ones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"], ["week"])
    table.upsert(make_df(spark, "key bigint, week bigint", (1, 1), (2, 2)))
    updates_df = spark.range(0, 12_000, 2).selectExpr("id AS key", "id AS week")
    assert collect_rows(table.folders_of(updates_df)) == [(2, 2)]


def test_monthly_totals_retract_restated_records_idempotently(spark, tmp_path):
    totals = MonthlyTotals(spark, str(tmp_path))
    batches = [
        [
            record(5, "A", "202001", upb=10.0, status="1"),
            record(6, "A", "202002", upb=9.0),
        ],
        [
            record(7, "A", "202001", upb=20.0, status="0"),
            record(8, "B", "202001", upb=0.125),
        ],
        [],
        [record(1, "A", "202001", upb=99.0, status="1")],
    ]
    for batch_id in (0, 0, 1, 1, 2, 3):
        totals.merge(batch_id, make_curated_df(spark, *batches[batch_id]))
    assert_same_rows(
        collect_rows(
            totals.read().select(
                "month", "n_loans", "n_delinquent", "upb", "last_batch"
            )
        ),
        [
            (date(2020, 1, 1), 2, 0, Decimal("20.13"), 1),
            (date(2020, 2, 1), 1, 0, Decimal(9), 0),
        ],
    )


def test_late_arriving_records_split_and_merge_versions(spark, tmp_path):
    history = StateHistory(spark, str(tmp_path))

    def get_validity_intervals():
        intervals_df = history.read().select(
            month("valid_from"), month("valid_to"), "n_months"
        )
        return sorted(collect_rows(intervals_df))

    history.merge(
        0, make_curated_df(spark, record(1, "A", "202001"), record(2, "A", "202003"))
    )
    assert get_validity_intervals() == [(1, None, 2)]
    history.merge(1, make_curated_df(spark, record(3, "A", "202002", status="1")))
    assert get_validity_intervals() == [(1, 2, 1), (2, 3, 1), (3, None, 1)]
    history.compact()
    history.merge(2, make_curated_df(spark, record(4, "A", "202002")))
    assert get_validity_intervals() == [(1, None, 3)]
    history.merge(3, make_curated_df(spark, record(5, "B", "202007")))
    changes_df = spark.read.parquet(f"{tmp_path}/versions/changes/batch_id=3")
    assert collect_rows(changes_df.select(LOAN_ID)) == [("B",)]
    history.compact()
    assert get_validity_intervals() == [(1, None, 3), (7, None, 1)]


def test_table_can_be_deduplicated_again_after_append(spark, tmp_path):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    table = CatalogTable.scratch(spark)
    rows = [(None, late), (None, early), (1, late)]
    df = make_df(spark, "a int, processing_date timestamp_ntz", *rows)
    for n_writes in (1, 2):
        table.write(df)
        maintenance.deduplicate_table(table, f"{tmp_path}/{n_writes}")
        assert_same_rows(
            collect_rows(table.read()),
            [(None, early, 2 * n_writes), (1, late, n_writes)],
        )


def test_failed_deduplication_preserves_all_rows(spark, tmp_path, monkeypatch):
    table = CatalogTable.scratch(spark)
    table.write(
        make_df(
            spark, "a int, processing_date timestamp_ntz", (1, RUN_TIME), (2, RUN_TIME)
        )
    )
    deduplicate = maintenance.collapse_copies
    monkeypatch.setattr(
        maintenance, "collapse_copies", lambda df: deduplicate(df).filter("a = 1")
    )
    with pytest.raises(maintenance.RowCountMismatch):
        maintenance.deduplicate_table(table, f"{tmp_path}/repaired")
    assert_same_rows(collect_rows(table.read()), [(1, RUN_TIME), (2, RUN_TIME)])


def test_compaction_splits_only_large_partitions(spark, tmp_path):
    rows = [(2020, 1, "same")] * 400 + [(2020, 2, "x")] * 100 + [(None, None, "y")] * 30
    df = make_df(spark, "reporting_year int, reporting_month int, value string", *rows)
    df.repartition(9).write.parquet(f"{tmp_path}/small")
    source_df = spark.read.parquet(f"{tmp_path}/small")
    compacted_df = maintenance.compact_files(
        source_df, f"{tmp_path}/all", rows_per_file=100
    )
    assert_same_rows(collect_rows(compacted_df), rows)
    n_files = Counter(
        path.split("/")[1] for path in list_parquet_files(tmp_path / "all")
    )
    assert n_files.pop("reporting_month=1") > 1 and list(n_files.values()) == [1, 1]


def test_merge_sizes_shuffle_by_incoming_and_existing_rows(
    spark, tmp_path, tiny_tasks, stored_plans
):
    current = CurrentRecords(spark, str(tmp_path))
    initial_df = make_curated_df(
        spark, *(record(i, f"L{i}", "202001") for i in range(1999))
    )
    current.merge(0, initial_df)
    current.merge(1, make_curated_df(spark, record(5000, "L0", "202001")))
    record_ids = collect_rows(current.table.read(initial_df.schema).select("record_id"))
    assert sorted(record_ids) == [(i,) for i in (*range(1, 1999), 5000)]
    exchanges = [node for node in stored_plans[-1].splitlines() if "Exchange" in node]
    assert exchanges and all(", 20), " in node for node in exchanges)
