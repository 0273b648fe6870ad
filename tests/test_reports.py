"""Tests for reports built from stored loan histories and from tables written by load jobs."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from loanlake.capture import Capture
from loanlake.catalog import discover_queries
from loanlake.layout import BALANCE, FEED_SCHEMA
from loanlake.operators.histories import with_arrival_metadata, loan_months
from loanlake.operators.loan_rules import curate
from loanlake.plans.reports import REPORTS, build_report, store_histories
from loanlake.sinks.warehouse import CatalogTable
from loanlake.sources.delimited import parse_lines
from loanlake.sqlspec import has_statement
from tests.builders import make_curated_df, make_df, line, record
from tests.support import assert_matches_statement, assert_same_rows, collect_rows

LOAN_LEVEL_REPORTS = [
    "loan_lifetime_summary",
    "delinquency_episodes",
    "trailing_delinquency",
    "modification_redefault",
    "realized_loan_yield",
    "history_checks",
]


@pytest.fixture(scope="module")
def stored_months(spark, rough_capture):
    table = CatalogTable.scratch(spark)
    store_histories(Capture(spark, rough_capture).records(), table, n_buckets=3)
    return table.read()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_stored_histories_match_reference(
    spark, stored_months, rough_capture, name
):
    report_df = build_report(stored_months, name)
    if has_statement(name):
        assert_matches_statement(report_df, name, rough_capture)
    else:
        assert_same_rows(
            collect_rows(report_df),
            collect_rows(discover_queries()[name](spark, rough_capture)),
        )


@pytest.mark.parametrize("name", LOAN_LEVEL_REPORTS)
def test_stored_histories_are_not_shuffled(stored_months, capsys, name):
    build_report(stored_months, name).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_loan_months_deduplicates_to_latest_load(spark):
    loads_df = make_df(
        spark,
        "dataset string, loaded_at timestamp_ntz, line_text string",
        ("corrected", datetime(2025, 2, 1), line("A", "202001", upb=2)),
        ("corrected", datetime(2025, 2, 1), line("A", "202001", upb=2)),
        ("first", datetime(2025, 1, 1), line("A", "202001", upb=1)),
    )
    curated_df = curate(parse_lines(loads_df, FEED_SCHEMA), col("loaded_at"))
    loan_months_df = loan_months(with_arrival_metadata(curated_df))
    assert collect_rows(loan_months_df.select("file_name", BALANCE)) == [
        ("corrected", 2.0)
    ]


def test_bucket_count_scales_with_record_count(spark, tiny_tasks):
    table = CatalogTable.scratch(spark, "histories")
    store_histories(
        make_curated_df(spark, *(record(i, f"L{i}", "202001") for i in range(2000))),
        table,
    )
    row_counts = [
        count
        for _, count in table.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert (len(row_counts), sum(row_counts)) == (20, 2000) and max(row_counts) < 150
