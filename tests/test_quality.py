"""Tests for data quality issues absent from the sample captures. Malformed lines are synthetic."""

from datetime import datetime

from loanlake.layout import PERIOD
from loanlake.quality import queries
from loanlake.quality.batches import detect_batch_anomalies
from loanlake.quality.deliveries import (
    detect_schema_drift,
    reconcile_outputs,
    diff_redeliveries,
)
from loanlake.quality.identities import compute_terms_coverage
from tests.builders import (
    PROFILE,
    RUN_TIME,
    make_curated_df,
    make_df,
    line,
    raw_records,
    record,
)
from tests.support import assert_same_rows, collect_rows

VALID_LINE = line("A", "202001", upb=1)


def deliveries(spark, *contents):
    """Build file and line DataFrames for successive deliveries with the same path and timestamp."""
    file_rows = [(file_id, "a.txt", RUN_TIME) for file_id in range(len(contents))]
    file_lines = [
        (file_id, text) for file_id, lines in enumerate(contents) for text in lines
    ]
    line_rows = [(line_id, *row) for line_id, row in enumerate(file_lines)]
    return (
        make_df(
            spark,
            "file_id bigint, file_path string, delivered_at timestamp_ntz",
            *file_rows,
        ),
        make_df(spark, "line_id bigint, file_id bigint, line_text string", *line_rows),
    )


def test_schema_drift_is_distinguished_from_isolated_malformed_lines(spark):
    malformed = [VALID_LINE, line('"A|B"', "202001"), "short", " "]
    drifted = [f"{VALID_LINE}|new", f"{VALID_LINE}|", VALID_LINE]
    drift_df = detect_schema_drift(
        *deliveries(spark, malformed, drifted, []), PROFILE
    ).drop("file_path")
    expected = [
        (0, 3, 1, 0, 32, False),
        (1, 3, 0, 2, 33, True),
        (2, 0, 0, 0, None, False),
    ]
    assert_same_rows(collect_rows(drift_df), expected)


def test_redelivery_diff_compares_parsed_values_not_raw_text(spark):
    reformatted = line('"A"', "202001", upb="1.00")
    corrected = line("A", "202001", rate=3)
    diff_df = diff_redeliveries(
        *deliveries(
            spark,
            [VALID_LINE],
            [reformatted],
            [VALID_LINE, corrected],
            [],
            [VALID_LINE],
        )
    )
    changed_columns = ["current_actual_upb", "current_interest_rate"]
    assert_same_rows(
        collect_rows(diff_df.select("file_id", "change", "changed_columns")),
        [(2, "changed", changed_columns), (3, "removed", []), (4, "added", [])],
    )


def test_duplicate_terms_conflict_only_when_values_differ(spark):
    raw_df = raw_records(
        spark, [record(i, loan_id, None) for i, loan_id in enumerate([*"AABC", None])]
    )
    terms_rows = [
        (1, "A", "x"),
        (2, "A", "x"),
        (1, "B", "x"),
        (2, "B", None),
        (1, "D", "x"),
    ]
    terms_df = make_df(
        spark,
        "terms_file_id int, loan_sequence_number string, name string",
        *terms_rows,
    )
    expected = [("loans_2020Q1.parquet", 3, 1, 1, 2 / 3), (None, 1, 0, 0, 1.0)]
    assert_same_rows(collect_rows(compute_terms_coverage(raw_df, terms_df)), expected)


def test_staged_batch_is_scored_against_earlier_published_batches(spark):
    def make_batches(months, upb):
        timestamps = (datetime(2020, month, 9) for month in months for _ in range(30))
        return [record(0, "A", "202001", upb=upb, received_at=ts) for ts in timestamps]

    published_df = make_curated_df(
        spark, *make_batches(range(1, 7), 100.0), *make_batches(range(7, 13), 10_000.0)
    )
    staged_df = make_curated_df(
        spark, *make_batches([1, 6], 100.0), *make_batches([7], 10_000.0)
    )
    actual = (
        detect_batch_anomalies(staged_df, published=published_df)
        .orderBy("batch_month")
        .collect()
    )
    assert [row.is_unusual for row in actual] == [False, False, True]
    assert (actual[0].score, actual[2].measure, actual[2].expected) == (
        None,
        "mean_balance",
        100.0,
    )


def test_checks_flag_some_staged_batches_and_trial_deliveries(spark, data_dir):
    batches = queries.unusual_batches(spark, data_dir, staged=True).collect()
    assert 0 < sum(batch.is_unusual for batch in batches) < 0.2 * len(batches)
    trials = queries.layout_drift(spark, data_dir, trials=True).collect()
    assert {trial.has_drifted for trial in trials} == {False, True}


def test_reconciliation_scales_shuffle_partitions_with_row_count(
    spark, tiny_tasks, stored_plans
):
    def make_output_df(sink, n_rows):
        columns = [
            f"'{sink}' AS sink",
            "'a' AS dataset",
            f"date(NULL) AS {PERIOD}",
            "id",
        ]
        return spark.range(n_rows).selectExpr(*columns)

    report_df = reconcile_outputs(
        make_output_df("dataset", 1400).union(make_output_df("table", 1500))
    )
    assert collect_rows(report_df) == [("a", None, 1400, 1500, 100, "stale")]
    exchanges = [
        node for node in "".join(stored_plans).splitlines() if "Exchange" in node
    ]
    assert exchanges and all(", 30), " in node for node in exchanges)
