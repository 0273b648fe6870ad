"""Tests comparing sketches, sampling and solvers with exact or brute-force results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from loanlake.analytics import queries, sketches
from loanlake.analytics.projections import lifetime_exit_probabilities
from loanlake.functions.states import EXIT_STATES, STATES
from loanlake.layout import LOAN_ID, PERIOD
from loanlake.quality.batches import detect_batch_anomalies
from loanlake.quality.queries import unusual_batches as unusual_batches_query
from loanlake.sqlspec import build_statement
from tests.builders import make_curated_df, make_df, record
from tests.support import assert_same_rows, collect_rows, run_sql


def test_distinct_loan_estimates_are_within_five_percent(spark, any_capture):
    exact_counts = run_sql(
        any_capture,
        "SELECT reporting_year, reporting_month, count(*), count(DISTINCT loan), "
        f"count(DISTINCT loan) FILTER (is_delinquent) FROM ({build_statement('keyed_records')}) "
        "GROUP BY ROLLUP (reporting_year, reporting_month)",
    )
    actual = {
        row[1:3]: row
        for row in collect_rows(queries.approx_distinct_loans(spark, any_capture))
    }
    assert len(actual) == len(exact_counts)
    for year, month, n_rows, *counts in collect_rows(exact_counts):
        level, _, _, actual_n_rows, *estimates = actual[year, month]
        assert (level, actual_n_rows) == (
            "month" if month else "year" if year else "all",
            n_rows,
        )
        assert estimates == pytest.approx(counts, rel=0.05, abs=2)


def test_large_sketches_ignore_duplicates_and_row_order(spark):
    records_df = spark.range(100_000).select(
        col("id").cast("string").alias(LOAN_ID),
        (col("id") < 30_000).alias("is_delinquent"),
        *(lit(1).alias(name) for name in (PERIOD, "reporting_year", "reporting_month")),
    )
    estimates = {
        row[-2:]
        for df in (records_df.coalesce(1), records_df.union(records_df).repartition(5))
        for row in collect_rows(
            sketches.estimate_distinct_loans(sketches.build_monthly_loan_sketches(df))
        )
    }
    assert list(estimates) == [pytest.approx((100_000, 30_000), rel=0.05)]


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, any_capture):
    groups = run_sql(
        any_capture,
        "SELECT file_name, list(current_actual_upb) FROM loan_performance "
        "WHERE current_actual_upb > 0 GROUP BY ROLLUP (file_name)",
    )
    groups = {name: np.array(values) for name, values in collect_rows(groups)}
    actual = collect_rows(queries.approx_balance_quantiles(spark, any_capture))
    assert len(actual) == 5 * len(groups)
    for name, percentile, n_values, balance in actual:
        values = groups[name]
        assert n_values == len(values) and balance in values
        assert (values < balance).sum() <= (percentile + 0.5) / 100 * n_values + 1
        assert (values <= balance).sum() >= (percentile - 0.5) / 100 * n_values - 1


def check_frequent(actual, exact_counts):
    column_totals = Counter()
    for (column, _), count in exact_counts.items():
        column_totals[column] += count
    for column, value, n_values, estimate in actual:
        assert (
            n_values == column_totals[column]
            and exact_counts[column, value] >= 0.0005 * n_values
        )
        assert abs(estimate - exact_counts[column, value]) <= 0.0005 * n_values
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.001 * column_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}


def test_finds_all_frequent_values(spark, any_capture):
    exact_counts = run_sql(
        any_capture,
        f"SELECT column_name, raw_value, count(*) FROM ({build_statement('feed_cells')}) "
        "WHERE raw_value IS NOT NULL GROUP BY ALL",
    )
    actual = collect_rows(queries.approx_frequent_values(spark, any_capture))
    check_frequent(actual, {row[:2]: row[2] for row in collect_rows(exact_counts)})


def test_finds_value_at_frequency_threshold_in_high_cardinality_column(spark):
    value_col = when(col("id") % 1000 == 0, "").when(col("id") % 2100 == 1, "rare")
    values_df = spark.range(200_000, numPartitions=2).select(
        value_col.otherwise(col("id").cast("string")).alias("v"),
        lit(None).cast("string").alias("w"),
    )
    exact_counts = Counter(("v", value) for value, _ in collect_rows(values_df))
    check_frequent(
        collect_rows(sketches.find_frequent_values(values_df, ["v", "w"])), exact_counts
    )


def test_samples_ten_percent_of_loans_per_file_with_full_histories(
    spark, any_capture, tmp_path
):
    manifest = collect_rows(
        queries.sample_loan_histories(spark, any_capture, 7, f"{tmp_path}/sample")
    )
    records = collect_rows(
        run_sql(any_capture, f"FROM loan_performance WHERE {LOAN_ID} IS NOT NULL")
    )
    assert {row[:2]: row[2] for row in manifest} == Counter(
        (row[1], row[3]) for row in records
    )
    n_loans = Counter(row[0] for row in manifest)
    n_sampled = Counter(row[0] for row in manifest if row[4])
    assert n_sampled == {name: math.ceil(n / 10) for name, n in n_loans.items()}
    assert all(row[3] == n_loans[row[0]] / n_sampled[row[0]] for row in manifest)
    sampled_keys = {row[:2] for row in manifest if row[4]}
    written_rows = collect_rows(spark.read.parquet(f"{tmp_path}/sample"))
    assert_same_rows(
        written_rows, [row for row in records if (row[1], row[3]) in sampled_keys]
    )


def test_sample_depends_on_seed_not_row_order(spark):
    loans_df = spark.range(500).select(
        lit("f").alias("file_name"), col("id").alias(LOAN_ID)
    )

    def collect_sample(df, seed):
        return set(collect_rows(sketches.flag_sampled_loans(df, seed).where("sampled")))

    assert (
        collect_sample(loans_df, 1)
        == collect_sample(loans_df.orderBy(desc(LOAN_ID)), 1)
        != collect_sample(loans_df, 2)
    )


def test_exit_probabilities_match_markov_chain_limit(spark, any_capture):
    transitions_by_year = defaultdict(lambda: defaultdict(dict))
    roll_rates = run_sql(any_capture, build_statement("roll_rate_matrix"))
    for year, from_state, to_state, *_, probability in collect_rows(roll_rates):
        transitions_by_year[year][from_state][to_state] = probability
    expected = []
    for year, transitions in transitions_by_year.items():
        transition_matrix = [
            [transitions.get(src, {src: 1.0}).get(dst, 0.0) for dst in STATES]
            for src in STATES
        ]
        limit = dict(
            zip(STATES, np.linalg.matrix_power(transition_matrix, 2**17).tolist())
        )
        expected += [
            (year, from_state, *limit[from_state][-len(EXIT_STATES) :])
            for from_state in transitions
        ]
    assert_same_rows(
        collect_rows(queries.lifetime_exit_probabilities(spark, any_capture)), expected
    )


def test_states_in_closed_cycle_have_zero_exit_probability(spark):
    transitions = [
        ("current", "prepaid"),
        ("current", "late1"),
        ("late1", "late2"),
        ("late2", "late1"),
    ]
    rates_df = make_df(
        spark,
        "year int, from_state string, to_state string, n_moves bigint",
        *((2020, *transition, 1) for transition in transitions),
    )
    assert sorted(
        row[1:] for row in collect_rows(lifetime_exit_probabilities(rates_df))
    ) == [
        ("current", 0.5, 0.0, 0.0),
        ("late1", 0.0, 0.0, 0.0),
        ("late2", 0.0, 0.0, 0.0),
    ]


def compute_cash_flows(history):
    prev_balance = history[0]["current_actual_upb"]
    for month in history[1:]:
        balance = month["current_actual_upb"]
        rate = month["current_interest_rate"] or 0
        if month["is_defaulted"]:
            payments = [month["net_sale_proceeds"] or 0]
        else:
            payments = [0 if balance is None else prev_balance - balance]
            payments += [] if month["is_delinquent"] else [prev_balance * rate / 1200]
        yield month["month_no"] - history[0]["month_no"], sum(
            max(payment, 0.0) for payment in payments
        )
        prev_balance = prev_balance if balance is None else balance


def bisect_factor(cash_flows, price):
    low, high = -30.0, 30.0
    for _ in range(80):
        mid = (low + high) / 2
        log_present_value = np.logaddexp.reduce(
            [math.log(amount) - t * mid for t, amount in cash_flows if amount]
        )
        low, high = (mid, high) if log_present_value > math.log(price) else (low, mid)
    return math.exp(low)


def test_yields_match_bisection(spark, any_capture):
    histories, expected = defaultdict(list), []
    ordered_sql = build_statement("months_until_exit") + " ORDER BY month"
    for month in run_sql(any_capture, ordered_sql).to_pylist():
        histories[month["loan"]].append(month)
    for loan, history in histories.items():
        price, outcome = history[0]["current_actual_upb"] or 0, history[-1]["state"]
        if price > 0 and outcome in ("prepaid", "defaulted"):
            cash_flows = list(compute_cash_flows(history))
            total = float(sum(amount for _, amount in cash_flows))
            factor = bisect_factor(cash_flows, price) if total else None
            expected.append((loan, outcome, price, total, factor))
    actual = collect_rows(queries.realized_loan_yield(spark, any_capture))
    assert_same_rows(actual, expected)
    assert all(
        (factor > 1) == (total > price) for *_, price, total, factor in actual if total
    )


def test_flags_only_anomalous_batches(spark):
    """Inject three synthetic anomalies: a truncated file, an all-null column and a unit change."""
    rng, records = random.Random(0), []
    for month in range(1, 13):
        for loan in range(100 if month == 6 else 400 - 3 * month):
            values = {
                "received_at": datetime(2020, month, 9),
                "upb": rng.uniform(1e5, 3e5) * (100 if month == 10 else 1),
                "rate": (
                    None if month == 8 or rng.random() < 0.01 else rng.uniform(3, 5)
                ),
                "status": rng.choice("0000000001"),
            }
            records.append(
                record(len(records), f"L{loan}", f"2019{month:02d}", **values)
            )
    anomalies_df = detect_batch_anomalies(make_curated_df(spark, *records)).where(
        "is_unusual"
    )
    assert dict(collect_rows(anomalies_df.select("batch_month", "measure"))) == {
        date(2020, 6, 1): "n_rows",
        date(2020, 8, 1): "null_current_interest_rate",
        date(2020, 10, 1): "mean_balance",
    }


def test_batch_anomaly_false_positive_rate_is_low(spark, data_dir):
    batches = unusual_batches_query(spark, data_dir).toArrow().to_pandas()
    assert batches.n_rows.sum() == len(
        run_sql(data_dir, "SELECT 1 FROM loan_performance")
    )
    assert batches.is_unusual.mean() < 0.01
