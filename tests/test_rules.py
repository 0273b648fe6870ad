"""Tests for mappings, standard loan rules and the operators behind aggregate and window rules."""

import json
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from loanlake.functions.dates import from_instant, to_instant
from loanlake.functions.parsing import parse_amount, parse_month, parse_whole_number
from loanlake.operators.loan_rules import curate
from loanlake.operators.mapping import (
    MappingError,
    apply_mapping,
    parse_mapping,
    read_mapping,
)
from loanlake.operators.ranking import with_preceding_row_count
from loanlake.workspace import utc_now
from tests.builders import make_curated_df, make_df, raw_records, record
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_rows,
    session_settings,
)

# The invalid values are synthetic test data.
CONVERSION_CASES = [
    (
        parse_month,
        {"202107": date(2021, 7, 1), "199912": date(1999, 12, 1)},
        [
            "202113",
            "202100",
            "20217",
            "20210715",
            "2021-07",
            " 202107",
            "202107\n",
            "+20107",
        ]
        + [
            " 20107",
            "2010.1",
            "-20107",
            "２０２１０７",
            "zz",
            "20x107",
            "2 1007",
            "201.07",
            "2０2107",
        ],
    ),
    (
        parse_whole_number,
        {
            "0": 0,
            "07": 7,
            " 7 ": 7,
            "+2": 2,
            "-1": -1,
            "1.5": 1,
            "-1.9": -1,
            "-.5": 0,
            "3.": 3,
        }
        | {
            "0.99999999999999999999": 0,
            "2147483647.9": 2**31 - 1,
            "000000000000012": 12,
        },
        ["RA", "1e2", ".", "-", "3000000000", "1 2", "1.2.3"],
    ),
    (
        parse_amount,
        {"1250.25": 1250.25, "-3": -3.0, "1e2": 100.0, " .5 ": 0.5},
        ["U", "u", "C", "1,000", "NaN", "Infinity", "12d", "0x1p3"],
    ),
]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("convert, readable, junk", CONVERSION_CASES)
def test_conversions_return_null_for_invalid_input(
    spark, ansi, convert, readable, junk
):
    expected = {**readable, **dict.fromkeys([*junk, "", None])}
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_df(spark, "raw string", *zip(expected)).repartition(1)
        assert dict(collect_rows(df.select("raw", convert(col("raw"))))) == expected


def test_conversions_accept_typed_input(spark):
    parsed_df = spark.range(1).select(
        parse_month(lit(202107)), parse_whole_number(lit(3)), parse_amount(lit(1.5e10))
    )
    assert collect_rows(parsed_df) == [(date(2021, 7, 1), 3, 1.5e10)]


def test_termination_flags_use_three_valued_logic(spark):
    expected = {"01": (True, False), None: (None, None)}
    expected |= dict.fromkeys(["02", "03", "09"], (False, True))
    expected |= dict.fromkeys(["1", "15", " 01"], (False, False))
    df = make_curated_df(
        spark, *(record(1, "A", "202001", code=code) for code in expected)
    )
    rows = collect_rows(df.select("zero_balance_code", "is_prepaid", "is_defaulted"))
    assert {code: tuple(flags) for code, *flags in rows} == expected


def test_run_time_defaults_to_now_and_is_stable_across_actions(spark):
    start_time = utc_now()
    df = curate(raw_records(spark, [record(1, "A", "202001")])).select(
        "processing_date"
    )
    assert start_time <= collect_rows(df)[0][0] <= utc_now()
    assert collect_rows(df) == collect_rows(df.select("*"))


def test_timezone_aware_run_time_is_stored_as_utc(spark):
    run_time = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    df = curate(raw_records(spark, [record(1, "A", "202001")]), run_time)
    assert collect_rows(df.select("processing_date")) == [(datetime(2025, 1, 1, 10),)]


def test_instants_round_trip_across_dst_transitions(spark):
    timestamps = [
        (datetime(2024, 3, 10, 2, 30, 0, 1),),
        (datetime(2024, 11, 3, 5, 30),),
    ]
    instant = to_instant(col("at"))
    df = make_df(spark, "at timestamp_ntz", *timestamps).select(
        instant, from_instant(instant)
    )
    assert collect_rows(df) == [
        (ts.replace(tzinfo=timezone.utc), ts) for (ts,) in timestamps
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.dictionaries(st.sampled_from("abc"), st.tuples(*[st.sampled_from("abc")] * 2))
)
def test_rules_are_applied_sequentially(spark, operands_by_target):
    values = {"a": 1, "b": 10, "c": 100}
    df = make_df(spark, "a int, b int, c int", tuple(values.values()))
    for target, (left, right) in operands_by_target.items():
        values[target] = values[left] + values[right]
    rules = {
        target: " + ".join(operands) for target, operands in operands_by_target.items()
    }
    assert apply_mapping(df, rules).first().asDict() == values


def test_mapping_replaces_columns_in_place_case_insensitively(spark, tmp_path):
    mapping_path = tmp_path / "mapping.json"
    mapping_path.write_text('{"A": "a + 10", "new": "a * 2"}')
    mapped_df = apply_mapping(
        make_df(spark, "a int, b int", (1, 2)), read_mapping(str(mapping_path))
    )
    assert (mapped_df.columns, collect_rows(mapped_df)) == (
        ["A", "b", "new"],
        [(11, 2, 22)],
    )


@pytest.mark.parametrize(
    "rules", [{"b": "nope"}, {"b": "a +"}, {"b": "sum(a)"}, {"a": "sum(a)"}]
)
def test_invalid_rules_are_rejected(spark, rules):
    with pytest.raises(MappingError, match="cannot be applied"):
        apply_mapping(make_df(spark, "a int", (1,)), rules)


@pytest.mark.parametrize(
    "document",
    [
        '{"a": ',
        "[]",
        '{"a": 1}',
        '{"a": {"total": "1"}}',
        '{"a": {"rank": "b", "within": []}}',
    ],
)
def test_malformed_mappings_are_rejected(document):
    with pytest.raises(MappingError):
        parse_mapping(document)


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_group_rules_match_sql_window_functions(spark, direction):
    rng = random.Random(0)
    group_keys = ["hot", "hot", "hot", "cold", None]
    rows = [
        (rng.choice(group_keys), rng.choice([None, 0.0, -0.0, rng.random()]))
        for _ in range(500)
    ]
    df = make_df(spark, "g string, v double", *rows)
    group_rules = {
        "n": {"total": "count(*)", "within": ["g"]},
        "r": {"rank": "v", "within": ["g"], "descending": direction == "DESC"},
    }
    window_rules = {
        "n": "count(*) OVER (PARTITION BY g)",
        "r": f"rank() OVER (PARTITION BY g ORDER BY v {direction} NULLS LAST)",
    }
    with session_settings(spark, LARGE_DATA_CONF):
        actual = collect_rows(apply_mapping(df, parse_mapping(json.dumps(group_rules))))
    assert_same_rows(actual, collect_rows(apply_mapping(df, window_rules)))


def test_preceding_row_count_distributes_single_group_across_partitions(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        counts_df = with_preceding_row_count(
            spark.range(4000), "before", [], ["id"], size="n"
        )
        rows = collect_rows(counts_df.select("id", "before", "n", spark_partition_id()))
    assert all(n_preceding == value and n == 4000 for value, n_preceding, n, _ in rows)
    assert len({partition_id for *_, partition_id in rows}) > 2


def test_input_columns_do_not_collide_with_internal_columns(spark):
    names = ["_row", "_scope", "_key", "_found", "_value", "_slice"]
    df = spark.range(2).selectExpr("id", *(f"7 AS {name}" for name in names))
    rules = {
        "n": {"total": "count(*)", "within": names},
        "r": {"rank": "id", "within": names},
    }
    mapped_df = apply_mapping(df, parse_mapping(json.dumps(rules)))
    assert sorted(collect_rows(mapped_df)) == [(0, *[7] * 6, 2, 1), (1, *[7] * 6, 2, 2)]


def test_window_results_are_broadcast_based_on_in_memory_size(spark, stored_plans):
    columns = ["id div 30000 AS file", "id div 100 AS loan", "id % 100 AS month"]
    df = spark.range(30_000).selectExpr(*columns)
    rules = {
        "place": "rank() OVER (PARTITION BY loan ORDER BY month NULLS LAST)",
        "size": "count(*) OVER ()",
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        mapped_df = apply_mapping(df, rules, per="file")
        plan = mapped_df._jdf.queryExecution().executedPlan().toString()
        assert mapped_df.filter("size = 30000 AND place = month + 1").count() == 30_000
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (1, 1)
    assert not any("Broadcast" in stored_plan for stored_plan in stored_plans)
