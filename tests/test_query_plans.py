"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from loanlake import workspace
from loanlake.catalog import discover_queries
from loanlake.session import DEFAULTS, apply_defaults

QUERIES = discover_queries()

# Maximum number of shuffles allowed per query, including those for small aggregations.
EXPECTED_SHUFFLE_COUNTS = {
    "curate_performance": 0,
    "apply_mapping": 0,
    "reporting_gaps": 1,
    "portfolio_by_month": 2,
    "history_checks": 2,
    "trailing_delinquency": 2,
    "delinquency_episodes": 2,
    "modification_redefault": 2,
    "loan_lifetime_summary": 2,
    "loan_tape_as_of": 2,
    "cash_flow_projection": 3,
    "prepayment_default_speeds": 3,
    "roll_rate_matrix": 4,
    "survival_curves": 4,
    "vintage_curves": 4,
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_nodes(plan, "Scan") == 1
    assert count_nodes(plan, "Exchange") <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("Python|InArrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_duplicates_are_dropped_before_first_shuffle(plan_of):
    pre_shuffle_plan = (
        plan_of("loan_lifetime_summary").split("\n\n")[0].split("Exchange")[-1]
    )
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_unused_columns_are_pruned(plan_of):
    read_schema = re.search("ReadSchema: struct<(.*)>", plan_of("reporting_gaps"))[1]
    assert read_schema == "loan_sequence_number:string,monthly_reporting_period:string"


def test_pages_are_parsed_once(plan_of):
    assert count_nodes(plan_of("skip_landed"), "ArrowEvalPython") == 1


def test_apply_defaults_preserves_session_overrides(spark):
    session = spark.newSession()
    override_key = "spark.sql.codegen.maxFields"
    session.conf.set(override_key, "100")
    apply_defaults(session)
    assert {key: session.conf.get(key) for key in DEFAULTS} == {
        **DEFAULTS,
        override_key: "100",
    }


def test_query_does_not_modify_session_config(spark, data_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    QUERIES["curate_performance"](session, data_dir).count()
    assert session.conf.getAll == original_conf


def test_scratch_location_uses_shared_storage_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    assert workspace.new_scratch_location(spark, "any").startswith(root)
