"""Test reports on four synthetic loans against hand-calculated expected values."""

from datetime import date

import pytest

from loanlake.catalog import discover_queries
from tests.builders import record, write_records
from tests.support import assert_same_rows, collect_rows

JAN, FEB, MAR = (date(2020, month, 1) for month in (1, 2, 3))
FORBEARANCE = {"borrower_assistance_status_code": "F"}
DISASTER_TRIAL = {
    "borrower_assistance_status_code": "T",
    "delinquency_due_to_disaster": "Y",
}

# Loan A becomes delinquent then prepays, B stays active, C defaults, and D has no February record.
RECORDS = [
    record(1, "A", "202001", upb=100.0, status="0"),
    record(2, "A", "202002", upb=90.0, status="1", **FORBEARANCE),
    record(3, "A", "202003", upb=0.0, status="0", code="01", **FORBEARANCE),
    record(4, "B", "202001", upb=200.0, status="0", **DISASTER_TRIAL),
    record(5, "B", "202002", upb=999.0, status="5"),
    record(
        6,
        "B",
        "202002",
        upb=200.0,
        status="0",
        rate=12.0,
        remaining_months_to_legal_maturity=2,
    ),
    record(7, "C", "202001", upb=50.0, status="2", **FORBEARANCE),
    record(8, "C", "202002", upb=0.0, status="12", code="03"),
    record(9, "D", "202001", upb=10.0, status="0"),
    record(10, "D", "202003", upb=10.0, status="RA"),
]

EXPECTED = {
    "roll_rate_matrix": [
        (2020, "current", "current", 1, 200.0, 0.5),
        (2020, "current", "late1", 1, 100.0, 0.5),
        (2020, "late1", "prepaid", 1, 90.0, 1.0),
        (2020, "late2", "defaulted", 1, 50.0, 1.0),
    ],
    "balance_roll_forward": [
        (JAN, 0, 360, 0, 0, 0, 0, 360),
        (FEB, 360, 0, 10, 0, 50, 10, 290),
        (MAR, 290, 10, 0, 90, 0, 200, 10),
    ],
    "survival_curves": [
        (2020, 1, 4, 0, 1, 1, 0.75, 0.0, 0.25),
        (2020, 2, 2, 1, 0, 1, 0.375, 0.375, 0.25),
    ],
    # At 1% monthly interest, instalment 1 of 2 repays 200 / 2.01 of principal, leaving 202 / 2.01.
    "cash_flow_projection": [
        ("loans_2020Q1.parquet", 1, 1, 2.0, 200 / 2.01, 2.02 / 2.01, 199.98 / 2.01),
        ("loans_2020Q1.parquet", 2, 1, 1.9998 / 2.01, 199.98 / 2.01, 0.0, 0.0),
    ],
    "trailing_delinquency": [
        ("A", JAN, "-----------0", 0, 0, None),
        ("A", FEB, "----------01", 1, 1, 0),
        ("A", MAR, "---------010", 1, 1, 1),
        ("B", JAN, "-----------0", 0, 0, None),
        ("B", FEB, "----------00", 0, 0, None),
        ("C", JAN, "-----------2", 1, 2, 0),
        ("C", FEB, "----------29", 2, 12, 0),
        ("D", JAN, "-----------0", 0, 0, None),
        ("D", MAR, "---------0-X", 0, 0, None),
    ],
    "assistance_outcomes": [
        ("F", False, "prepaid", 1, 0.5),
        ("F", False, "defaulted", 1, 0.5),
        ("T", True, "no_row", 1, 1.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(spark, tmp_path, name):
    report_df = discover_queries()[name](spark, write_records(tmp_path, RECORDS))
    assert_same_rows(collect_rows(report_df), EXPECTED[name])
