"""The twelve standard rules that curate a loan-performance feed."""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, year

from loanlake.functions.dates import utc_literal
from loanlake.functions.parsing import parse_amount, parse_month, parse_whole_number
from loanlake.layout import EXIT_CODE, PERIOD, RAW_STATUS, STATUS

# The feed's zero-balance codes for prepaid and defaulted loans.
PREPAID_CODE = "01"
DEFAULT_CODES = ("02", "03", "09")

# Columns that contain a month in yyyyMM format.
MONTH_COLUMNS = (
    PERIOD,
    "defect_settlement_date",
    "zero_balance_effective_date",
    "ddlpi",
)
RULE_INPUTS = (*MONTH_COLUMNS, "net_sale_proceeds", RAW_STATUS, EXIT_CODE)


def build_standard_rules(
    run_time: datetime | Column | None = None,
) -> dict[str, Column]:
    """Return the standard rules as a mapping in execution order, for callers that add their own."""
    return {**_build_conversion_rules(), **_build_derivation_rules(run_time)}


def curate(raw_df: DataFrame, run_time: datetime | Column | None = None) -> DataFrame:
    """Apply the standard rules, converting five columns and adding seven. No rows are dropped.

    The flags are nullable: for example, ``is_prepaid`` is null for a record without an exit code.
    ``run_time`` becomes ``processing_date``. It defaults to the current time and is resolved here,
    so that every output of a run has the same value.
    """
    return raw_df.withColumns(_build_conversion_rules()).withColumns(
        _build_derivation_rules(run_time)
    )


@cache
def _build_conversion_rules() -> dict[str, Column]:
    """Return the rules that parse raw strings into typed columns."""
    return {
        **{name: parse_month(col(name)) for name in MONTH_COLUMNS},
        "net_sale_proceeds": parse_amount(col("net_sale_proceeds")),
        STATUS: parse_whole_number(col(RAW_STATUS)),
    }


def _build_derivation_rules(run_time: datetime | Column | None) -> dict[str, Column]:
    """Return the rules for derived columns, which run after the conversions."""
    return {
        "is_delinquent": col(STATUS) > 0,
        "is_prepaid": col(EXIT_CODE) == PREPAID_CODE,
        "is_defaulted": col(EXIT_CODE).isin(*DEFAULT_CODES),
        "processing_date": (
            run_time if isinstance(run_time, Column) else utc_literal(run_time)
        ),
        "reporting_year": year(PERIOD),
        "reporting_month": month(PERIOD),
    }
