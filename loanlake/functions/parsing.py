"""Lenient parsers for feed values. Malformed values become null and never fail a job.

Each parser validates the format before casting to avoid exception overhead on malformed data.
Inputs may already be typed, as they are in Parquet feeds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_date, substr, substring_index, when

_MONTH_DIGITS = [f"{month:02d}" for month in range(1, 13)]
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]*)? *\z"
_FRACTION_ONLY_PATTERN = r"\A *[+-]?\.[0-9]+ *\z"
AMOUNT_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_month(value: Column) -> Column:
    """Parse a ``yyyyMM`` value of exactly six digits as the first day of that month.

    This runs on every record, so it avoids a regex: a string that starts with a digit and ends
    in a valid month casts to an integer only if the characters in between are also digits.
    """
    text = value.cast("string")
    is_valid_format = text.between("000001", "999912") & substr(text, lit(5)).isin(
        _MONTH_DIGITS
    )
    yyyymm = text.try_cast("int")
    return when(
        is_valid_format, make_date((yyyymm / 100).cast("int"), yyyymm % 100, lit(1))
    )


def parse_whole_number(value: Column) -> Column:
    """Parse a plain decimal number as a 32-bit integer, truncating toward zero.

    Nearly every status in a feed is ``0``, so that value takes a fast path that skips the regex.
    """
    text = value.cast("string")
    return (
        when(text == "0", 0)
        .when(
            text.rlike(_DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("int")
        )
        .when(text.rlike(_FRACTION_ONLY_PATTERN), 0)
    )


def parse_amount(value: Column) -> Column:
    """Parse decimal or scientific notation as a double. Codes such as ``U`` (unknown) become null."""
    text = value.cast("string")
    return when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))
