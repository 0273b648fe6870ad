"""Payment state classification for curated records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from loanlake.layout import EXIT_CODE, RAW_STATUS, STATUS

SERIOUS_DELINQUENCY_MONTHS = 3

OPEN_STATES = ("current", "late1", "late2", "late3", "repossessed", "unknown")
EXIT_STATES = ("prepaid", "defaulted", "removed")
STATES = OPEN_STATES + EXIT_STATES
DELINQUENT_STATES = ("late1", "late2", "late3", "repossessed")
SERIOUS_STATES = ("late3", "repossessed", "defaulted")


def exit_state() -> Column:
    """Return the record's exit state, or null if the loan is still active."""
    return (
        when(col("is_prepaid"), "prepaid")
        .when(col("is_defaulted"), "defaulted")
        .when(col(EXIT_CODE).isNotNull(), "removed")
    )


def payment_state() -> Column:
    """Classify a record as one of ``STATES``. An exit takes precedence over the reported status."""
    status = col(STATUS)
    return (
        exit_state()
        .when(col(RAW_STATUS) == "RA", "repossessed")
        .when(status.isNull(), "unknown")
        .when(status <= 0, "current")
        .when(status == 1, "late1")
        .when(status == 2, "late2")
        .otherwise("late3")
    )


def flag_counts() -> list[Column]:
    """Return aggregates counting delinquent, prepaid and defaulted records, ignoring null flags."""
    flags = ("delinquent", "prepaid", "defaulted")
    return [count_if(f"is_{flag}").alias(f"n_{flag}") for flag in flags]
