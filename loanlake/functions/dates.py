"""Calendar-month arithmetic, and timestamp conversions independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    month,
    pmod,
    timestamp_seconds,
    to_date,
    unix_date,
    unix_micros,
    year,
)

from loanlake.workspace import utc_now

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_index(date_column: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year(date_column) * 12 + month(date_column) - 1


def months_elapsed(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months between two dates or timestamps, ignoring the day of the month."""
    return month_index(end) - month_index(start)


def is_late_arrival(reporting_month: Column | str, received_at: Column | str) -> Column:
    """Check whether a record arrived after the end of the month following its reporting month."""
    return months_elapsed(reporting_month, received_at) >= 2


def week_start(moment: Column | str) -> Column:
    """Return the first day of a timestamp's week, with weeks aligned to 1 January 1970."""
    epoch_day = unix_date(to_date(moment))
    return date_from_unix_date(epoch_day - pmod(epoch_day, lit(7)))


def utc_literal(moment: datetime | None = None) -> Column:
    """Return ``moment`` (default: now) as a UTC ``timestamp_ntz``. Naive values are assumed UTC."""
    moment = moment or utc_now()
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant (``timestamp_ltz``)."""
    return timestamp_seconds((utc_time - expr(_EPOCH)).cast("decimal(18,6)"))


def from_instant(instant: Column) -> Column:
    """Convert an instant (``timestamp_ltz``) to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)
