"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` use the session time zone, so they
shift timestamps that fall in a daylight-saving gap. These helpers are independent of that setting.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return F.to_date(timestamp)


def epoch_days(timestamp: ColumnOrName) -> Column:
    """Return days since the Unix epoch. Unlike ``timestamp_ntz``, integers allow file skipping."""
    return F.unix_date(truncate_to_day(timestamp))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Return the start of the hour."""
    return add_seconds(
        truncate_to_day(timestamp).cast("timestamp_ntz"), F.hour(timestamp) * HOUR
    )


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_quarter(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(truncate_to_day(timestamp), "quarter")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def date_key(timestamp: ColumnOrName) -> Column:
    """Format the date as ``yyyyMMdd``, such as '20241230'."""
    return F.replace(truncate_to_day(timestamp).cast("string"), F.lit("-"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return as_column(timestamp) + F.make_dt_interval(secs=F.lit(seconds))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(timestamp_literal(EPOCH), timestamp)
