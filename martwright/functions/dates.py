"""Date formatting and processing-time helpers, all independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    lit,
    make_date,
    month,
    quarter,
    year,
)

from martwright.functions.columns import ColumnOrName, as_column


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the mart."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def time_text(time: ColumnOrName) -> Column:
    """Format a timestamp as in the source exports, e.g. '2024-03-09 14:30:00.000'."""
    return concat(_string_prefix(time, 19), date_format(time, ".SSS"))


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return year(day) * 10_000 + month(day) * 100 + F.day(day)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert an integer yyyyMMdd key to a date."""
    key = as_column(key)
    return make_date(year_from_key(key), (key / 100).cast("int") % 100, key % 100)


def year_from_key(key: ColumnOrName) -> Column:
    return (as_column(key) / 10_000).cast("int")


def day_label(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM-dd, e.g. '2024-03-09'."""
    return _string_prefix(day, 10)


def month_label(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM, e.g. '2024-03'."""
    return _string_prefix(day, 7)


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date as year and quarter, e.g. '2024-Q1'."""
    return concat_ws("-Q", year_label(day), quarter(day))


def year_label(day: ColumnOrName) -> Column:
    """Format a date as yyyy, e.g. '2024'."""
    return _string_prefix(day, 4)


def month_name(day: ColumnOrName) -> Column:
    """Return the full month name, e.g. 'March'."""
    return date_format(day, "MMMM")


def _string_prefix(col: ColumnOrName, length: int) -> Column:
    return as_column(col).cast("string").substr(1, length)
