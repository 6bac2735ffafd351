"""Date conversions for Unix seconds. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

from starweigh.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_date(ts: ColumnOrName) -> Column:
    """Convert Unix seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(ts) / SECONDS_PER_DAY).cast("int"))


def round_to_nearest_day(ts: ColumnOrName) -> Column:
    """Round Unix seconds to the nearest date. Times from 12:00:00 on round up to the next day."""
    return utc_date(as_column(ts) + SECONDS_PER_DAY // 2)


def utc_year(ts: ColumnOrName) -> Column:
    """Extract the UTC calendar year from Unix seconds."""
    return year(utc_date(ts))


def period_start(ts: ColumnOrName, period: str) -> Column:
    """Truncate Unix seconds to the first date of the 'week' (Monday), 'month', 'quarter' or 'year'."""
    return trunc(utc_date(ts), period)


def format_utc_timestamp(ts: ColumnOrName) -> Column:
    """Format Unix seconds as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", ts, epoch).cast("string")


def seconds_floor(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to Unix seconds, rounding down."""
    return unix_seconds(timestamp)


def seconds_ceil(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to Unix seconds, rounding up."""
    has_fraction = unix_micros(timestamp) % MICROS_PER_SECOND != 0
    return seconds_floor(timestamp) + has_fraction.cast("int")
