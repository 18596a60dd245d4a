"""Quarter indexing and UTC date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    get,
    lit,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

QUARTERS = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_AVERAGE = "Q05"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def quarter_number(year: Column, period: Column) -> Column:
    """Return the quarter index from the start of year 0, or null for a non-quarterly period."""
    return year * 4 + when(
        period.isin(*QUARTERS), substring(period, 3, 1).cast("int") - 1
    )


def quarter_year(quarter: Column) -> Column:
    """Return the year for a quarter index."""
    return floor(quarter / 4)


def quarter_period(quarter: Column) -> Column:
    """Return the period code for a quarter index."""
    return get(lit(list(QUARTERS)), pmod(quarter, lit(4)).cast("int"))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    width = lit(bucket_seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, width), width)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add an exact number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)
