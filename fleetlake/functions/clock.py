"""UTC timestamp arithmetic with microsecond precision, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_S, HOUR_S, DAY_S = 60, 3_600, 86_400


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: float) -> Column:
    """Add ``seconds``, which may be negative, to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + round(seconds * MICROS_PER_SECOND)
    )


def period_index(timestamp: Column | str, period_s: int) -> Column:
    """Return the index of the ``period_s``-second period containing ``timestamp``, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(period_s * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def period_start(timestamp: Column | str, period_s: int) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return F.timestamp_seconds(period_index(timestamp, period_s) * period_s)


def utc_date(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period_index(timestamp, DAY_S).cast("int"))


def utc_hour(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR_S), F.lit(24)).cast("int")


def is_weekend(timestamp: Column | str = "timestamp") -> Column:
    """Check whether the UTC date is a Saturday or Sunday."""
    return F.weekday(utc_date(timestamp)) >= 5
