"""Device timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_MICROS_PER_SECOND = 1_000_000
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d\d\d)?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDThh:mm:ss[.fff](Z|+hh:mm|-hh:mm)`` timestamp; return null for any other input.

    The regex rejects looser formats that a cast would accept, and the cast rejects
    invalid dates such as 30 February.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor ``timestamp`` to the start of its ``seconds``-long period, aligned to the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, seconds * _MICROS_PER_SECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``timestamp``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * _MICROS_PER_SECOND)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, with both floored to milliseconds first."""
    return F.unix_millis(end) - F.unix_millis(start)
