"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The enrollment report is refreshed at minutes 2, 7, 12 and so on of every hour.
REFRESH_INTERVAL = "5 minutes"
REFRESH_OFFSET = "2 minutes"

MINUTE_MICROSECONDS = 60_000_000

_MICROSECOND = timedelta(microseconds=1)
_TIME_OF_DAY = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def refresh_window(moment: Column | str) -> Column:
    """Return the tumbling refresh window (``start``, ``end``) that contains ``moment``."""
    return F.window(moment, REFRESH_INTERVAL, startTime=REFRESH_OFFSET)


def format_timestamp(moment: Column) -> Column:
    """Cast a timestamp to string, the only form that avoids time zone conversion in Python."""
    return moment.cast("string")


def timestamp_literal(text: str | None) -> Column:
    """Build a ``timestamp_ntz`` literal from a collected ``format_timestamp`` value."""
    return F.lit(text).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Build an interval literal with microsecond precision."""
    return F.expr(f"INTERVAL '{duration // _MICROSECOND}' MICROSECOND")


def _count_intervals(start: Column, end: Column, step: timedelta) -> Column:
    return F.call_function("div", end - start, interval(step))


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in microseconds."""
    return _count_intervals(start, end, _MICROSECOND)


def microseconds_of_day(time: Column) -> Column:
    """Parse a strict ``HH:MM:SS[.ffffff]`` string to microseconds since midnight, else null."""
    timestamp = F.when(time.rlike(_TIME_OF_DAY), F.concat(F.lit("1970-01-01 "), time))
    return microseconds_between(
        timestamp_literal("1970-01-01"), timestamp.cast("timestamp_ntz")
    )


def time_bucket(moment: Column, width: timedelta) -> Column:
    """Return the fixed-width bucket index of ``moment``. Indices are non-decreasing over time."""
    return _count_intervals(timestamp_literal("1970-01-01"), moment, width)
