"""Conversions between typed values and worksheet cell text.

Spark's casts are too lenient for manually entered text: they parse ``1d`` as 1.0 and ignore tabs
and line breaks. Each parser here validates the format first, ignoring only leading and trailing
spaces, and returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

# String representation of booleans in reports.
TRUE_TEXT, FALSE_TEXT = "True", "False"

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DAY_NUMBER = r"\A[0-9]{1,9}\z"
_TIME_OF_DAY = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string, since worksheets cannot store nulls."""
    return F.coalesce(text, F.lit(""))


def format_boolean(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False``, or an empty string for null."""
    return F.when(flag, TRUE_TEXT).when(~flag, FALSE_TEXT).otherwise("")


def plain_text(value: Column) -> Column:
    """Cast to string: integers in decimal, timestamps as ``YYYY-MM-DD HH:MM:SS``, null as empty."""
    return null_to_empty(value.cast("string"))


def time_of_day_text(value: Column) -> Column:
    """Format a timestamp or time as ``HH:MM:SS``, or an empty string for null.

    Fractional seconds are included only if non-zero. Uses a cast because ``date_format`` applies
    the session time zone and would shift times that fall in a daylight saving gap.
    """
    return F.substring_index(plain_text(value), " ", -1)


def cell_text(value: Column, data_type: DataType) -> Column:
    """Format a value of the given type as worksheet cell text."""
    return (
        format_boolean(value)
        if isinstance(data_type, BooleanType)
        else plain_text(value)
    )


def is_blank(text: Column) -> Column:
    """Return whether a cell is null, empty or contains only spaces."""
    return F.trim(null_to_empty(text)) == ""


def _trim_and_validate(text: Column, pattern: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer; return null on overflow."""
    return _trim_and_validate(text, _INTEGER).try_cast("long")


def parse_float(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = _trim_and_validate(text, _DECIMAL).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_day_number(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer."""
    return _trim_and_validate(text, _DAY_NUMBER).cast("int")


def parse_time_of_day(text: Column) -> Column:
    """Normalise ``H:MM`` or ``HH:MM`` with optional seconds to zero-padded ``HH:MM:SS``."""
    padded_hour = F.regexp_replace(
        _trim_and_validate(text, _TIME_OF_DAY), r"\A(?=[0-9]:)", "0"
    )
    return F.rpad(padded_hour, 8, ":00")


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring ASCII case."""
    trimmed = F.trim(text)
    is_true = trimmed.rlike(r"(?i)\Atrue\z")
    is_false = trimmed.rlike(r"(?i)\Afalse\z")
    return F.when(is_true, True).when(is_false, False)
