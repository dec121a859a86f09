"""Lenient number and date parsing: invalid values become null instead of failing the job.

Spark's casts are too permissive for this data (non-ASCII digits, time zones, year-only dates),
so values are validated with a regex and the cast is used only for conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from tillbook.functions.text import SPACE, trim_space

NUMBER_TYPE = "decimal(18,4)"

_DIGITS = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMBER = rf"[+-]?{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,5}})?"
# Numbers that are zero or underflow to zero, but whose exponent is out of range for a cast.
_ZERO_OR_UNDERFLOW = (
    rf"[+-]?(?:(?=[0.]++[eE]){_DIGITS}[eE][+-]?[0-9]++|{_DIGITS}[eE]-0*+[0-9]{{6,}})"
)

# Limit years to 1678-2261 for compatibility with tools that use nanosecond timestamps.
_YEAR = r"(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
_TIMESTAMP = _YEAR + r"-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"

# These formats cover nearly all cells. Checking them first halves the parse time per cell.
_FAST_PATH_NUMBER = r"\A-?[0-9.]+\z"
_FAST_PATH_TIMESTAMP = r"\A20\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"


def _full_match_pattern(pattern: str) -> str:
    return rf"\A{SPACE}*+{pattern}{SPACE}*+\z"


def _matching(cell: Column, pattern: str) -> Column:
    return when(cell.rlike(_full_match_pattern(pattern)), trim_space(cell))


def parse_number(cell: Column) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero to 4 decimal places.

    Returns null for non-numeric text, ``NaN``, separators and values with over 14 integer digits.
    """
    return (
        when(cell.rlike(_FAST_PATH_NUMBER), cell)
        .when(cell.rlike(_full_match_pattern(_ZERO_OR_UNDERFLOW)), "0")
        .otherwise(_matching(cell, _NUMBER))
        .try_cast(NUMBER_TYPE)
    )


def parse_timestamp(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm[:ss]``. Invalid dates become null."""
    matched = when(cell.rlike(_FAST_PATH_TIMESTAMP), cell).otherwise(
        _matching(cell, _TIMESTAMP)
    )
    return matched.try_cast("timestamp_ntz")


def parse_count(text: Column) -> Column:
    """Parse a logged count of 1 to 15 digits. Anything else becomes null."""
    return when(text.rlike(r"\A[0-9]{1,15}\z"), text).cast("bigint")


def parse_plain_decimal(text: Column) -> Column:
    """Parse an exact decimal: an optional minus, up to 24 integer and 12 fractional digits."""
    is_plain = text.rlike(r"\A-?[0-9]{1,24}(?:\.[0-9]{1,12})?\z")
    return when(is_plain, text).cast("decimal(36,12)")
