"""Expressions that convert typed spreadsheet cells to strings for the cleaning stage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    format_string,
    greatest,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    repeat,
    substring_index,
    timestamp_add,
    transform,
    when,
)

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
DATE_FORMAT_IDS = [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
# Quoted text, escaped and padding characters, and colours or conditions in brackets.
_FORMAT_LITERALS = r'"[^"]*"|[\\_*].|\[[^\]]*\]'
# Exclusive upper bound: the date serial of 10000-01-01.
_DATE_SERIAL_LIMIT = 2_958_466


def is_date_format(format_id: Column, format_code: Column) -> Column:
    """Check for a date or time format. ``format_code`` is null unless the workbook defines it."""
    has_date_parts = regexp_replace(format_code, _FORMAT_LITERALS, "").rlike(
        "(?i)[ymdhs]"
    )
    return coalesce(has_date_parts, format_id.isin(DATE_FORMAT_IDS), lit(False))


def serial_to_text(serial: Column, is_1904_system: Column) -> Column:
    """Format a date serial as ``yyyy-MM-dd HH:mm:ss`` (nearest second); null if out of range."""
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        when(is_1904_system, "1904-01-01")
        .when(serial < 60, "1899-12-31")
        .otherwise("1899-12-30")
    )
    seconds = when(
        (serial >= 0) & (serial < _DATE_SERIAL_LIMIT), F.round(serial * 86_400)
    ).cast("bigint")
    return timestamp_add("second", seconds, epoch.cast("timestamp_ntz")).cast("string")


def shortest_decimal(raw_value: Column) -> Column:
    """Return the shortest decimal string, with no exponent, that round-trips to the same double."""
    abs_value = F.abs(raw_value.try_cast("double"))
    candidates = [format_string(f"%.{places}e", abs_value) for places in (14, 15, 16)]
    shortest = coalesce(
        *(when(text.try_cast("double") == abs_value, text) for text in candidates)
    )
    expanded = transform(array(shortest), _expand_scientific_notation)[0]
    # Fast path: values of up to 15 digits always round-trip, which covers nearly all numbers.
    is_plain = raw_value.rlike(
        r"\A(?=.{1,15}\z)(?!-0\z)-?(0|[1-9][0-9]*)(\.[0-9]*[1-9])?\z"
    )
    sign = when(raw_value.try_cast("double") < 0, "-").otherwise("")
    return (
        when(is_plain, raw_value)
        .when(abs_value == 0, "0")
        .otherwise(concat(sign, expanded))
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|e.*", "")
    integer_digits = substring_index(scientific, "e", -1).try_cast("int") + 1
    zeros = (repeat(lit("0"), count) for count in (1 - integer_digits, integer_digits))
    padded = concat(next(zeros), digits, next(zeros))
    point_offset = greatest(integer_digits, lit(1))
    return regexp_replace(
        overlay(padded, lit("."), point_offset + 1, 0), r"\.?0*\z", ""
    )


def column_number(cell_ref: Column) -> Column:
    """Return the 1-based column index of a cell reference such as ``AB7``."""
    letters = regexp_extract_all(cell_ref, lit("[A-Z]"), 0)
    return aggregate(
        F.slice(letters, 1, 3), lit(0), lambda acc, x: acc * 26 + F.ascii(x) - 64
    )
