"""Date expressions. Invoice timestamps are timezone-naive, so the session time zone is ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, last_day, month, trunc, when, year


def invoice_date() -> Column:
    return col("invoice_timestamp").cast("date")


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def invoice_month() -> Column:
    return month_start(invoice_date())


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).cast("bigint")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def incomplete_month(last_date: Column) -> Column:
    """Return the month start of ``last_date``, or null if it is the last day of its month."""
    return when(last_date < last_day(last_date), month_start(last_date))
