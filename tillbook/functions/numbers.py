"""Money and ratio expressions. Sums use decimals so results do not depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

EXACT_MONEY_TYPE = "decimal(38,4)"
_OPERAND_TYPE = "decimal(30,4)"


def round_money(amount: Column | str) -> Column:
    """Round an amount for reporting to 2 decimal places, half away from zero."""
    return F.round(amount, 2).cast("decimal(38,2)")


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(values), lit(0))


def money_sum(amounts: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are none."""
    return F.sum(amounts).cast(EXACT_MONEY_TYPE)


def money_sum_or_zero(amounts: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return sum_or_zero(amounts).cast(EXACT_MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding, returning null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide and round half away from zero to ``places`` decimal places (at most 6).

    Returns null for a zero denominator. Dividing high-precision decimals already rounds to a small
    scale, so rounding again can be off by one in the last digit. To avoid double rounding, the
    quotient is first truncated exactly at ``places + 1`` decimal places.
    """
    divisor = when(denominator != 0, denominator).cast(_OPERAND_TYPE)
    scaled = numerator.cast(_OPERAND_TYPE) * Decimal(10 ** (places + 1))
    truncated = ((scaled - scaled % divisor) / divisor).cast("decimal(30,0)")
    return F.round(truncated * Decimal(1).scaleb(-places - 1), places)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 6) -> Column:
    """Return a share or rate as a double, rounded for reporting."""
    return rounded_quotient(numerator, denominator, places).cast("double")


def rounded_growth(current: Column, previous: Column) -> Column:
    """Return the growth rate ``current / previous - 1``, rounded for reporting."""
    return rounded_ratio(current - previous, previous)


def average_money(amount: Column, count: Column) -> Column:
    """Return the average amount, rounded to 2 decimal places."""
    return round_money(rounded_quotient(amount, count, 2))
