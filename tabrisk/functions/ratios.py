"""Ratios of counts, rounded half to even and formatted for display.

A quotient such as 1/8000 is not exactly representable as a double, so rounding the double can break a tie the
wrong way. These functions use integer arithmetic instead. A zero denominator gives null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, format_number, lit, rint, when


def widen_count(count: Column) -> Column:
    """Cast a count to a decimal wide enough that products of counts do not overflow."""
    return count.cast("decimal(38, 0)")


def scaled_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return a non-negative ratio scaled by ``10**places`` and rounded half to even to an integer."""
    dividend = widen_count(numerator) * 10**places
    divisor = when(denominator != 0, widen_count(denominator))
    quotient = call_function("div", dividend, divisor)
    twice_remainder = dividend % divisor * 2
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return quotient + should_round_up.cast("bigint")


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Round the ratio exactly to ``places`` decimal places and return the nearest double."""
    return scaled_ratio(numerator, denominator, places) / float(10**places)


def _format_fixed_point(scaled_value: Column, places: int) -> Column:
    return (scaled_value.cast("decimal(19, 0)") * lit(Decimal(1).scaleb(-places))).cast(
        "string"
    )


def format_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Format a ratio as a fixed-point string, e.g. '0.750'."""
    return _format_fixed_point(scaled_ratio(numerator, denominator, places), places)


def format_percent(numerator: Column, denominator: Column, places: int) -> Column:
    """Format a ratio as a percentage, e.g. '37%' or '42.0%'."""
    return concat(
        _format_fixed_point(scaled_ratio(numerator, denominator, places + 2), places),
        lit("%"),
    )


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. '12,345'."""
    return format_number(count, 0)


def round_half_even(value: Column, places: int) -> Column:
    """Round a double that is not a ratio of counts. The result is never negative zero."""
    return rint(value * float(10**places)) / float(10**places) + 0.0
