"""Exact fixed-point arithmetic for scores.

Scores are summed and averaged as integer hundredths of a point, so results are independent of
row order and partition count. They are converted to decimals only for display.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formatting a double and multiplying it each add a relative error of at most 2**-53.
_SCALING_ERROR = 2.0**-50


def div(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, truncating toward zero. Return null if the denominator is zero."""
    denominator = F.lit(denominator)
    return F.call_function("div", numerator, F.when(denominator != 0, denominator))


def rounded_ratio(numerator: Column, denominator: Column | int) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero."""
    denominator = F.lit(denominator)
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    return div(numerator * 2 + rounding_offset, denominator * 2)


def scaled_ratio(numerator: Column, denominator: Column, factor: int) -> Column:
    """Compute ``numerator * factor / denominator``, truncated toward zero.

    Avoids the intermediate product ``numerator * factor``, which could overflow.
    """
    quotient = div(numerator, denominator)
    return quotient * factor + div(
        (numerator - quotient * denominator) * factor, denominator
    )


def _units_to_decimal(count: Column, unit: str, decimal_type: str) -> Column:
    """Convert an integer count of ``unit`` (0.000001 or larger) to a decimal.

    Uses a seconds interval, which is also exact to six places and much cheaper to multiply.
    """
    return (F.expr(f"interval '{unit}' second") * count.cast("bigint")).cast(
        decimal_type
    )


def as_points(hundredths: Column) -> Column:
    """Whole hundredths as a ``decimal(5,2)``."""
    return _units_to_decimal(hundredths.cast("decimal(5,0)"), "0.01", "decimal(5,2)")


def as_six_decimals(number: Column) -> Column:
    """What ``try_cast`` makes of a double as a ``decimal(18,6)``, at a fraction of its cost.

    The cast prints each number and parses the text, and throws an exception for each that is too
    large. Here it gets only those so near a half that binary arithmetic might round them wrongly.
    """
    scaled = number * 1e6
    millionths = F.rint(scaled)
    is_unambiguous = F.abs(scaled - millionths) + F.abs(scaled) * _SCALING_ERROR < 0.5
    return F.when(
        is_unambiguous, _units_to_decimal(millionths, "0.000001", "decimal(18,6)")
    ).when(F.abs(number) < 1e12, number.cast("decimal(18,6)"))


def as_hundredths(score_column: str) -> Column:
    """Convert a column of two-decimal scores to integer hundredths."""
    return (F.col(score_column) * 100).cast("bigint")


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded exactly to two decimals."""
    return as_points(rounded_ratio(count * 10_000, total))
