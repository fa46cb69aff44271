"""Numeric string parsing for alerts and exact decimal arithmetic for reports.

Strings are cast directly to decimals, never via floats, and nothing here raises on invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradetape.schemas import ROUNDED_TYPE

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"
_OPERAND_TYPE = "decimal(30,6)"


def strip_commas(text: Column) -> Column:
    """Remove thousands separators, regardless of position."""
    return F.replace(text, F.lit(","))


def plain_number(text: Column) -> Column:
    """Return ``text`` without commas if it is a plain ASCII decimal (sign optional), else null."""
    stripped = strip_commas(text)
    return F.when(stripped.rlike(_NUMBER_PATTERN), stripped)


def is_zero(number_text: Column) -> Column:
    """Return whether a numeric string is exactly zero, before any rounding."""
    return ~number_text.rlike("[1-9]")


def replace_suffix_with_zeros(text: Column) -> Column:
    """Replace K with 000 and M with 000000. This scales ``500K`` but leaves ``1.5M`` as 1.5."""
    return F.replace(
        F.replace(text, F.lit("K"), F.lit("000")), F.lit("M"), F.lit("000000")
    )


def round_two_places(amount: Column) -> Column:
    """Round a decimal to two places, with ties rounded away from zero (HALF_UP)."""
    return amount.cast(ROUNDED_TYPE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the exact quotient rounded once to two places; null when ``denominator`` is 0.

    Decimal division rounds its last digit, which can push a value just below a tie up to the tie.
    To avoid this double rounding, the quotient is first truncated exactly to three places.
    """
    scaled_numerator = numerator.cast(_OPERAND_TYPE) * 1000
    divisor = denominator.cast(_OPERAND_TYPE)
    return round_two_places(
        F.try_divide(scaled_numerator - F.try_mod(scaled_numerator, divisor), divisor)
        / 1000
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded to two places; null when ``total`` is 0."""
    return rounded_ratio(part * 100, total)
