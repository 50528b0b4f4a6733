"""Rounding and number formatting. Only final report values are rounded, never intermediates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round a reported value, with ties away from zero."""
    return F.round(value, decimals)


def round_half_even(value: Column | str) -> Column:
    """Round a premium to whole units, with ties to even to avoid biasing premium income."""
    return F.rint(value)


def fixed_point(value: Column, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` places (at most six) and no scientific notation."""
    # Casting is several times faster than format_string, which is the fallback on overflow.
    formatted = value.try_cast(f"decimal(38,{decimals})").cast("string")
    return F.coalesce(
        formatted, F.when(value.isNotNull(), F.format_string(f"%.{decimals}f", value))
    )


def money_text(amount: Column) -> Column:
    """Format an amount with two decimal places, omitting them for whole amounts."""
    int_amount = amount.try_cast("int")
    with_cents = F.replace(fixed_point(amount, 2), F.lit(".00"))
    return F.when(int_amount == amount, int_amount.cast("string")).otherwise(with_cents)
