"""Exact decimal arithmetic for amounts and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "DECIMAL(28,2)"


def to_money(amount: str) -> Column:
    """Cast a SQL expression to the warehouse's money type."""
    return F.expr(f"CAST({amount} AS {MONEY_TYPE})")


def total(amount: str) -> Column:
    """Sum an amount, returning null if the group has no non-null values."""
    return to_money(f"sum({amount})")


def sum_or_zero(amount: str) -> Column:
    """Sum an amount, returning 0 if the group has no non-null values."""
    return to_money(f"coalesce(sum({amount}), 0)")


def ratio(numerator: str, denominator: str, places: int) -> Column:
    """Divide and round half away from zero, returning null when the denominator is 0.

    Decimal division already rounds its result, and double rounding can make the last digit wrong.
    Truncating to one extra decimal place instead preserves the digit that determines the rounding.
    """
    scale_factor = 10 ** (places + 1)
    dividend = f"({numerator}) * {scale_factor}BD"
    divisor = f"nullif({denominator}, 0)"
    scaled_quotient = (
        f"CAST(({dividend} - {dividend} % {divisor}) / {divisor} AS DECIMAL(31,0))"
    )
    return F.expr(f"CAST({scaled_quotient} / {scale_factor} AS DECIMAL(28,{places}))")
