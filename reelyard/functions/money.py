"""Exact decimal arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from reelyard.schemas import MONEY_TOTAL_TYPE, RATIO_TYPE

# Spark rounds the quotient of two amounts to 18 decimal places. For denominators below this limit, no quotient
# is close enough to a rounding midpoint for that to change the result at four decimal places.
_SAFE_DENOMINATOR = 10**11


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two amounts and round once to four decimal places, with ties away from zero.

    Returns null on division by zero or overflow. Where decimal division could cause double
    rounding, this falls back to scaled integer division, which is exact but much slower.
    """
    abs_numerator = f"abs({numerator})"
    abs_denominator = f"abs({denominator})"
    scaled_quotient = (
        f"(20000 * {abs_numerator} + {abs_denominator}) div (2 * {abs_denominator})"
    )
    signed_unit = f"if(({numerator} < 0) = ({denominator} < 0), 0.0001, -0.0001)"
    return expr(
        f"""CASE
        WHEN {abs_denominator} < {_SAFE_DENOMINATOR} THEN try_cast(try_divide({numerator}, {denominator}) AS {RATIO_TYPE})
        WHEN {abs_numerator} < {abs_denominator} * 1e14BD THEN try_cast(({scaled_quotient}) * {signed_unit} AS {RATIO_TYPE}) END"""
    )


def total(amount: str) -> Column:
    """Return the exact sum of the non-null amounts."""
    return expr(f"cast(sum({amount}) AS {MONEY_TOTAL_TYPE})")
