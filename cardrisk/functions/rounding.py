"""Rounding that matches decimal arithmetic, not binary floating point.

Published money is rounded to cents and rates to four places, half away from
zero, once, from the exact sum or ratio.  Summing binary doubles and rounding
the result can land on the wrong side of a half cent, so amounts are summed
as decimals (each double taken at its shortest decimal text) and rounded in
decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Enough fraction digits for any two-decimal amount and 29 integer digits.
MONEY_DECIMAL = T.DecimalType(38, 9)
COUNT_DECIMAL = T.DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(amount: Column | str) -> Column:
    """The amount as a decimal; NULL when it is NULL or out of decimal range."""
    return _col(amount).try_cast(MONEY_DECIMAL)


def round_money(decimal_value: Column | str, scale: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(_col(decimal_value), scale).cast("double")


def round_ratio(numerator: Column | str, denominator: Column | str, scale: int | None = 4) -> Column:
    """numerator / denominator of two counts, exactly, rounded half away from zero.

    NULL when the denominator is 0.  ``scale=None`` returns the unrounded
    double ratio.
    """
    if scale is None:
        return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    exact = F.try_divide(_col(numerator).cast(COUNT_DECIMAL), _col(denominator).cast(COUNT_DECIMAL))
    return F.round(exact, scale).cast("double")
