"""Exact decimal arithmetic for sums, means and ratios.

Floating-point sums depend on the order in which partitions are combined, so
measures are summed as decimals and turned into doubles only at the end.
Rounded means and ratios are computed by integer division on the scaled
decimal values, which rounds exactly (halves away from zero) for any group
size, instead of rounding an already-rounded decimal quotient twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Places of the decimals that measures are summed in (the feed writes at most
# two; six leaves room for derived values).
MEASURE_SCALE = 6
MEASURE_DECIMAL = f"decimal(24,{MEASURE_SCALE})"
_INTEGRAL = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_exact_decimal(c: Column | str) -> Column:
    """A double measure as its decimal value.

    A value with more than six decimal places, or too large for the decimal,
    fails the job by its column's name, so no digit is ever dropped.
    """
    value = _col(c)
    name = c if isinstance(c, str) else "value"
    failure = F.raise_error(F.concat(F.lit(f"{name}: no exact decimal of six places: "), value.cast("string")))
    exact = value.try_cast(MEASURE_DECIMAL)
    slow = F.when(exact.cast("double") == value.cast("double"), exact).otherwise(failure.cast(MEASURE_DECIMAL))
    # Up to 4e9, hundredths fit a double exactly: most measures need no decimal parsing to be checked.
    hundredths = F.round(value * 100.0).cast("long")
    fast = (F.abs(value) < 4e9) & (hundredths.cast("double") / 100.0 == value)
    return F.when(value.isNull(), None).when(fast, (hundredths.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(MEASURE_DECIMAL)).otherwise(slow)


def exact_sum(c: Column | str) -> Column:
    """Sum of a double measure computed on decimals, independent of row order."""
    return F.sum(as_exact_decimal(c))


def _scaled_integer(c: Column, places: int) -> Column:
    """``c * 10**places`` as an integral decimal; exact when c has <= places decimals."""
    return (c.cast(f"decimal(38,{MEASURE_SCALE})") * F.lit(10 ** places)).cast(_INTEGRAL)


def round_half_away_div(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, halves away from zero.

    Both operands are exact decimals (or integers) with at most six decimal
    places, and the denominator must be positive.  The result is the double
    nearest to the exactly rounded decimal; NULL when the denominator is NULL
    or not positive.
    """
    n = _scaled_integer(numerator, MEASURE_SCALE + places)
    d = _scaled_integer(denominator, MEASURE_SCALE)
    # |n|/d rounded half up is floor((2|n| + d) / (2d)); the floor is taken
    # with an exact remainder so no rounded quotient is ever involved.
    top = (F.abs(n) * F.lit(2) + d).cast(_INTEGRAL)
    bottom = (d * F.lit(2)).cast(_INTEGRAL)
    whole = ((top - top % bottom) / bottom).cast(_INTEGRAL)
    signed = F.when(n < 0, -whole).otherwise(whole)
    value = (signed.cast(f"decimal(38,{places})") / F.lit(10 ** places)).cast("double")
    return F.when(denominator > 0, value)


def exact_rounded_mean(c: Column | str, places: int = 2) -> Column:
    """Aggregate: mean of a double measure over all rows, exact, rounded half away from zero.

    NULL values are skipped, as in SQL ``AVG``.
    """
    value = as_exact_decimal(c)
    return round_half_away_div(F.sum(value), F.count(value), places)
