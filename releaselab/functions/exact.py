"""Exact decimal arithmetic for means, ratios and rounding.

Release percentages, yields and concentrations are short decimals. A mean of
them rounded to 1 dp often lands exactly on a tie (91.25), and a binary
floating-point mean can fall on either side of it. These helpers therefore
sum the values as scaled integers and round the exact rational with integer
arithmetic, half away from zero (``HALF_UP``, as SQL ``ROUND``) or half to
even (``HALF_EVEN``, as NumPy). Everything stays a native Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HALF_UP = "half_up"
HALF_EVEN = "half_even"

#: Decimal places kept when a double is read as an exact decimal. Inputs are
#: recorded with at most 2 dp; 6 leaves room while keeping sums far from the
#: 38-digit limit even over trillions of rows. A value with more decimals stops
#: the job instead of being rounded; pass a larger scale for such data.
DEFAULT_SCALE = 6

_INT = T.DecimalType(38, 0)


def _lit_int(value: int) -> Column:
    return F.lit(value).cast(_INT)


def exact_decimal(col: Column | str, scale: int = DEFAULT_SCALE) -> Column:
    """The value as a decimal with ``scale`` places; an error where it has more places."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast(T.DecimalType(30, scale))
    whole = c.isNull() | (d.cast(T.DoubleType()) == c.cast(T.DoubleType()))
    return F.when(whole, d).otherwise(
        F.raise_error(F.concat(F.lit(f"more than {scale} decimals: "), c.cast("string"))).cast(T.DecimalType(30, scale)))


def scaled(col: Column | str, scale: int = DEFAULT_SCALE) -> Column:
    """The value times 10**scale as an exact integer (decimal(38,0)).

    A double is read through its shortest decimal text, so 0.81 becomes
    exactly 810000 at scale 6.
    """
    return (exact_decimal(col, scale) * _lit_int(10 ** scale)).cast(_INT)


def round_quotient(num: Column, den: Column, mode: str = HALF_UP) -> Column:
    """round(num / den) to a whole number for integer columns num and den.

    Exact for any magnitudes that fit decimal(38,0). NULL when den is 0 or
    either side is NULL, never an error.
    """
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    a = F.abs(num).cast(_INT)
    b = F.abs(den).cast(_INT)
    safe_b = F.when(b != 0, b)
    r = (a % safe_b).cast(_INT)
    # a - r is a multiple of b, so this decimal division is exact.
    q = ((a - r) / safe_b).cast(_INT)
    twice = r * _lit_int(2)
    if mode == HALF_UP:
        bump = twice >= b
    elif mode == HALF_EVEN:
        bump = (twice > b) | ((twice == b) & (F.pmod(q, _lit_int(2)) == 1))
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    rounded = F.when(bump, q + _lit_int(1)).otherwise(q)
    return F.when(safe_b.isNotNull(), (rounded * sign).cast(_INT))


def to_double(units: Column, decimals: int) -> Column:
    """An integer count of 10**-decimals units as the nearest double."""
    return units.cast(T.DoubleType()) / F.lit(float(10 ** decimals))


def exact_mean_round(col: Column | str, decimals: int = 1, mode: str = HALF_UP,
                     scale: int = DEFAULT_SCALE) -> Column:
    """Aggregate: mean of the non-null values rounded exactly; NULL when none."""
    if decimals > scale:
        raise ValueError("decimals must not exceed the input scale")
    total = F.sum(scaled(col, scale))
    count = F.count(col if isinstance(col, Column) else F.col(col))
    den = count.cast(_INT) * _lit_int(10 ** (scale - decimals))
    return to_double(round_quotient(total, den, mode), decimals)


def exact_mean_units(col: Column | str, decimals: int = 1, mode: str = HALF_UP,
                     scale: int = DEFAULT_SCALE) -> Column:
    """Aggregate: the rounded mean as an integer count of 10**-decimals units."""
    total = F.sum(scaled(col, scale))
    count = F.count(col if isinstance(col, Column) else F.col(col))
    return round_quotient(total, count.cast(_INT) * _lit_int(10 ** (scale - decimals)), mode)


def round_sum_over_count(total_units: Column, count: Column, decimals: int = 1,
                         mode: str = HALF_UP, scale: int = DEFAULT_SCALE) -> Column:
    """Round total/count exactly, where total is in 10**-scale units."""
    den = count.cast(_INT) * _lit_int(10 ** (scale - decimals))
    return to_double(round_quotient(total_units, den, mode), decimals)


def exact_mean(col: Column | str, scale: int = DEFAULT_SCALE) -> Column:
    """Aggregate: unrounded mean of the non-null values from an exact decimal sum."""
    return F.avg(exact_decimal(col, scale)).cast(T.DoubleType())


def round_value(col: Column | str, decimals: int = 1, mode: str = HALF_UP,
                scale: int = DEFAULT_SCALE) -> Column:
    """Round a single short-decimal value exactly (e.g. a difference of rounded means)."""
    units = scaled(col, scale)
    return to_double(round_quotient(units, _lit_int(10 ** (scale - decimals)), mode), decimals)


def round_double(col: Column | str, decimals: int, mode: str = HALF_EVEN) -> Column:
    """Round an arbitrary double at ``decimals`` as its decimal text reads.

    Used for statistics that are not short decimals (standard deviations,
    correlations): the double is read through its shortest decimal form and
    rounded with the chosen tie rule.
    """
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast(T.DecimalType(38, 18))
    if mode == HALF_UP:
        return F.round(d, decimals).cast(T.DoubleType())
    return F.bround(d, decimals).cast(T.DoubleType())
