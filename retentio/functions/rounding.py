"""Rounding and time-difference helpers.

Two kinds of rounding are used across the library:

* ``round_half_even`` rounds a floating value the way NumPy does
  (``rint(x * 10**k) / 10**k``); model outputs such as probabilities use it.
* ``ratio_half_even`` rounds an exact ratio of integers or decimals with exact
  ties-to-even, so money and day values do not depend on binary rounding or on
  the order in which partial sums were combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def round_half_even(col: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimals, ties to even on the scaled value."""
    factor = float(10**scale)
    return F.rint(col * F.lit(factor)) / F.lit(factor)


def scaled_half_even(num: Column, den: Column, scale: int) -> Column:
    """Exact ``round(num / den * 10**scale)`` with ties to even, as a long.

    ``num`` and ``den`` must be integral or decimal columns (at most 6 decimals).
    The quotient comes from integral division and the remainder decides the
    rounding, so no binary rounding happens on the way. Null when ``den`` is 0.
    """
    a = num.cast("decimal(38,6)") * F.lit(10**scale).cast("decimal(20,0)")
    b = F.when(den.cast("decimal(38,6)") != 0, den.cast("decimal(38,6)"))
    q = F.call_function("div", a, b)
    rem = a - q.cast("decimal(38,0)") * b
    twice = F.abs(rem) * F.lit(2)
    direction = (F.signum(a) * F.signum(b)).cast("long")
    bump = (
        F.when(twice > F.abs(b), direction)
        .when((twice == F.abs(b)) & (F.pmod(q, F.lit(2)) != 0), direction)
        .otherwise(F.lit(0).cast("long"))
    )
    return q + bump


def ratio_half_even(num: Column, den: Column, scale: int) -> Column:
    """Exact ``round(num / den, scale)`` with ties to even, as a double."""
    return scaled_half_even(num, den, scale).cast("double") / F.lit(float(10**scale))


def micros_between(end: Column, start: Column) -> Column:
    """Whole microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def days_between(end: Column, start: Column) -> Column:
    """Fractional days from ``start`` to ``end`` (timestamps), unrounded double."""
    return micros_between(end, start).cast("double") / F.lit(float(MICROS_PER_DAY))


def hundredths_of_day(micros: Column) -> Column:
    """A microsecond span in whole hundredths of a day, exact ties to even."""
    return scaled_half_even(micros, F.lit(MICROS_PER_DAY).cast("long"), 2)


def exact_days_rounded(micros: Column, scale: int = 2) -> Column:
    """Round a microsecond span to ``scale`` decimals of a day, exact ties to even."""
    return ratio_half_even(micros, F.lit(MICROS_PER_DAY).cast("long"), scale)


def money(dec: Column, scale: int = 2) -> Column:
    """Round an exact decimal amount half-to-even and return it as a double."""
    return F.bround(dec, scale).cast("double")
