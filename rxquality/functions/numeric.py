"""Exact rounding of ratios and means.

Rates are counts over counts, so they are rounded in integer arithmetic: the
result is the same on every engine and never suffers binary floating point.
Half-up is used for stored decimals (rates, PDC values); half-to-even where a
report follows the usual "round to nearest, ties to even" convention.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_decimal(units: Column, places: int, precision: int) -> Column:
    return (units.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))) \
        .cast(f"decimal({precision},{places})")


def _div_floor(num: Column, den: Column) -> Column:
    """Floor of num / den for long num >= 0 and den > 0, without floating point."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def ratio_half_up(num, den, places: int, precision: int) -> Column:
    """``num / den`` rounded half-up to ``places`` as decimal(precision, places).

    Inputs are non-negative whole numbers; NULL unless ``den > 0``.  Computed
    as ``(2 * 10^p * num + den) div (2 * den)`` units of 10^-p.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    safe_den = F.when(den > 0, den).otherwise(F.lit(1).cast("long"))
    units = _div_floor(F.lit(2 * 10 ** places) * num + safe_den, F.lit(2) * safe_den)
    return F.when(den > 0, _to_decimal(units, places, precision))


def _half_even_units(num: Column, den: Column) -> Column:
    """num / den rounded half to even to a whole number (num >= 0, den > 0)."""
    q = _div_floor(num, den)
    twice_r = F.pmod(num, den) * 2
    return (F.when(twice_r > den, q + 1)
            .when((twice_r == den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
            .otherwise(q))


def ratio_half_even(num, den, places: int, precision: int) -> Column:
    """``num / den`` rounded half-to-even to ``places``; NULL unless ``den > 0``."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    safe_den = F.when(den > 0, den).otherwise(F.lit(1).cast("long"))
    units = _half_even_units(num * F.lit(10 ** places), safe_den)
    return F.when(den > 0, _to_decimal(units, places, precision))


def decimal_units(c, scale: int) -> Column:
    """A decimal column as a whole number of 10^-scale units (exact)."""
    return (_col(c) * F.lit(10 ** scale)).cast("long")


def mean_half_even(sum_units, count, places_in: int, places_out: int,
                   precision: int) -> Column:
    """Mean of values given as a sum of 10^-places_in units over ``count``
    values, rounded half-to-even to ``places_out`` (>= places_in)."""
    num = _col(sum_units).cast("long") * F.lit(10 ** (places_out - places_in))
    den = _col(count).cast("long")
    safe_den = F.when(den > 0, den).otherwise(F.lit(1).cast("long"))
    return F.when(den > 0, _to_decimal(_half_even_units(num, safe_den), places_out, precision))
