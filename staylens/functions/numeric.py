"""Numeric expressions: exact rounding, distances and binning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_scaled(c, decimals: int) -> Column:
    """Round like NumPy: ``rint(x * 10^d) / 10^d`` (halves of the scaled binary value to even)."""
    scale = float(10 ** decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c, decimals: int) -> Column:
    """SQL ``ROUND``: halves away from zero."""
    return F.round(_col(c), decimals)


def printf_cell(c, decimals: int = 4) -> Column:
    """The integer that ``printf('%.4f', x)`` prints, times 10^4, exactly.

    printf rounds the exact binary value of ``x`` (ties to even), which
    differs from decimal rounding of its shortest text.  The scaled product
    is split into a double ``p`` and its exact rounding error (Dekker's
    two-product; 10^d needs no split below 2^26), and the error decides the
    cases where ``p`` sits on a half.
    """
    x = _col(c)
    scale = float(10 ** decimals)
    p = x * F.lit(scale)
    split = F.lit(134217729.0) * x
    xh = split - (split - x)
    xl = x - xh
    err = (xh * F.lit(scale) - p) + xl * F.lit(scale)
    n = F.floor(p)
    frac = p - n
    return (F.when(x.isNull(), F.lit(None).cast("bigint"))
            .when(frac > 0.5, n + 1)
            .when(frac < 0.5, n)
            .when(err > 0, n + 1)
            .when(err < 0, n)
            .when(F.pmod(n, F.lit(2)) == 0, n)
            .otherwise(n + 1)).cast("bigint")


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = 6371.0) -> Column:
    """Great-circle distance in km; null if any coordinate is null."""
    la1, lo1 = F.radians(_col(lat1)), F.radians(_col(lon1))
    la2, lo2 = F.radians(_col(lat2)), F.radians(_col(lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def widen_constant_range(lo, hi) -> tuple[Column, Column]:
    """A zero-width range becomes [lo - 0.5, hi + 0.5]."""
    lo, hi = _col(lo), _col(hi)
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi))
