"""Exact rounding of integer ratios.

Rounding an average or a fractional age through DOUBLE gives wrong answers on
ties (``round(20.025, 2)`` depends on the binary value), so the reports keep
integer numerators and denominators and round with integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column | int, scale: int, precision: int = 10) -> Column:
    """``num / den`` rounded to ``scale`` places, half away from zero, as DECIMAL.

    ``num`` and ``den`` are integer Columns (``den`` > 0).  NULL when either is
    NULL.  The result type is ``DECIMAL(precision, scale)``.
    """
    den = den if isinstance(den, Column) else F.lit(den)
    factor = 10**scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    sign = F.when(n < 0, F.lit(-1)).otherwise(F.lit(1))
    q = F.call_function("div", F.abs(n) * (2 * factor) + d, d * 2)
    scaled = (sign * q).cast("decimal(38,0)")
    return (scaled / F.lit(factor).cast("decimal(38,0)")).cast(f"decimal({precision},{scale})")
