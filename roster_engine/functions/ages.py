"""Calendar age as Spark Column expressions.

A calendar age subtracts field by field, the way a relational ``age()`` does:
for instants ``a`` (the reference) and ``b`` (the birth), with
``lo = least(a, b)`` and ``hi = greatest(a, b)``::

    d = day(hi) - day(lo), less 1 if hi's time of day is before lo's
    m = 12*(year(hi) - year(lo)) + month(hi) - month(lo), less 1 if d < 0
    if d < 0: d += number of days in lo's month
    years, months, days = m div 12, m mod 12, d   (all negated when b > a)

Fractional age is ``years + months/12 + days/365.25``.  All three terms are
multiples of 1/5844 (12 * 487 = 365.25 * 16 = 5844), so the library keeps
ages as integer *units* of 1/5844 year and divides only when rounding,
which makes sums, spreads and rounding exact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Denominator of exact fractional ages: one year, one month and one day in units.
UNITS_PER_YEAR = 5844
UNITS_PER_MONTH = 487
UNITS_PER_DAY = 16

DEFAULT_AS_OF = _dt.date(2024, 3, 1)


def midnight(as_of) -> Column:
    """``as_of`` (a date, ISO text or date Column) at midnight, as TIMESTAMP_NTZ."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def run_date() -> Column:
    """Today's date in the session time zone."""
    return F.current_date()


def time_of_day_micros(ts: Column) -> Column:
    """Microseconds since midnight of a timestamp."""
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal(8,6): seconds with fraction
    return (F.hour(ts).cast("long") * 3600 + F.minute(ts) * 60) * 1_000_000 + (
        seconds * 1_000_000
    ).cast("long")


def calendar_age(at: Column, birth: Column) -> Column:
    """Struct ``(years, months, days)`` of INT: the calendar age of ``birth`` at ``at``.

    NULL when either side is NULL.  Months lie in -11..11 and days in -30..30;
    all parts are negative for a birth after ``at``.
    """
    lo = F.least(at, birth)
    hi = F.greatest(at, birth)
    sign = F.when(at.isNull() | birth.isNull(), F.lit(None)).when(at < birth, -1).otherwise(1)
    d0 = (
        F.dayofmonth(hi)
        - F.dayofmonth(lo)
        - F.when(time_of_day_micros(hi) < time_of_day_micros(lo), 1).otherwise(0)
    )
    total = (
        (F.year(hi) - F.year(lo)) * 12
        + F.month(hi)
        - F.month(lo)
        - F.when(d0 < 0, 1).otherwise(0)
    )
    days = d0 + F.when(d0 < 0, F.dayofmonth(F.last_day(F.to_date(lo)))).otherwise(0)
    return F.struct(
        (sign * F.call_function("div", total, F.lit(12))).cast("int").alias("years"),
        (sign * (total % 12)).cast("int").alias("months"),
        (sign * days).cast("int").alias("days"),
    )


def age_years(at: Column, birth: Column) -> Column:
    """Whole years of the calendar age (INT), as ``date_part('year', age(...))``."""
    return calendar_age(at, birth).getField("years")


def age_units(at: Column, birth: Column) -> Column:
    """Exact fractional age in units of 1/5844 year (BIGINT)."""
    age = calendar_age(at, birth)
    return (
        (age.getField("years").cast("long") * 12 + age.getField("months")) * UNITS_PER_MONTH
        + age.getField("days") * UNITS_PER_DAY
    )


def units_to_years(units: Column) -> Column:
    """Fractional years as DOUBLE from age units (for approximate outputs)."""
    return units.cast("double") / UNITS_PER_YEAR
