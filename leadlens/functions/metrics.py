"""Metric expressions: activity rule, ratios and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import _col

# A listing counts as active from its creation until this many days after its
# last update, both ends included.
ACTIVE_DAYS_AFTER_UPDATE = 30


def active_until(updated_at: Column | str, days: int = ACTIVE_DAYS_AFTER_UPDATE) -> Column:
    """Last active day of a listing: its update date plus ``days``."""
    return F.date_add(_col(updated_at), days)


def is_active(
    day: Column | str,
    created_at: Column | str,
    updated_at: Column | str,
    days: int = ACTIVE_DAYS_AFTER_UPDATE,
) -> Column:
    """True when ``created_at <= day <= updated_at + days``; false when a date is NULL."""
    d, c, u = _col(day), _col(created_at), _col(updated_at)
    return F.coalesce(c.isNotNull() & u.isNotNull() & (d >= c) & (d <= active_until(u, days)), F.lit(False))


def days_before(day: Column | str, n: int) -> Column:
    """The date ``n`` days before ``day``."""
    return F.date_sub(_col(day), n)


def zero_fill(count: Column | str) -> Column:
    """A missing count is 0."""
    return F.coalesce(_col(count), F.lit(0))


def _floor_div(num: Column, den: Column) -> Column:
    """Exact integer floor division of two non-negative longs."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def ratio_half_up(num: Column | str, den: Column | str, places: int = 4) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, computed on integers; NULL for den <= 0.

    Rounding a binary float (``round(x, 4)``) can land on the wrong side of a tie,
    e.g. 57/800 = 0.07125; integer arithmetic does not.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    scale = 10**places
    scaled = _floor_div(n * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d > 0, scaled / F.lit(float(scale)))


def mean_half_up(values: Column | str, places: int = 4) -> Column:
    """Aggregate: mean of values already rounded to ``places`` decimals, rounded half up again.

    With s the sum of the values scaled to integers and n their count, the result is
    floor((2s + n) / 2n) / 10^places, exact for any group size. NULLs are ignored.
    """
    scale = 10**places
    v = _col(values)
    s = F.sum(F.round(v * F.lit(scale)).cast("long"))
    n = F.count(v)
    return F.when(n > 0, F.floor((s * 2 + n) / (n * 2)) / F.lit(float(scale)))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Floating ``num / den``, NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
