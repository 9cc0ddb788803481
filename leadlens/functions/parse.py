"""Lenient, exact parsers for the text fields of the raw feeds.

Every parser returns NULL for text it does not accept instead of failing, so
one bad line never aborts a load. All of them are built-in Spark expressions:
they run inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import _col, clean_enum, clean_text

# Patterns end in \z, not $, so a trailing line break never passes.
# Optional minus sign, digits, optional fraction.
PRICE_PATTERN = r"^(-?)([0-9]+)(?:\.([0-9]+))?\z"

# A calendar date YYYY-MM-DD, alone or followed by a space or T and a time of day
# (HH:MM or HH:MM:SS, optional fraction, optional Z or +hh:mm offset).
DATE_PREFIX_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# Wall-clock timestamp: date, space or T, HH:MM[:SS], optional Z or +hh:mm offset.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Spellings of a yes/no flag, after trimming and lower-casing.
FLAG_TRUE = ("yes", "true", "1", "y")
FLAG_FALSE = ("no", "false", "0", "n")


def price_from_clean(t: Column) -> Column:
    """:func:`parse_price` on text that is already trimmed."""
    body = F.when(F.startswith(t, F.lit("-")), F.substring(t, 2, 1 << 30)).otherwise(t)
    whole = F.substring_index(body, ".", 1).try_cast("long")
    first_fraction_digit = F.when(F.contains(body, F.lit(".")), F.substring(F.substring_index(body, ".", -1), 1, 1))
    round_up = F.coalesce(first_fraction_digit >= F.lit("5"), F.lit(False)).cast("long")
    magnitude = F.try_add(whole, round_up)
    signed = F.when(F.startswith(t, F.lit("-")), -magnitude).otherwise(magnitude)
    return F.when(t.rlike(PRICE_PATTERN), signed)


def parse_price(c: Column | str) -> Column:
    """Price text to a whole number, rounded half away from zero; anything else is NULL.

    The value is computed from the digits, not through a float or a fixed-scale
    decimal, so long fractions such as ``12.4999999999999`` round exactly: a
    fraction is at least one half exactly when its first digit is 5 or more.
    """
    return price_from_clean(clean_text(c))


def date_from_clean(t: Column) -> Column:
    """:func:`parse_date_prefix` on text that is already trimmed."""
    return F.when(t.rlike(DATE_PREFIX_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def parse_date_prefix(c: Column | str) -> Column:
    """ISO date at the start of the text (alone or before a time); NULL otherwise.

    ``2024/03/05``, ``2024.03.05`` and impossible dates such as ``2023-02-29`` are NULL.
    """
    return date_from_clean(clean_text(c))


def timestamp_from_clean(t: Column) -> Column:
    """:func:`parse_wallclock_timestamp` on text that is already trimmed.

    The shape is checked once with a regular expression. What remains is a plain timestamp,
    with seconds or without, which Spark converts as a whole.
    """
    whole = F.when(F.substring(t, 17, 1) == ":", F.substring(t, 1, 19)).otherwise(F.concat(F.substring(t, 1, 16), F.lit(":00")))
    return F.when(t.rlike(TIMESTAMP_PATTERN), whole.try_cast("timestamp_ntz"))


def parse_wallclock_timestamp(c: Column | str) -> Column:
    """Timestamp as written, without time zone; a zone mark is ignored, nothing is converted.

    Accepts ``YYYY-MM-DD HH:MM[:SS]`` with a space or ``T`` and an optional ``Z`` or
    ``+hh:mm``. Day-first forms and junk are NULL, and so are out-of-range fields.
    """
    return timestamp_from_clean(clean_text(c))


def parse_flag(c: Column | str) -> Column:
    """Yes/no text to a boolean: yes, true, 1, y are true; no, false, 0, n are false; else NULL."""
    t = clean_enum(c)
    return F.when(t.isin(*FLAG_TRUE), F.lit(True)).when(t.isin(*FLAG_FALSE), F.lit(False))


def parse_iso_date(c: Column | str) -> Column:
    """Strict ``YYYY-MM-DD`` text (a folder name, a claimed data date) to a date, else NULL."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def utc_date(c: Column | str) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def coerce_number(c: Column | str) -> Column:
    """Lenient number parse for imported files: a number becomes its value, anything else NULL.

    A number is decimal digits with an optional sign, point and exponent, within the range of
    a double; names like ``NaN`` and suffixes like ``3d`` are none.
    """
    t = F.trim(_col(c).cast("string"))
    v = F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), t.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)
