"""Text cleanup expressions shared by every staging step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (general category Zs). Staging strips these from
# both ends of every text field; tabs and other control characters stay.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"  # space, no-break space, ogham space mark
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"  # en quad .. hair space
    "\u202f\u205f\u3000"  # narrow no-break, medium mathematical, ideographic space
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Text without Unicode space separators at both ends; NULL stays NULL, case is kept.

    Ids and labels that arrive as numbers become text.
    Most values need no trimming, so the general trim only runs when the first or
    last character is a space separator (a cheap set lookup).
    """
    t = as_text(c)
    separators = [F.lit(ch) for ch in SPACE_SEPARATORS]
    padded = F.substring(t, 1, 1).isin(*separators) | F.substring(t, -1, 1).isin(*separators)
    return F.when(padded, F.btrim(t, F.lit(SPACE_SEPARATORS))).otherwise(t)


def clean_enum(c: Column | str) -> Column:
    """Trim like :func:`clean_text`, then lower-case (enumerations such as property type)."""
    return F.lower(clean_text(c))


def as_text(c: Column | str) -> Column:
    """Cast ids and labels to text."""
    return _col(c).cast("string")
