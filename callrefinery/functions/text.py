"""String clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import as_col


def clean(c) -> Column:
    """Trim leading and trailing ASCII spaces (only U+0020) and map '' to null.

    Tabs, no-break spaces and inner spaces are kept; case is unchanged.
    """
    trimmed = F.trim(as_col(c))
    return F.nullif(trimmed, F.lit(""))


def is_blank(c) -> Column:
    """True when the raw value is null or empty after trimming ASCII spaces. Never null."""
    return clean(c).isNull()


def upper_code(c) -> Column:
    """Clean, then upper-case by Unicode rules.  No list of allowed codes."""
    return F.upper(clean(c))


def canonical_key(c) -> Column:
    """Remove every Unicode white-space character and upper-case the rest."""
    return F.upper(F.regexp_replace(as_col(c), r"[\p{IsWhite_Space}]", ""))
