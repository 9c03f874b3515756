"""Typed parsing of raw batch strings.

Every parser first applies ``clean`` and then accepts one textual form only,
gated by a regular expression, so the result does not depend on Spark's ANSI
setting or on the lenient spellings ``cast`` would otherwise accept
(``nan``, ``1.5d``, a tab before a number).  Anything else becomes null; no
parser ever fails a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import as_col
from .text import clean

# Each form ends with \z: $ would also match before a final line ending.
# Whole number with an optional fraction that is cut off: -50, +30, 12.9, -0.5.
LONG_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimal or scientific number, or one of the special values as Java writes them.
DOUBLE_FORM = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"
# yyyy-MM-ddTHH:mm:ss, every field zero-padded, no zone and no fraction.
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_long(c) -> Column:
    """Whole seconds: sign and digits, a fraction cut toward zero; junk or overflow is null."""
    v = clean(c)
    whole = F.regexp_extract(v, r"^([+-]?[0-9]+)", 1)
    return F.when(v.rlike(LONG_FORM), whole.try_cast("bigint"))


def parse_double(c) -> Column:
    """Decimal or scientific number, NaN, Infinity or -Infinity; other text is null."""
    v = clean(c)
    return F.when(v.rlike(DOUBLE_FORM), v.try_cast("double"))


DEFAULT_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
DEFAULT_DATE_PATTERN = "yyyy-MM-dd"


def parse_timestamp(c, pattern: str = DEFAULT_TIMESTAMP_PATTERN) -> Column:
    """Strict second-precision timestamp read as UTC; impossible dates are null.

    The value is read with an explicit UTC designator appended, so the instant
    does not depend on the session time zone.  For the default layout, which
    the regular expression already pins down, Spark's ISO cast does the
    calendar check (November 31 and hour 24 are null) without a formatter.
    """
    v = clean(c)
    with_zone = F.concat(v, F.lit("Z"))
    if pattern == DEFAULT_TIMESTAMP_PATTERN:
        return F.when(v.rlike(TIMESTAMP_FORM), with_zone.try_cast("timestamp"))
    return F.try_to_timestamp(with_zone, F.lit(pattern + "X"))


def parse_date(c, pattern: str = DEFAULT_DATE_PATTERN) -> Column:
    """Strict calendar date; other layouts (2026/10/02) and impossible days are null."""
    v = clean(c)
    if pattern == DEFAULT_DATE_PATTERN:
        return F.when(v.rlike(DATE_FORM), v.try_cast("date"))
    return F.try_to_date(v, pattern)


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def parse_field(c, kind: str, contract=None) -> Column:
    """Typed value of a raw contract column by its contract kind."""
    c = as_col(c)
    if kind == "string":
        return clean(c)
    if kind == "code":
        return F.upper(clean(c))
    if kind == "timestamp":
        return parse_timestamp(c, contract.timestamp_pattern) if contract else parse_timestamp(c)
    if kind == "date":
        return parse_date(c, contract.date_pattern) if contract else parse_date(c)
    if kind == "long":
        return parse_long(c)
    if kind == "double":
        return parse_double(c)
    raise ValueError(f"unknown field kind {kind!r}")
