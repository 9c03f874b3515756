"""Column expressions: clean-up, strict parsing and the record fingerprint."""

from .fingerprint import canonical_text, record_hash
from .parse import parse_date, parse_double, parse_field, parse_long, parse_timestamp, utc_date
from .text import canonical_key, clean, is_blank, upper_code

__all__ = [
    "canonical_key",
    "canonical_text",
    "clean",
    "is_blank",
    "parse_date",
    "parse_double",
    "parse_field",
    "parse_long",
    "parse_timestamp",
    "record_hash",
    "upper_code",
    "utc_date",
]
