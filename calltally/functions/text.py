"""Strict parsing of exported strings. Malformed input returns null and never raises, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The ASCII file, group, record and unit separators, which legacy databases leave around text.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"

# Spark's casts also accept "2026" as a date and control characters around numbers, so validate the format first.
_INTEGER_PATTERN = r"\s*+[+-]?[0-9]++\s*+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def first_number(text: Column) -> Column:
    """Extract the first run of ASCII digits as a number: ``A2047``, ``AGT-2047`` and ``A00002047`` all return 2047."""
    return null_if_empty(F.regexp_extract(text, "[0-9]+", 0)).try_cast("bigint")


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer, allowing a sign and surrounding ASCII whitespace."""
    return _cast_if_matches(text, _INTEGER_PATTERN, data_type)


def parse_flag(text: Column) -> Column:
    """Parse an integer as a boolean: 0 is false and nonzero is true. Words such as ``true`` return null."""
    return parse_integer(text) != 0


def parse_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss`` into ``timestamp_ntz``."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_note(text: Column) -> Column:
    """Trim free text. Empty strings become null, while whitespace-only strings become empty."""
    return F.btrim(null_if_empty(text), F.lit(WHITESPACE + SEPARATOR_CONTROLS))


def is_null_or_empty(text: Column) -> Column:
    """Return whether the string is null or empty."""
    return null_if_empty(text).isNull()


def topic_of(reason: Column) -> Column:
    """Normalize a call reason by trimming spaces and lowercasing. Return null if the result is empty."""
    return null_if_empty(F.lower(F.trim(reason)))
