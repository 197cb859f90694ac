"""Text parsing helpers: boolean flags, whole numbers, NULL tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts read as true and false by flag parsing (compared case-insensitively).
TRUE_WORDS = ["true", "yes", "1", "t", "y", "on"]
FALSE_WORDS = ["false", "no", "0", "f", "n", "off"]
#: Field values a loader treats as missing.
NULL_TOKENS = ["", "NULL", "null"]
#: Well-formed email address, anchored on the whole text (\z rejects a trailing newline).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flag(c) -> Column:
    """true/yes/1/t/y/on → true, false/no/0/f/n/off → false, anything else NULL."""
    low = F.lower(_col(c))
    return (F.when(low.isin(TRUE_WORDS), F.lit(True))
            .when(low.isin(FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def safe_int(c) -> Column:
    """Trimmed text read as an int, NULL when it is not a whole number."""
    return F.trim(_col(c)).try_cast("int")


def null_token(c) -> Column:
    """NULL for empty, NULL and null texts; the text unchanged otherwise."""
    col = _col(c)
    return F.when(col.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def full_match(c, pattern: str) -> Column:
    return _col(c).rlike(pattern)
