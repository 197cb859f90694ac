"""Column expressions for hashed keys and change-detection hashes.

All of them are built-in Spark expressions (``md5``, ``concat_ws``,
``coalesce``), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that stands for NULL inside a surrogate key (the dbt-utils convention).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"
#: Text that stands for NULL inside a change-detection hash.
HASH_DIFF_NULL = "~~DBT_NULL_VALUE~~"
#: Layout used whenever a timestamp takes part in a hash.
HASH_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c) -> Column:
    """Text form of a key part: timestamps in the fixed hash layout, all else cast."""
    return _col(c).cast("string")


def ts_text(c) -> Column:
    return F.date_format(_col(c), HASH_TS_FORMAT)


def md5_text(c) -> Column:
    """Lower-case hex MD5 of a value's text form."""
    return F.md5(as_text(c))


def unknown_member_key() -> Column:
    """The key shared by every unknown (-1) dimension member."""
    return F.md5(F.lit("-1"))


def surrogate_key(*cols) -> Column:
    """MD5 of the parts joined by '-', NULL parts written as a fixed token."""
    parts = [F.coalesce(as_text(c), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def hash_diff(*cols) -> Column:
    """MD5 of the parts joined by '|', NULL parts written as a fixed token.

    The separator keeps ('ab', 'c') apart from ('a', 'bc'); with no columns the
    hash is NULL.
    """
    if not cols:
        return F.lit(None).cast("string")
    parts = [F.coalesce(as_text(c), F.lit(HASH_DIFF_NULL)) for c in cols]
    return F.md5(F.concat_ws("|", *parts))
