"""Governance: masking tagged columns, row-level entitlements, publishing without sensitive columns.

These produce masked or filtered datasets for a role given as an argument;
they do not stop anyone reading the source files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.timing import ts_lit
from riverbed.operators.lookups import checked_broadcast

#: Roles that always see unmasked values and every row.
EXEMPT_ROLES = ["DATA_STEWARD", "ACCOUNTADMIN"]
#: Role allowed to see the local part of email addresses.
EMAIL_LOCAL_ROLE = "PII_ADMIN_ROLE"


def mask_email_hash(c: Column) -> Column:
    return F.sha2(c, 256)


def mask_email_local(c: Column) -> Column:
    return F.regexp_replace(c, r"^[^@]*@", "*****@")


def mask_phone(c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit("***-***-"), _last(c, 4)))


def mask_card(c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit("XXXX-XXXX-XXXX-"), _last(c, 4)))


def _last(c: Column, n: int) -> Column:
    """The last ``n`` characters (the whole text when shorter)."""
    return F.when(F.length(c) <= n, c).otherwise(F.substring(c, -n, n))


MASKS = {"email_hash": mask_email_hash, "email_local": mask_email_local,
         "phone": mask_phone, "card": mask_card}


def mask_table(df: DataFrame, tags: Mapping[str, str], role: str) -> DataFrame:
    """Mask each tagged column (``column -> mask name``) unless the role is exempt.

    NULL stays NULL; values are not trimmed or case-folded first.
    """
    out = []
    for c in df.columns:
        tag = tags.get(c)
        exempt = role in EXEMPT_ROLES or (tag == "email_local" and role == EMAIL_LOCAL_ROLE)
        if tag is None or exempt:
            out.append(F.col(c))
        else:
            out.append(MASKS[tag](F.col(c)).alias(c))
    return df.select(*out)


def filter_by_entitlement(df: DataFrame, region: str, grants: DataFrame, role: str) -> DataFrame:
    """Rows whose region the role is granted (or ``ALL``); every row for exempt roles.

    A semi join against the role's grants, so repeated grants add no rows and
    a NULL region matches only ``ALL``.
    """
    if role in EXEMPT_ROLES:
        return df
    mine = grants.filter(F.col("role_name") == role).select(F.col("region_name").alias("_g")).distinct()
    cond = (F.col("_g") == F.lit("ALL")) | (F.col(region) == F.col("_g"))
    return df.join(checked_broadcast(mine), cond, "left_semi")


def publish_columns(df: DataFrame, exclude: Sequence[str], run_id: str, revision: str | None,
                    as_of: dt.datetime) -> DataFrame:
    """Drop excluded columns (names compared ignoring case) and stamp audit columns."""
    drop = {e.lower() for e in exclude}
    keep = [c for c in df.columns if c.lower() not in drop]
    return df.select(*keep, ts_lit(as_of).alias("published_at"), F.lit(run_id).alias("run_id"),
                     F.lit(revision or "UNKNOWN_COMMIT").alias("revision"))
