"""Data quality: rule splits into clean and quarantined rows, rule counts, and column tests.

A rule is a boolean column that is true when the row passes; a rule that
evaluates to NULL fails, so no row ever drops out of both outputs. Every
check here is one scan (plus one aggregate where it counts), never a loop of
actions over the rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.timing import ts_lit


@dataclass(frozen=True)
class Rule:
    """A named row predicate; only critical rules reject a row."""
    name: str
    passes: Column
    critical: bool = True


def not_null_rule(column: str, critical: bool = True) -> Rule:
    return Rule(f"{column}_NOT_NULL", F.col(column).isNotNull(), critical)


def in_domain_rule(column: str, values: Sequence, critical: bool = True) -> Rule:
    return Rule(f"{column}_IN_DOMAIN", F.col(column).isin(list(values)), critical)


def in_range_rule(column: str, low, high, critical: bool = True) -> Rule:
    return Rule(f"{column}_IN_RANGE", F.col(column).between(low, high), critical)


def all_pass(rules: Sequence[Rule]) -> Column:
    """True when every critical rule passes (NULL fails); true with no rules."""
    ok = F.lit(True)
    for r in rules:
        if r.critical:
            ok = ok & F.coalesce(r.passes, F.lit(False))
    return ok


def flag_by_rules(df: DataFrame, rules: Sequence[Rule], reason: str,
                  column: str = "dlq_reason") -> DataFrame:
    """Add ``dlq_reason``: NULL on clean rows, ``reason`` where a critical rule fails."""
    return df.withColumn(column, F.when(all_pass(rules), F.lit(None).cast("string"))
                         .otherwise(F.lit(reason)))


def split_by_rules(df: DataFrame, rules: Sequence[Rule], reason: str = "FAILED_QUALITY_CHECK"):
    """(clean, dirty) from the same flagged rows; clean plus dirty is the input."""
    flagged = flag_by_rules(df, rules, reason)
    return (flagged.filter(F.col("dlq_reason").isNull()).drop("dlq_reason"),
            flagged.filter(F.col("dlq_reason").isNotNull()))


def rule_failure_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Passed and failed rows per rule (critical or not) from one aggregate, then unpivoted."""
    aggs = []
    for i, r in enumerate(rules):
        ok = F.coalesce(r.passes, F.lit(False))
        aggs += [F.count_if(ok).alias(f"p{i}"), F.count_if(~ok).alias(f"f{i}")]
    counted = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(r.name).alias("rule_name"), F.col(f"p{i}").alias("passed"),
                              F.col(f"f{i}").alias("failed")) for i, r in enumerate(rules)])
    out = counted.select(F.inline(rows))
    return out.withColumn("status", F.when(F.col("failed") == 0, "PASS").otherwise("FAIL"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values with their row counts (test ``unique``)."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") > 1)
              .select(F.lit("unique").alias("test"), F.col(column).cast("string").alias("value"),
                      "occurrences"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row with the NULL count when there are any (test ``not_null``)."""
    return (df.agg(F.count_if(F.col(column).isNull()).alias("occurrences"))
              .filter(F.col("occurrences") > 0)
              .select(F.lit("not_null").alias("test"), F.lit(None).cast("string").alias("value"),
                      "occurrences"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside the accepted list, with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def check_relationships(child: DataFrame, parent_keys: DataFrame, key: str,
                        parent_key: str | None = None) -> DataFrame:
    """Non-NULL foreign keys with no parent, with their child row counts."""
    parent_key = parent_key or key
    parents = parent_keys.select(F.col(parent_key).alias(key)).distinct()
    orphans = child.filter(F.col(key).isNotNull()).join(parents, key, "left_anti")
    return orphans.groupBy(key).agg(F.count(F.lit(1)).alias("charges"))


def check_range(df: DataFrame, column: str, low=None, high=None, where: Column | None = None) -> DataFrame:
    """Rows outside the inclusive bounds under an optional row condition; NULL passes."""
    out_of = F.lit(False)
    if low is not None:
        out_of = out_of | (F.col(column) < low)
    if high is not None:
        out_of = out_of | (F.col(column) > high)
    cond = F.coalesce(out_of, F.lit(False))
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    return df.filter(cond)


def check_text(df: DataFrame, keys: Sequence[str], checks: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per failing (row, column): ``checks`` are (column, full-match pattern, severity).

    NULL passes. All columns are tested in one pass with an array of candidate
    failures per row.
    """
    fails = F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).rlike(p),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                        F.lit(sev).alias("severity")))
        for c, p, sev in checks])
    return (df.select(*keys, F.explode(F.filter(fails, lambda x: x.isNotNull())).alias("f"))
              .select(*keys, "f.column_name", "f.value", "f.severity"))


def null_completeness(df: DataFrame, columns: Sequence[str], limit: float = 1.0) -> DataFrame:
    """Rows, NULLs and NULL percent (2 places, half up) per column; FAIL above the limit."""
    counted = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                     for i, c in enumerate(columns)])
    out = counted.select("rows", F.inline(rows))
    pct = F.when(F.col("rows") > 0,
                 F.round(F.col("nulls").cast("decimal(38,6)") * 100 / F.col("rows"), 2))
    return out.select("column_name", "rows", "nulls", pct.cast("decimal(5,2)").alias("null_percent"),
                      F.when(pct > F.lit(limit), "FAIL").otherwise("PASS").alias("status"))


def volume_anomaly(daily: DataFrame, table: str = "table_name", day: str = "day",
                   rows: str = "rows", window: int = 7, ratio: float = 0.5) -> DataFrame:
    """Flag days whose count is under ``ratio`` of the mean of the table's previous loaded days."""
    from pyspark.sql.window import Window

    w = Window.partitionBy(table).orderBy(day).rowsBetween(-window, -1)
    prior = F.avg(rows).over(w)
    return daily.select(table, day, rows, prior.cast("double").alias("prior_mean"),
                        F.coalesce(prior.isNotNull() & (F.col(rows) < F.lit(ratio) * prior),
                                   F.lit(False)).alias("is_anomaly"))


def freshness_status(hours: Column, stale_above: int = 24, warn_above: int = 12) -> Column:
    return F.when(hours > stale_above, "STALE").when(hours > warn_above, "WARNING").otherwise("FRESH")


def as_of_filter(column: str, as_of, span_expr: str) -> Column:
    """``column`` within [as_of - span, as_of]."""
    end = ts_lit(as_of)
    return (F.col(column) >= end - F.expr(f"INTERVAL {span_expr}")) & (F.col(column) <= end)


def conform_table(df: DataFrame, types: dict[str, str], zones: dict[str, tuple[str, str]] | None = None):
    """Type text columns safely and shift time zones; return (typed rows, failed-conversion counts).

    Each ``types`` column is trimmed and converted with ``try_cast`` (dates with
    ``try_to_date``), so a text that is not a valid value becomes NULL instead
    of failing the job. ``zones`` maps a timestamp column to (output name,
    zone): the instant shown as wall-clock time in that zone
    (``timestamp_ntz``). The counts row holds, per converted column, the
    non-NULL texts that became NULL, from the same single pass.
    """
    typed = {}
    for c, t in types.items():
        text = F.trim(F.col(c))
        typed[c] = (F.expr(f"try_to_date(trim(`{c}`), 'yyyy-MM-dd')") if t == "date"
                    else text.try_cast(t))
    out = df.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in df.columns],
                    *[F.convert_timezone(F.lit("UTC"), F.lit(z), F.col(c).cast("timestamp_ntz")).alias(name)
                      for c, (name, z) in (zones or {}).items()])
    failures = df.agg(*[F.count_if(F.col(c).isNotNull() & typed[c].isNull()).alias(c) for c in types])
    return out, failures
