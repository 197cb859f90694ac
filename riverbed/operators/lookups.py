"""Reference-data lookups: point-in-time joins, key resolution, small-table lookups and fallbacks.

Point-in-time joins find the version with ``start <= t < end``, where a NULL end
is open, by sorting facts and versions together rather than comparing them pair by pair. Small reference tables are broadcast only after
their row count is checked against a bound; above it the join is left to the
planner (sort-merge or adaptive broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbed.functions.timing import OPEN_END, ts_lit
from riverbed.sources.sinks import write_table

#: Largest reference table broadcast without question (rows).
BROADCAST_ROWS = 1_000_000


class OverlappingVersionsError(ValueError):
    """A fact matched more than one version of a reference row."""


class LookupTooLargeError(ValueError):
    """A lookup table is over its row limit."""


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise leave it to the planner.

    The count is one cheap job over the reference table (never over facts).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def as_of_join(facts: DataFrame, versions: DataFrame, fact_key: Column, key: str, t: str, start: str, end: str,
               bucket: str = "day") -> DataFrame:
    """Left join of each fact with the version of its key that is valid at ``t``: the latest to have started, unless it has ended.

    Facts and versions of a key are sorted into one stream, in which each fact
    takes the last version before it. A key's stream is cut into buckets of time,
    so a hot key is spread over many tasks; each bucket starts with the version
    that the ones before it ended with, worked out from one row per key and bucket.
    Every column of ``versions`` but the key is added. Facts without a key or a time match nothing.
    """
    spark, names = facts.sparkSession, [c for c in versions.columns if c != key]
    facts = facts.select(fact_key.alias("k"), F.col(t).cast("timestamp").alias("t"), F.struct("*").alias("fact"))
    facts = spark.read.schema(facts.schema).parquet(write_table(facts, "facts_to_look_up"))  # read twice below
    at = F.date_trunc(bucket, "t").alias("b")
    usable = F.col("k").isNotNull() & F.col("t").isNotNull()
    asked = facts.filter(usable).select("k", at, "t", F.lit(2).alias("turn"), "fact")
    version = F.struct(*names).alias("version")
    known = versions.select(F.col(key).alias("k"), F.col(start).cast("timestamp").alias("t"), version).filter(usable).select("k", at, "t", F.lit(1).alias("turn"), "version")

    along = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = known.select("k", "b", "t", "version").unionByName(asked.select("k", "b").distinct(), allowMissingColumns=True)
    buckets = buckets.groupBy("k", "b").agg(F.max_by("version", "t").alias("version"))
    carried = buckets.select("k", "b", F.col("b").alias("t"), F.lit(0).alias("turn"), F.last("version", ignorenulls=True).over(along).alias("version"))

    stream = asked.unionByName(known.unionByName(carried), allowMissingColumns=True)
    so_far = Window.partitionBy("k", "b").orderBy("t", "turn").rowsBetween(Window.unboundedPreceding, 0)
    found = stream.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).filter("turn = 2").select("t", "fact", "version")
    found = found.unionByName(facts.filter(~usable).select("t", "fact"), allowMissingColumns=True)
    ended = F.coalesce(F.col("version")[end].cast("timestamp") <= F.col("t"), F.lit(False))
    return found.select("fact.*", *[F.when(~ended, F.col("version")[c]).alias(c) for c in names])


def versions_overlap(ref: DataFrame, key: str, start: str, end: str) -> bool:
    """Whether any two versions of one key overlap (a window pass over the reference only)."""
    e = F.coalesce(F.col(end), ts_lit(OPEN_END))
    w = Window.partitionBy(key).orderBy(start)
    prior_end = F.max(e).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return not ref.select((prior_end > F.col(start)).alias("o")).filter("o").isEmpty()


def temporal_join(facts: DataFrame, ref: DataFrame, fact_key: Column, ref_key: str, t: str,
                  start: str = "effective_date", end: str = "expiry_date", fact_id: str | None = None,
                  guard: bool = True) -> DataFrame:
    """Point-in-time left join that refuses to add rows through overlapping versions.

    The guard first checks the reference for overlapping versions (cheap);
    only if some exist does it count facts matching more than one version,
    and then raises instead of returning a widened result.
    """
    if guard and versions_overlap(ref, ref_key, start, end):
        ids, r = fact_id or t, ref.withColumn("_end", F.coalesce(F.col(end), ts_lit(OPEN_END)))
        valid = (fact_key == r[ref_key]) & (r[start] <= facts[t]) & (facts[t] < r["_end"])
        if not facts.join(r, valid).groupBy(ids).count().filter("count > 1").isEmpty():
            raise OverlappingVersionsError("facts match more than one reference version")
    return as_of_join(facts, ref, fact_key, ref_key, t, start, end)


def resolve_dimension(facts: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, t: str,
                      start: str = "effective_start_date", end: str = "effective_end_date") -> DataFrame:
    """The same point-in-time left join with no guard: of overlapping versions the latest to have started counts."""
    return as_of_join(facts, dim, fact_key, dim_key, t, start, end)


def resolve_surrogate_key(facts: DataFrame, dim: DataFrame, fact_key: Column, key_name: str, dim_key: str,
                          sk: str, t: str, start: str, end: str, default: str = "-1") -> DataFrame:
    """Surrogate key of the version valid at ``t``; a miss gives ``default`` and a warning."""
    j = as_of_join(facts, dim.select(dim_key, sk, start, end), fact_key, dim_key, t, start, end)
    hit = F.col(sk).isNotNull()
    return (j.withColumn(f"{sk}_warning", F.when(hit, F.lit(None).cast("string"))
                         .otherwise(F.lit(f"MISSING_SURROGATE_KEY_{key_name}")))
             .withColumn(sk, F.coalesce(F.col(sk), F.lit(default).cast(dim.schema[sk].dataType)))
             .drop(start, end))


def resolve_business_key(facts: DataFrame, ref: DataFrame, fact_key: Column, key_name: str, ref_key: str,
                         value: str, t: str, start: str, end: str, default: str = "UNMAPPED") -> DataFrame:
    """Business value of the reference version valid at ``t``.

    A miss, or a match whose value is NULL, gives ``default`` and
    ``<value>_warning`` = ``MISSING_BUSINESS_KEY_<key>``.
    """
    j = as_of_join(facts, ref.select(ref_key, value, start, end), fact_key, ref_key, t, start, end)
    return (j.withColumn(f"{value}_warning", F.when(F.col(value).isNull(),
                                                     F.lit(f"MISSING_BUSINESS_KEY_{key_name}")))
             .withColumn(value, F.coalesce(F.col(value), F.lit(default)))
             .drop(start, end))


def apply_fallback(df: DataFrame, column: str, default, warn: bool = True,
                   warning: str | None = None) -> DataFrame:
    """Fill NULL lookups with ``default``; warn only where the value was NULL."""
    out = df
    if warn:
        out = out.withColumn(warning or f"{column}_warning",
                             F.when(F.col(column).isNull(), F.lit(f"MISSING_LOOKUP_{column.upper()}")))
    return out.withColumn(column, F.coalesce(F.col(column), F.lit(default)))


def lookup_small(df: DataFrame, ref: DataFrame, key: str, ref_key: str, value: str, out: str,
                 max_rows: int = 100_000) -> DataFrame:
    """Look up ``value`` from a small reference table; keys compare as text, one value per key.

    A reference table over ``max_rows`` rows is refused (it is not small); the
    accepted one is broadcast, so the facts are never shuffled.
    """
    n = ref.limit(max_rows + 1).count()
    if n > max_rows:
        raise LookupTooLargeError(f"lookup table has more than {max_rows} rows")
    one = (ref.groupBy(F.col(ref_key).cast("string").alias("_lk"))
              .agg(F.min(value).alias(out)))
    return df.join(F.broadcast(one), F.col(key).cast("string") == F.col("_lk"), "left").drop("_lk")


def resolve_hierarchy(df: DataFrame, hierarchy: DataFrame, child: str, parent: str,
                      default: str = "UNMAPPED_PARENT") -> DataFrame:
    """One parent level per child; a child without one gets ``default`` and an orphan warning."""
    h = hierarchy.select(F.col(child).alias("_c"), F.col(parent).alias("_p")).distinct()
    j = df.join(h, df[child] == h["_c"], "left")
    return (j.withColumn(f"{parent}_warning", F.when(F.col("_c").isNull(), F.lit("ORPHANED_CHILD_NODE")))
             .withColumn(parent, F.coalesce(F.col("_p"), F.lit(default)))
             .drop("_c", "_p"))
