"""Change-data-capture merges as pure functions from (state, changes) to the next state.

Plain Parquet has no MERGE, so each merge returns the next version of the
table and the caller writes it to a fresh folder. Every operator is built from
joins, aggregates and windows that Catalyst plans; none collects a group to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbed.functions.timing import ts_lit, EPOCH, OPEN_END


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, compared left to right (NULL least).

    A rank-1 filter over a window: Spark plans it with a partial top-1 per key
    before the shuffle (``WindowGroupLimit``), so each partition sends at most
    one row per key and a hot key costs no more than any other. Put unique
    lineage columns last in ``order`` to make ties deterministic.
    """
    return _top_per_key(df, keys, [_col(o).desc_nulls_last() for o in order])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the least by ``order``, compared left to right (NULL least)."""
    return _top_per_key(df, keys, [_col(o).asc_nulls_first() for o in order])


#: Largest change set merged by broadcasting it against the target (rows).
BROADCAST_CHANGES = 2_000_000


def merge_latest(target: DataFrame, changes: DataFrame, key: str, ts: str,
                 update_cols: Sequence[str] | None = None, allow_equal: bool = False,
                 insert_values: dict[str, Column] | None = None,
                 broadcast_rows: int = BROADCAST_CHANGES) -> DataFrame:
    """Upsert one winner per key into the target when it is strictly newer.

    ``changes`` must already hold one row per key (see :func:`latest_per_key`)
    with the target's columns. A matched key takes the change's ``update_cols``
    (all columns by default) only when the change's ``ts`` is later than the
    stored one (or equal, with ``allow_equal`` for repairs); an older or equal
    record changes nothing, so re-applying a batch is a no-op. Unmatched keys are
    inserted, with ``insert_values`` overriding columns of inserted rows.

    A change set of at most ``broadcast_rows`` rows (counted first) is
    broadcast: the target streams through a hash join and is never shuffled,
    and inserts are the changes whose keys the target lacks. Larger change
    sets use a full outer join.
    """
    cols = target.columns
    update_cols = list(update_cols) if update_cols is not None else [c for c in cols if c != key]
    insert_values = insert_values or {}
    changes = changes.select(*cols)
    small = changes.limit(broadcast_rows + 1).count() <= broadcast_rows
    t = target.alias("t")
    c = (F.broadcast(changes) if small else changes).alias("c")
    newer = (F.col(f"c.{ts}") >= F.col(f"t.{ts}")) if allow_equal else (F.col(f"c.{ts}") > F.col(f"t.{ts}"))
    is_update = F.col(f"c.{key}").isNotNull() & newer

    def kept_or_updated(name: str) -> Column:
        tv, cv = F.col(f"t.{name}"), F.col(f"c.{name}")
        return F.when(is_update, cv).otherwise(tv) if name in update_cols else tv

    def inserted(name: str) -> Column:
        return insert_values.get(name, F.col(name))

    if small:
        updated = t.join(c, F.col(f"t.{key}") == F.col(f"c.{key}"), "left").select(
            *[kept_or_updated(n).alias(n) for n in cols])
        matched = target.select(key).join(F.broadcast(changes.select(key)), key, "left_semi")
        fresh = changes.join(matched, key, "left_anti").select(*[inserted(n).alias(n) for n in cols])
        return updated.unionByName(fresh)
    joined = t.join(c, F.col(f"t.{key}") == F.col(f"c.{key}"), "full_outer")
    is_insert = F.col(f"t.{key}").isNull()
    out = []
    for name in cols:
        ins = insert_values.get(name, F.col(f"c.{name}"))
        out.append(F.when(is_insert, ins).otherwise(kept_or_updated(name)).alias(name))
    return joined.select(*out)


def merge_scd1(target: DataFrame, feed: DataFrame, key: str, value: str, seq: str,
               action: str, changed_at: str) -> DataFrame:
    """Type 1 merge of an INSERT/DELETE change feed, in ``seq`` order.

    Within one ``seq`` a DELETE applies before an INSERT. An INSERT sets the
    value (NULL included), clears ``is_deleted`` and creates a missing row; a
    DELETE flags an existing row and is ignored for a key with no row. The
    target (``key, value, is_deleted, last_seq, last_changed_at``) re-enters as
    events, so the fold is one aggregate per key and replaying the feed gives
    the same table.
    """
    events = feed.select(
        F.col(key).alias("k"), F.col(value).alias("v"), F.col(seq).alias("s"),
        F.when(F.col(action) == "DELETE", F.lit(0)).otherwise(F.lit(1)).alias("sub"),
        (F.col(action) == "INSERT").alias("is_ins"), F.col(changed_at).alias("at"))
    events = events.filter(F.col(action).isin("INSERT", "DELETE"))
    if target is not None:
        state = target.select(F.col(key).alias("k"), F.col(value).alias("v"),
                              F.col("last_seq").alias("s"), F.lit(1).alias("sub"),
                              F.lit(True).alias("is_ins"), F.col("last_changed_at").alias("at"))
        deleted = target.filter("is_deleted").select(
            F.col(key).alias("k"), F.lit(None).cast(target.schema[value].dataType).alias("v"),
            F.col("last_seq").alias("s"), F.lit(2).alias("sub"), F.lit(False).alias("is_ins"),
            F.col("last_changed_at").alias("at"))
        events = state.unionByName(deleted).unionByName(events)
    order = F.struct("s", "sub")
    first_insert = F.min(F.when(F.col("is_ins"), order))
    agg = (events.groupBy("k").agg(
        first_insert.alias("first_ins"),
        F.max_by(F.struct("v"), F.when(F.col("is_ins"), order)).alias("last_ins"),
        F.max_by(F.struct("is_ins", "s", "at"), order).alias("last")))
    return (agg.filter(F.col("first_ins").isNotNull())
               .select(F.col("k").alias(key), F.col("last_ins.v").alias(value),
                       (~F.col("last.is_ins")).alias("is_deleted"),
                       F.col("last.s").alias("last_seq"),
                       F.col("last.at").alias("last_changed_at")))


def scd2_fold(changes: DataFrame, key: str, ts: str, checksum: str, batch: str,
              attrs: Sequence[str], initial: DataFrame | None = None) -> DataFrame:
    """Type 2 history from many batches of changes at once.

    ``changes`` holds at most one row per (key, batch). Batches apply in
    ``batch`` order; a row opens a version when the key has no current version,
    or when its checksum differs from the current one and the current version
    started before ``ts``. The accepted row closes the previous version at its
    own ``ts``. ``initial`` (``key, checksum, valid_from`` plus ``attrs``) gives
    a starting current version per key, such as a placeholder member.

    This is the same result as applying :func:`scd2_merge_batch` batch by batch,
    computed with one shuffle on the key: each key's batch rows are sorted and
    folded by a JVM-side ``aggregate`` expression. The array per key is bounded
    by the number of batches that touched that key.
    """
    row = F.struct(F.col(batch).alias("b"), F.col(ts).alias("ts"), F.col(checksum).alias("ck"),
                   F.lit(False).alias("seed"), *[F.col(a).alias(a) for a in attrs])
    rows = changes.select(F.col(key).alias("_k"), row.alias("r"))
    if initial is not None:
        seed = F.struct(F.lit(None).cast(changes.schema[batch].dataType).alias("b"),
                        F.col("valid_from").alias("ts"), F.col(checksum).alias("ck"),
                        F.lit(True).alias("seed"), *[F.col(a).alias(a) for a in attrs])
        rows = rows.unionByName(initial.select(F.col(key).alias("_k"), seed.alias("r")))
    grouped = rows.groupBy("_k").agg(F.array_sort(F.collect_list("r")).alias("rs"))
    # NULL batch (the seed) sorts first in array_sort.
    attr_sql = ", ".join(f"'{a}', x.{a}" for a in attrs)
    elem = f"named_struct('ts', x.ts, 'ck', x.ck, 'seed', x.seed, {attr_sql})"
    fold = f"""
      aggregate(rs,
        named_struct('has', false, 'ck', cast(null as string), 'vf', cast(null as timestamp),
                     'out', filter(transform(rs, x -> {elem}), y -> false)),
        (acc, x) -> CASE WHEN NOT acc.has OR (x.ck <> acc.ck AND acc.vf < x.ts)
            THEN named_struct('has', true, 'ck', x.ck, 'vf', x.ts,
                              'out', concat(acc.out, transform(array(x), x -> {elem})))
            ELSE acc END,
        acc -> acc.out)"""
    versions = grouped.select("_k", F.expr(fold).alias("vs"))
    # valid_to of version i is the start of version i + 1.
    exploded = versions.select(
        "_k", F.posexplode(F.arrays_zip(
            F.col("vs"),
            F.concat(F.slice(F.expr("transform(vs, v -> v.ts)"), 2, F.size("vs")),
                     F.array(ts_lit(None)))).alias("z"))
        .alias("pos", "z"))
    return exploded.select(
        F.col("_k").alias(key),
        F.col("z.vs.ts").alias("valid_from"),
        F.coalesce(F.col("z.1"), ts_lit(OPEN_END)).alias("valid_to"),
        F.col("z.1").isNull().alias("is_current"),
        F.col("z.vs.ck").alias(checksum),
        F.col("z.vs.seed").alias("is_seed"),
        *[F.col(f"z.vs.{a}").alias(a) for a in attrs])


def scd2_merge_batch(dim: DataFrame, batch: DataFrame, key: str, ts: str, checksum: str,
                     make_key: Column) -> DataFrame:
    """Apply one batch of changes to a type 2 dimension.

    ``dim`` has ``key, checksum, valid_from, valid_to, is_current`` and the
    attributes; ``batch`` one row per key with the attributes, ``ts`` and
    ``checksum``. Only current rows join the batch; closed history passes
    through untouched. A current row whose checksum differs and that started
    before ``ts`` closes at ``ts``; every batch key left without a current row
    opens one keyed by ``make_key`` (an expression over the batch row).
    """
    open_end = ts_lit(OPEN_END)
    history = dim.filter(~F.col("is_current"))
    current = dim.filter(F.col("is_current"))
    b = batch.alias("b")
    cur = current.alias("d")
    joined = cur.join(b, F.col(f"d.{key}") == F.col(f"b.{key}"), "left")
    closes = (F.col(f"b.{key}").isNotNull() & (F.col(f"b.{checksum}") != F.col(f"d.{checksum}"))
              & (F.col("d.valid_from") < F.col(f"b.{ts}")))
    kept = joined.select(*[
        (F.when(closes, F.col(f"b.{ts}")).otherwise(F.col("d.valid_to")) if c == "valid_to"
         else F.when(closes, F.lit(False)).otherwise(F.col("d.is_current")) if c == "is_current"
         else F.col(f"d.{c}")).alias(c) for c in dim.columns])
    still_current = kept.filter("is_current").select(key)
    opened = (batch.join(still_current, key, "left_anti")
                   .withColumn("surrogate_key", make_key)
                   .withColumn("valid_from", F.col(ts))
                   .withColumn("valid_to", open_end)
                   .withColumn("is_current", F.lit(True)))
    opened = opened.select(*[F.col(c) if c in opened.columns else F.lit(None).cast(dim.schema[c].dataType).alias(c)
                             for c in dim.columns])
    return history.unionByName(kept).unionByName(opened)


def infer_members(dim: DataFrame, fact_keys: DataFrame, key: str, ghost: dict[str, Column]) -> DataFrame:
    """Placeholder rows for fact keys with no current dimension row.

    ``fact_keys`` holds the keys facts name; NULL keys never get a placeholder.
    ``ghost`` maps dimension columns to expressions over the key; other columns
    are NULL. Returns only the new rows, ready to union into the dimension.
    """
    keys = fact_keys.select(key).filter(F.col(key).isNotNull()).distinct()
    missing = keys.join(dim.filter("is_current").select(key), key, "left_anti")
    return missing.select(*[
        (ghost[c] if c in ghost else F.col(key) if c == key
         else F.lit(None).cast(dim.schema[c].dataType)).alias(c) for c in dim.columns])


def versions_from_points(df: DataFrame, key: str, start: str, end_name: str = "valid_to") -> DataFrame:
    """Close each version at the next version's start; the last stays open (NULL end)."""
    w = Window.partitionBy(key).orderBy(start)
    return df.withColumn(end_name, F.lead(start).over(w))


def snapshot_by_check(extracts: DataFrame, key: str, extracted_at: str,
                      tracked: Sequence[str]) -> DataFrame:
    """Versions from consecutive full extracts, opening one only when a tracked column changes.

    A key absent from an extract closes at that extract's time and opens a new
    version if it returns. Columns compare NULL-safely. Extracts are numbered,
    so a gap in a key's numbers is an absence; a version ends at the extract
    after its last one.
    """
    in_time = Window.orderBy(extracted_at)  # one row per extract
    times = extracts.select(extracted_at).dropna().distinct().select(
        extracted_at, F.row_number().over(in_time).alias("_n"), F.lead(extracted_at).over(in_time).alias("_next"))
    w = Window.partitionBy(key).orderBy(extracted_at)
    opens = F.lag("_n").over(w).isNull() | (F.col("_n") > F.lag("_n").over(w) + 1)
    for c in tracked:
        opens = opens | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    rows = extracts.select(key, extracted_at, *tracked).join(times, extracted_at).withColumn("_opens", opens)
    rows = rows.withColumn("_version", F.count_if("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (rows.groupBy(key, "_version", *tracked).agg(F.min(extracted_at).alias("valid_from"), F.max_by("_next", "_n").alias("valid_to"))
                .select(key, "valid_from", "valid_to", *tracked))


def change_feed(before: DataFrame, after: DataFrame, key, attrs: Sequence[str]) -> DataFrame:
    """Diff two full extracts as INSERT, DELETE and flagged DELETE+INSERT update pairs.

    ``key`` is a column name or a list of them. Returns the key columns,
    ``action, is_update`` and the attributes (old values on DELETE rows, new on
    INSERT rows); attributes compare NULL-safely and unchanged keys give no rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    a = after.select(*keys, *attrs).alias("a")
    b = before.select(*keys, *attrs).alias("b")
    cond = None
    for k in keys:
        c = F.col(f"b.{k}") == F.col(f"a.{k}")
        cond = c if cond is None else cond & c
    j = b.join(a, cond, "full_outer")
    same = F.lit(True)
    for c in attrs:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    in_b, in_a = F.col(f"b.{keys[0]}").isNotNull(), F.col(f"a.{keys[0]}").isNotNull()

    def side(p: str) -> Column:
        return F.struct(*[F.col(f"{p}.{c}").alias(c) for c in attrs])

    def event(action: str, update: bool, p: str) -> Column:
        return F.struct(F.lit(action).alias("action"), F.lit(update).alias("is_update"), side(p).alias("v"))

    events = F.array(
        F.when(in_b & ~in_a, event("DELETE", False, "b")),
        F.when(~in_b & in_a, event("INSERT", False, "a")),
        F.when(in_b & in_a & ~same, event("DELETE", True, "b")),
        F.when(in_b & in_a & ~same, event("INSERT", True, "a")))
    out = j.select(*[F.coalesce(F.col(f"b.{k}"), F.col(f"a.{k}")).alias(k) for k in keys],
                   F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
    return out.select(*keys, "e.action", "e.is_update", *[F.col(f"e.v.{c}").alias(c) for c in attrs])


def apply_deletes(dim: DataFrame, deletes: DataFrame, key: str, at: str, hard: bool = False) -> DataFrame:
    """Apply deletions to a type 2 history.

    Soft: the current version of a deleted key that started before the deletion
    time closes at it and is flagged ``is_deleted``; every other row keeps
    ``is_deleted`` false. Hard (privacy requests): every version of a deleted key
    is removed. ``deletes`` holds one row per key with the deletion time ``at``.
    """
    if hard:
        return dim.join(deletes.select(key), key, "left_anti").withColumn("is_deleted", F.lit(False))
    d = deletes.select(F.col(key).alias("_dk"), F.col(at).alias("_dat"))
    j = dim.join(d, dim[key] == d["_dk"], "left")
    hit = F.coalesce(F.col("_dk").isNotNull() & F.col("is_current") & (F.col("valid_from") < F.col("_dat")),
                     F.lit(False))
    return (j.withColumn("is_deleted", hit)
             .withColumn("valid_to", F.when(F.col("is_deleted"), F.col("_dat")).otherwise(F.col("valid_to")))
             .withColumn("is_current", F.when(F.col("is_deleted"), F.lit(False)).otherwise(F.col("is_current")))
             .drop("_dk", "_dat"))


def placeholder_start() -> Column:
    return ts_lit(EPOCH)


def incremental_merge(target: DataFrame, delta: DataFrame, keys) -> DataFrame:
    """Replace target rows whose key is in ``delta`` whole and insert the rest (no recency test)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return target.join(delta.select(*keys), keys, "left_anti").select(*target.columns).unionByName(delta)


def incremental_append(target: DataFrame, delta: DataFrame, keys) -> DataFrame:
    """Rows of ``delta`` whose key the target lacks: what an append-only table may add.

    Appending the result twice adds nothing the second time, so a rerun with a
    lookback never repeats a row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return delta.join(target.select(*keys), keys, "left_anti").select(*delta.columns)


def evolve_columns(target: DataFrame, delta: DataFrame, key, mode: str = "append_new_columns") -> DataFrame:
    """Merge a delta whose schema may carry new columns into a target.

    ``append_new_columns`` keeps every target column and adds the delta's new
    ones (NULL in untouched rows); ``sync_all_columns`` also drops target
    columns the delta no longer has. Matching keys are replaced whole.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(delta.select(*keys), keys, "left_anti").select(*target.columns)
    merged = kept.unionByName(delta, allowMissingColumns=True)
    if mode == "sync_all_columns":
        merged = merged.select(*delta.columns)
    return merged


def newest_time(target: DataFrame, ts: str) -> Column | None:
    """The greatest ``ts`` of the target as a literal, which Spark can push into a scan; None when there is none."""
    micros = target.agg(F.max(F.unix_micros(ts))).first()[0]
    return None if micros is None else F.timestamp_micros(F.lit(micros))


def newer_than_target(source: DataFrame, target: DataFrame, ts: str, target_ts: str | None = None) -> DataFrame:
    """Source rows strictly after the target's greatest time; every row when the target is empty."""
    newest = newest_time(target, target_ts or ts)
    return source if newest is None else source.filter(F.col(ts) > newest)


def lookback_filter(source: DataFrame, target: DataFrame, ts: str, hours: int = 72,
                    target_ts: str | None = None) -> DataFrame:
    """Source rows at or after the target's greatest time less ``hours``; every row when it is empty."""
    newest = newest_time(target, target_ts or ts)
    return source if newest is None else source.filter(F.col(ts) >= newest - F.expr(f"INTERVAL {hours} HOURS"))


def changed_rows(current: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Incoming rows whose delimited hash of ``columns`` differs from the current row, or that are new.

    Returns the incoming rows with ``hash_diff`` and ``is_new``.
    """
    from riverbed.functions.keys import hash_diff

    cur = current.select(F.col(key).alias("_k"), hash_diff(*columns).alias("_cur"))
    inc = incoming.withColumn("hash_diff", hash_diff(*columns))
    j = inc.join(cur, inc[key] == cur["_k"], "left")
    return (j.filter(F.col("_cur").isNull() | (F.col("_cur") != F.col("hash_diff")))
             .withColumn("is_new", F.col("_cur").isNull()).drop("_k", "_cur"))


def snapshot_by_timestamp(source: DataFrame, key: str, ts: str, order: Sequence[Column] = ()) -> DataFrame:
    """Versions from a change source by timestamp: each distinct ``ts`` of a key opens one version.

    Among rows sharing (key, ts) the greatest by ``order`` wins. A version is
    valid from its ``ts`` to the next version's (NULL for the open one), so a
    key's versions abut with no gap or overlap and exact repeats add nothing.
    """
    points = latest_per_key(source, [key, ts], list(order)) if order else source.dropDuplicates([key, ts])
    w = Window.partitionBy(key).orderBy(ts)
    return points.withColumn("valid_from", F.col(ts)).withColumn("valid_to", F.lead(ts).over(w))
