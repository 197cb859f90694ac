"""Fixity audits of WARC archives: find what a replica has lost or changed by comparing hash trees.

Every record is hashed where it lies. The records that start in one range of
an archive's bytes are hashed together in order, sixteen neighbouring ranges
make a node, sixteen nodes the next, up to one root per archive. Two replicas
with equal roots are equal; below unequal ones only the branches that differ
are looked at, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.stored import stored

#: Bytes of an archive whose records one leaf covers, and nodes below one node.
RANGE_BYTES, FANOUT = 1 << 18, 16

#: Records that an archive holds on average.
PER_ARCHIVE = 5_000


def warc_record(page_id: Column, url: Column, html: Column, date: str = "2025-01-01T00:00:00Z") -> Column:
    """One page as the text of a WARC 1.1 resource record; null addresses and pages are empty."""
    url, html = F.coalesce(url, F.lit("")), F.coalesce(html, F.lit(""))
    key = F.md5(F.concat_ws("\n", page_id.cast("string"), url))
    uuid = F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n"))


def packed(records: DataFrame) -> DataFrame:
    """Deal ``records`` (record_id, length and more) to archives and add ``archive`` and ``offset``.

    Records follow each other in order of a hash of their id; equal ids in order of ``digest``.
    """
    archives = records.count() // PER_ARCHIVE + 1
    dealt = records.withColumn("archive", F.pmod(F.xxhash64("record_id"), F.lit(archives)))
    return dealt.withColumn("offset", offset_in_archive(F.xxhash64("record_id", F.lit(1)), "record_id", "digest"))


def offset_in_archive(*order: Column | str) -> Column:
    """Where a record starts if the records of its ``archive`` follow each other in the given order without gaps."""
    before = Window.partitionBy("archive").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")


def fixity_tree(catalog: DataFrame, levels: int) -> DataFrame:
    """The hash tree over ``catalog`` (archive, offset, length, digest): archive, level, node, hash.

    Level 0 covers ranges of ``RANGE_BYTES``; a node of each further level covers ``FANOUT`` of the one below.
    """
    line = F.struct("offset", F.concat_ws(" ", "offset", "length", "digest").alias("line"))
    nodes = catalog.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(_hash(line).alias("hash"))
    tree = nodes.select("archive", F.lit(0).alias("level"), "node", "hash")
    for level in range(1, levels):
        line = F.struct("node", F.concat_ws(" ", "node", "hash").alias("line"))
        nodes = nodes.groupBy("archive", F.floor(F.col("node") / FANOUT).alias("up")).agg(_hash(line).alias("hash")).withColumnRenamed("up", "node")
        tree = tree.unionByName(nodes.select("archive", F.lit(level).alias("level"), "node", "hash"))
    return tree


def _hash(line: Column) -> Column:
    return F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(line)), lambda x: x["line"]), "\n"), 256)


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where ``replica`` differs from ``original``; both have record_id, archive, offset, length and digest.

    Returns one row per record at fault: ``archive``, ``offset`` (in the
    original, or in the replica if it was added), ``record_id``, ``fault``
    (changed, missing or added), ``expected`` and ``found`` (the digests).
    Records that only moved within their archive, as all do behind a lost or
    an added one, are no faults. Equal records are told apart by number only.
    Archives that only one side has are missing or added as a whole.
    Equal or empty catalogs give no rows. Rows without an archive, offset or
    digest are compared like any value; other columns are ignored.
    """
    names = ["record_id", "archive", "offset", "length", "digest"]
    sides = [original.select(*names), replica.select(*names)]
    last = max((s.agg(F.max("offset")).first()[0] or 0) for s in sides) // RANGE_BYTES
    levels = 1
    while last:
        last, levels = last // FANOUT, levels + 1
    trees = [stored(fixity_tree(s, levels), "fixity") for s in sides]

    suspects = None
    for level in range(levels - 1, -1, -1):
        mine, theirs = (t.filter(F.col("level") == level).select("archive", "node", F.col("hash").alias(n)) for t, n in zip(trees, "ab", strict=True))
        if suspects is not None:
            below = F.floor(F.col("node") / FANOUT)
            mine, theirs = (x.withColumn("up", below).join(suspects, ["archive", "up"], "left_semi").drop("up") for x in (mine, theirs))
        unequal = mine.join(theirs, ["archive", "node"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
        suspects = unequal.select("archive", F.col("node").alias("up"))

    mine, theirs = (s.withColumn("up", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["archive", "up"], "left_semi")
                    .select(*names, F.lit(n).alias("side")) for s, n in zip(sides, "ab", strict=True))
    same = ["archive", "record_id", "length", "digest"]
    nth = F.row_number().over(Window.partitionBy(*same, "side").orderBy("offset"))
    alone = (mine.unionByName(theirs).withColumn("nth", nth).groupBy(*same, "nth")
             .agg(F.min("side").alias("side"), F.max("side").alias("other"), F.min("offset").alias("offset")).filter("side = other"))
    nth = F.row_number().over(Window.partitionBy("archive", "record_id", "side").orderBy("offset", "digest"))
    found = F.struct("offset", "digest")
    faults = (alone.withColumn("nth", nth).groupBy("archive", "record_id", "nth")
              .agg(*(F.max(F.when(F.col("side") == n, found)).alias(n) for n in "ab")))
    fault = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return faults.select("archive", F.when(F.col("a").isNull(), F.col("b.offset")).otherwise(F.col("a.offset")).alias("offset"), "record_id",
                         fault.alias("fault"), F.col("a.digest").alias("expected"), F.col("b.digest").alias("found"))
