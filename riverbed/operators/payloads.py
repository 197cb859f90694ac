"""Semi-structured payloads: parse JSON text once, split outer arrays, extract typed fields.

Parsing uses ``try_parse_json`` so a malformed document becomes NULL instead
of failing the job, and every later field read is a JVM-side
``try_variant_get`` (no Python in the hot path). Paths are dotted and
case-sensitive; a missing path or a value that does not convert gives NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: JSON type families a top-level field can carry.
FAMILIES = ["integer", "number", "string", "boolean", "object", "array", "null"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def get_path(doc, path: str, dtype: str) -> Column:
    """Typed value at a dotted path of a VARIANT column; NULL when missing or unconvertible."""
    jpath = "$" if not path else "$." + path
    return F.try_variant_get(_col(doc), jpath, dtype)


def split_documents(df: DataFrame, text_col: str, doc_col: str = "doc",
                    keep_invalid: bool = True) -> DataFrame:
    """One row per JSON document in ``text_col``.

    A line holding an object gives one row with ``element_index`` NULL; a line
    holding an array gives one row per element with its 0-based index (an empty
    array gives none). With ``keep_invalid`` a line that is not valid JSON keeps
    one row with ``doc`` NULL and ``is_valid_json`` false, so callers can route it
    to quarantine from the same pass.
    """
    parsed = F.try_parse_json(F.col(text_col))
    is_array = F.col(text_col).rlike(r"^[ \t\r\n]*\[")  # the white space that JSON allows
    elements = (F.when(F.col("_v").isNull(), F.array(F.lit(None).cast("variant")))
                .when(F.col("_is_array"), F.try_variant_get(F.col("_v"), "$", "array<variant>"))
                .otherwise(F.array(F.col("_v"))))
    out = (df.withColumn("_v", parsed)
             .withColumn("_is_array", is_array)
             .select("*", F.posexplode(elements).alias("_pos", doc_col))
             .withColumn("is_valid_json", F.col("_v").isNotNull())
             .withColumn("element_index",
                         F.when(F.col("_is_array") & F.col("_v").isNotNull(), F.col("_pos"))
                         .cast("int"))
             .drop("_v", "_is_array", "_pos"))
    if not keep_invalid:
        # Filter on the generated column so the parse is not repeated below the explode.
        out = out.filter(F.col(doc_col).isNotNull())
    return out


def extract_fields(df: DataFrame, doc: str, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Append one typed column per ``name: (path, type)`` entry, in one projection."""
    return df.select("*", *[get_path(doc, path, dtype).alias(name)
                            for name, (path, dtype) in fields.items()])


def extract_versioned(df: DataFrame, doc: str, version: Column,
                      base: Mapping[str, tuple[str, str]],
                      overrides: Mapping[object, Mapping[str, tuple[str, str]]]) -> DataFrame:
    """Like :func:`extract_fields`, choosing the path map per row by schema version.

    ``overrides[v]`` replaces or adds fields for documents whose version is
    ``v``; fields an override adds are NULL for other versions. Mixed versions
    load together in one pass.
    """
    names = list(base)
    for extra in overrides.values():
        for name in extra:
            if name not in names:
                names.append(name)
    cols = []
    for name in names:
        expr = None
        for v, extra in overrides.items():
            if name in extra:
                path, dtype = extra[name]
                cond = version == F.lit(v)
                expr = (F.when(cond, get_path(doc, path, dtype)) if expr is None
                        else expr.when(cond, get_path(doc, path, dtype)))
        if name in base:
            path, dtype = base[name]
            fallback = get_path(doc, path, dtype)
        else:
            dtype = next(extra[name][1] for extra in overrides.values() if name in extra)
            fallback = F.lit(None).cast(dtype)
        cols.append((expr.otherwise(fallback) if expr is not None else fallback).alias(name))
    return df.select("*", *cols)


def flatten_array(df: DataFrame, doc: str, path: str, item: str | None = None,
                  outer: bool = False) -> DataFrame:
    """One row per element of the array at ``path``, as ``<item>`` with ``<item>_index``.

    With ``outer`` a parent whose array is empty, NULL or absent keeps one row
    with the element and index NULL. Chain calls to flatten nested arrays.
    """
    item = item or (path.split(".")[-1] or doc) + "_item"
    arr = get_path(doc, path, "array<variant>")
    gen = F.posexplode_outer(arr) if outer else F.posexplode(arr)
    return df.select("*", gen.alias(f"{item}_index", item))


def json_family(value) -> Column:
    """JSON type family of a VARIANT value: integer, number, string, boolean, object, array, null.

    Containers are recognised by shallow casts (no walk of their contents);
    only scalars go through ``schema_of_variant``, which is constant-time for
    them.
    """
    v = _col(value)
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit("array"))
            .when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit("object"))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("number"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lower(t)))


def top_level_entries(doc) -> Column:
    """Array of (key, value) structs for the top-level fields of a document (empty unless an object)."""
    entries = F.map_entries(F.try_variant_get(_col(doc), "$", "map<string,variant>"))
    return F.coalesce(entries, F.array().cast("array<struct<key:string,value:variant>>"))


def field_presence(df: DataFrame, doc: str, contract: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per contract field, whether each document carries it (name case ignored) and in an allowed family.

    Adds ``<field>__present`` and ``<field>__typed`` boolean columns. Each
    document's top-level (name, family) pairs are computed once, then every
    contract field is a higher-order ``exists`` over that short array; a
    whole-table check is one scan and one small aggregate, with no explode or
    shuffle. A JSON null counts as present with a matching type.
    """
    fams = F.transform(top_level_entries(doc),
                       lambda e: F.struct(F.lower(e["key"]).alias("k"), json_family(e["value"]).alias("f")))
    staged = df.select("*", fams.alias("_fams"))

    def named(field: str):
        return lambda e: e["k"] == F.lit(field)

    def named_and_typed(field: str, allowed: list[str]):
        return lambda e: (e["k"] == F.lit(field)) & e["f"].isin(allowed)

    cols = []
    for field, families in contract.items():
        allowed = list(families) + ["null"]
        cols += [F.exists("_fams", named(field)).alias(f"{field}__present"),
                 F.exists("_fams", named_and_typed(field, allowed)).alias(f"{field}__typed")]
    return staged.select(*df.columns, *cols)


def contract_violations(docs: DataFrame, doc: str, contract: Mapping[str, Sequence[str]],
                        strict: bool = False) -> DataFrame:
    """Per contract field: documents missing it and documents carrying another type family.

    With ``strict``, top-level fields outside the contract are reported too
    (as missing 0 and wrong_type their document count). Status is FAIL when
    either count is above 0.
    """
    flagged = field_presence(docs, doc, contract)
    aggs = []
    for i, field in enumerate(contract):
        aggs += [F.count_if(~F.col(f"{field}__present")).alias(f"m{i}"),
                 F.count_if(F.col(f"{field}__present") & ~F.col(f"{field}__typed")).alias(f"w{i}")]
    counted = flagged.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m{i}").alias("missing"),
                              F.col(f"w{i}").alias("wrong_type")) for i, f in enumerate(contract)])
    out = counted.select(F.inline(rows))
    if strict:
        names = [f.lower() for f in contract]
        extra = (docs.select(F.explode(top_level_entries(doc)).alias("e"))
                 .select(F.lower("e.key").alias("field"))
                 .filter(~F.col("field").isin(names))
                 .groupBy("field").agg(F.count(F.lit(1)).alias("wrong_type"))
                 .select("field", F.lit(0).cast("bigint").alias("missing"), "wrong_type"))
        out = out.unionByName(extra)
    return out.withColumn("status", F.when((F.col("missing") > 0) | (F.col("wrong_type") > 0), "FAIL")
                          .otherwise("PASS"))
