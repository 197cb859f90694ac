"""Judging page addresses by rules, and beyond them by templates learned from judged addresses.

Rules name a host and the start of a path. Where none fits, an address is
judged by its template: per host, the segments of its pages' paths form a tree
in which segments that vary from page to page become wildcards, and branches
whose judged pages look alike are merged. A template is blocked if most of its
judged pages are, counted with a prior so that a few pages decide little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.stored import stored
from riverbed.sources.tables import read_table

#: (verdict, host and start of path) of the standing rules.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))

#: Segments of a path that a template tells apart; what follows them counts as one.
LEVELS = 4

WILDCARD = "*"


def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_behind_scheme(url), r"^[^/?#]*", 0), upper, upper.lower())


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_behind_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does.

    A rule fits its host and every subdomain, for paths that start with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _segments(path: Column) -> list[Column]:
    """The first segments of a path; numbers, dates and ids (whatever holds a digit) are wildcards at once."""
    parts = F.split(path, "/")
    named = [F.coalesce(F.get(parts, F.lit(i)), F.lit("")) for i in range(1, LEVELS + 1)]
    return [F.when(s.rlike("[0-9]"), WILDCARD).otherwise(s) for s in named]


def path_templates(pages: DataFrame, fanout: int = 20, z: float = 2.0, strength: float = 4.0,
                   threshold: float = 0.5) -> DataFrame:
    """Templates of judged and unjudged pages, and which to block.

    ``pages`` has ``host``, ``path`` and ``blocked`` (1, 0 or null where not
    judged). Returns one row per ``host`` and distinct path form (``s1`` to
    ``s4``) with its ``template``, ``purity`` (the smoothed share of blocked
    pages) and ``verdict``.

    Level by level, a segment becomes a wildcard if its node has over
    ``fanout`` children and it holds less than one in ``fanout`` of the pages,
    or if its share of blocked pages lies within ``z`` standard errors of its
    siblings' together. ``strength`` is the weight of the prior in pages.
    """
    names = [f"s{i}" for i in range(1, LEVELS + 1)]
    forms = pages.select("host", "blocked", *[s.alias(n) for s, n in zip(_segments(F.col("path")), names, strict=True)])
    tree = stored(forms.groupBy("host", *names).agg(
        F.count("*").alias("pages"), F.count("blocked").alias("judged"),
        F.coalesce(F.sum("blocked"), F.lit(0)).cast("long").alias("blocked")), "url-forms")

    totals = [F.sum(c).alias(c) for c in ("pages", "judged", "blocked")]
    for level in range(1, LEVELS + 1):
        above, here = ["host", *[f"t{i}" for i in range(1, level)]], f"s{level}"
        children = tree.groupBy(*above, here).agg(*totals)
        nodes = children.groupBy(*above).agg(F.count("*").alias("children"), *[F.sum(c).alias(f"all_{c}") for c in ("pages", "judged", "blocked")])
        share = (F.col("all_blocked") + 1) / (F.col("all_judged") + 2)
        error = F.sqrt(share * (1 - share) / F.greatest("judged", F.lit(1)))
        own = F.col("blocked") / F.greatest("judged", F.lit(1))
        varies = (F.col("children") > fanout) & (F.col("pages") * fanout < F.col("all_pages"))
        alike = (F.col("judged") == 0) | (F.abs(own - share) <= z * error)
        kept = children.join(nodes, above).select(
            *above, here, F.when(varies | (alike & (F.col("children") > 1)), WILDCARD).otherwise(F.col(here)).alias(f"t{level}"))
        tree = stored(tree.join(kept, [*above, here]), f"url-level-{level}")

    held = [f"t{i}" for i in range(1, LEVELS + 1)]
    prior = tree.agg((F.sum("blocked") / F.sum("judged")).alias("p")).first()["p"] or 0.0
    prior = min(prior, threshold / 2)  # pages that nothing is known about are not blocked
    purity = (F.sum("blocked") + prior * strength) / (F.sum("judged") + strength)
    judged = tree.groupBy("host", *held).agg(purity.alias("purity"))
    template = F.regexp_replace(F.concat_ws("/", F.lit(""), *held), "/+$", "/")
    return tree.join(judged, ["host", *held]).select(
        "host", *names, template.alias("template"), "purity",
        F.when(F.col("purity") >= threshold, "block").otherwise("allow").alias("verdict"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url); other columns are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where the verdict
    is the template's), ``verdict`` (allow or block) and ``template``. The
    rules' verdicts are what the templates learn from. A null address, or one
    without ``://``, has an empty host and path, whose template has no judged
    pages. Repeated rows stay repeated.
    """
    names = [f"s{i}" for i in range(1, LEVELS + 1)]
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = rows.select("host", "path", (F.col("found.verdict") == "block").cast("int").alias("blocked"))
    templates = path_templates(judged).withColumnRenamed("verdict", "learned")
    rows = rows.select("*", *[s.alias(n) for s, n in zip(_segments(F.col("path")), names, strict=True)])
    return rows.join(templates, ["host", *names], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "learned").alias("verdict"), "template")


def judged_pages(spark, sf_dir: str) -> DataFrame:
    """Every page's address, judged by the standing rules and the templates learned from them."""
    return judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"))
