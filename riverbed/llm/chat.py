"""Chat transcripts as training windows of a bounded number of tokens.

A conversation becomes one or more windows. Each window opens with the
conversation's system turn, repeats a little history for context, and then
holds its own turns, never cutting a turn in two. Every assistant turn is a
training target in exactly one window; repeated turns are masked.

Where windows begin follows from prefix sums of turn tokens alone, so a very
long conversation is cut up in parallel:

* the running token count of a conversation is laid over a grid of cells, each
  as long as half of what system turn and history leave of the budget;
* a turn belongs to the window of the cell in which it starts;
* a turn longer than a cell that runs over the cell's end gets its own window.

So a window exceeds the budget only where one turn and the system turn alone do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks that open and close a turn in the formatted text.
OPEN, CLOSE = "<|turn|>", "<|end|>\n"

#: What follows ``<`` or ``[`` in a control string of the common chat templates.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"

#: Turns of one conversation whose prefix sums are taken in one task.
CHUNK = 4096


def escape(text: Column) -> Column:
    """Text in which no control string is left: a backslash goes behind the first character of each."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a turn: one per four characters of each word, one per mark, and four for the template."""
    return F.lit(4) + F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]"))


def _counted(turns: DataFrame) -> DataFrame:
    """Turns in order, each with the tokens before it and its conversation's system turn."""
    rows = turns.select(
        "conv_id", F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("none")).alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", estimated_tokens(F.col("text")).cast("long"))
    rows = rows.withColumn("chunk", F.floor(F.col("turn") / CHUNK))
    inside = Window.partitionBy("conv", "chunk").orderBy("turn", "role", "text")
    rows = (rows.withColumn("at", F.row_number().over(inside))
            .withColumn("upto", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0))))

    first = F.min(F.struct("turn", "role", "text", "tokens"))
    chunks = rows.groupBy("conv", "chunk").agg(F.sum("tokens").alias("chunk_tokens"), first.alias("first"))
    along = Window.partitionBy("conv").orderBy("chunk")
    chunks = chunks.select(
        "conv", "chunk", (F.row_number().over(along) == 1).alias("opens"), F.first("first").over(along).alias("lead"),
        F.coalesce(F.sum("chunk_tokens").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    led = F.col("lead.role") == "system"
    chunks = chunks.select("conv", "chunk", "opens", "before", F.when(led, F.col("lead.text")).alias("system"),
                           F.when(led, F.col("lead.tokens")).otherwise(0).alias("system_tokens"))
    rows = rows.join(chunks, ["conv", "chunk"])
    return rows.select("conv_id", "conv", "turn", "role", "text", "tokens", "system", "system_tokens",
                       (F.col("opens") & (F.col("at") == 1) & F.col("system").isNotNull()).alias("is_system"),
                       (F.col("before") + F.col("upto") - F.col("tokens") - F.col("system_tokens")).alias("start"))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 192) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Returns one row per window: ``conv_id``, ``window`` (their order in the
    conversation), ``formatted``, ``repeated`` (how many turns at its head
    stand in an earlier window too), ``targets`` (start and length, in code
    points, of each stretch of assistant text under the loss mask) and
    ``tokens``.

    Null roles and texts count as empty; turns without a number come first;
    rows with one turn number follow in order of role and text, and repeated
    rows are separate turns. Turns without a conversation id form one
    conversation. Other columns are ignored. No turns give no windows.
    """
    cell = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.col("system_tokens")) / 2))
    rows = _counted(turns).withColumn("cell", cell).withColumn("nth", F.floor(F.col("start") / F.col("cell")))
    alone = (F.col("tokens") > F.col("cell")) & (F.col("start") + F.col("tokens") > (F.col("nth") + 1) * F.col("cell"))
    rows = rows.withColumn("own", F.when(F.col("is_system"), 0).otherwise(2 * F.col("nth") + alone.cast("long")))

    # The next two windows are all that can lie within reach of a turn's history.
    along = Window.partitionBy("conv").orderBy("own")
    starts = (rows.filter(~F.col("is_system")).groupBy("conv", "own")
              .agg(F.min("start").alias("begin"), F.sum("tokens").alias("held"), F.first("cell").alias("reach")))
    later = [F.struct(F.lead("own", n).over(along).alias("window"), F.lead("begin", n).over(along).alias("begin"),
                      F.lead("held", n).over(along).alias("held")) for n in (1, 2)]
    starts = starts.select("conv", "own", F.array(*later).alias("later"))
    in_reach = F.filter("later", lambda w: (w["begin"] - F.col("start") <= F.least(F.lit(history), F.col("cell")))
                        & (w["held"] <= 2 * F.col("cell")))
    rows = rows.join(starts, ["conv", "own"], "left")
    repeats = F.when(~F.col("is_system"), F.transform(in_reach, lambda w: w["window"]))
    rows = rows.select("*", F.explode(F.concat(F.array("own"), F.coalesce(repeats, F.array().cast("array<bigint>")))).alias("window"))

    rows = rows.withColumn("again", F.col("window") != F.col("own"))
    turn = F.struct((~F.col("is_system")).alias("after_system"), "start", "turn", "role", "text", "again", "tokens")
    windows = rows.groupBy("conv", "window").agg(
        F.first("conv_id").alias("conv_id"), F.first("system").alias("system"),
        F.first("system_tokens").alias("system_tokens"), F.sort_array(F.collect_list(turn)).alias("turns"))
    led = F.col("system").isNotNull() & (F.col("window") != 0)
    slim = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), t["again"].alias("again")))
    lead = F.array(F.struct(F.lit("system").alias("role"), F.col("system").alias("text"), F.lit(True).alias("again")))
    windows = windows.select(
        "conv_id", "window", F.when(led, F.concat(lead, slim)).otherwise(slim).alias("turns"),
        (F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + t["tokens"])
         + F.when(led, F.col("system_tokens")).otherwise(0)).alias("tokens"))

    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escape(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        ((t["role"] == "assistant") & ~t["again"]).alias("target"), t["again"].alias("again")))
    windows = windows.select("conv_id", "window", "tokens", parts.alias("parts"))
    spans = F.aggregate(
        "parts", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + F.length(p["head"]) + F.length(p["body"]) + len(CLOSE)).alias("at"),
            F.when(p["target"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
            .otherwise(a["spans"]).alias("spans")))
    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.size(F.filter("parts", lambda p: p["again"])).alias("repeated"), spans["spans"].alias("targets"), "tokens")


def read_windows(windows: DataFrame) -> DataFrame:
    """Each window's own turns and target texts, read back from ``formatted`` alone.

    Returns ``conv_id``, ``window``, ``turns`` (role and text of the turns that
    stand here for the first time), ``target_texts`` and ``formatted_chars``.
    """
    pieces = F.slice(F.split("formatted", r"<\|end\|>\n"), F.col("repeated") + 1,
                     F.greatest(F.lit(0), F.size(F.split("formatted", r"<\|end\|>\n")) - 1 - F.col("repeated")))
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(OPEN) + 1, 2**31 - 1), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"\A[^\n]*\n", "")).alias("text")))
    targets = F.transform("targets", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), targets.alias("target_texts"),
                          F.length("formatted").alias("formatted_chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation: what its windows hold, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn in
    order; ``loss_sha256`` and ``loss_chars`` cover the text under the loss
    mask. Both are read back from the formatted windows.
    """
    turn_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    rows = read_windows(windows).select(
        "conv_id", "window", F.size("turns").alias("n"), turn_text.alias("turns"),
        F.array_join("target_texts", "").alias("loss"), "formatted_chars")
    whole = rows.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"),
        F.sum(F.length("loss")).alias("loss_chars"), F.sum("formatted_chars").alias("formatted_chars"))
    joined = lambda name: F.sha2(F.array_join(F.transform("parts", lambda p: p[name]), ""), 256)
    return whole.select("conv_id", "n_turns", joined("turns").alias("turns_sha256"), "loss_chars",
                        joined("loss").alias("loss_sha256"), "formatted_chars")
