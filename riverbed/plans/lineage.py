"""Lineage: what feeds each table, metric and report, and what each of them feeds.

Edges are the recorded data flows. The closure is a breadth-first search run
as DataFrame joins: each level joins the frontier to the edges and drops pairs
already reached, which is both the cycle guard and what keeps alternative
paths from multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.sinks import write_table
from riverbed.sources.tables import read_table


def closure(edges: DataFrame, starts: DataFrame, max_depth: int = 10) -> DataFrame:
    """Every node reachable from each start node within ``max_depth`` steps, with its distance.

    ``edges`` has ``src, dst``; ``starts`` has ``start``. Each level is
    written out before the next reads it, so plans stay one level deep.
    """
    reached = starts.select("start", F.col("start").alias("node"), F.lit(0).alias("depth"))
    frontier = reached
    for depth in range(1, max_depth + 1):
        step = (frontier.join(edges, frontier["node"] == edges["src"])
                .select("start", F.col("dst").alias("node")).distinct()
                .join(reached.select("start", "node"), ["start", "node"], "left_anti")
                .withColumn("depth", F.lit(depth)))
        step = frontier.sparkSession.read.parquet(write_table(step, f"lineage_level_{depth}"))
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    return reached.filter(F.col("depth") > 0)


def lineage_closure(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """Everything upstream and downstream of each node of the recorded lineage, with the distance in steps.

    ``at_limit`` marks what lies ``max_depth`` steps away: beyond it there may be more.
    """
    edges = (read_table(spark, data_dir, "lineage_edges").select(F.col("source_id").alias("src"), F.col("target_id").alias("dst"))
             .dropna().distinct())
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    nodes = edges.select(F.col("src").alias("start")).union(edges.select("dst")).distinct()
    down = closure(edges, nodes, max_depth).withColumn("direction", F.lit("downstream"))
    up = closure(reverse, nodes, max_depth).withColumn("direction", F.lit("upstream"))
    return down.unionByName(up).select(F.col("start").alias("table_name"), F.col("node").alias("related"), "direction", "depth",
                                       (F.col("depth") == max_depth).alias("at_limit"))
