"""Reference SQL (DuckDB dialect) for the lineage closure, used by the tests."""

LINEAGE_CLOSURE = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT source_id AS src, target_id AS dst FROM lineage_edges WHERE source_id IS NOT NULL AND target_id IS NOT NULL),
both_ways AS (
  SELECT src, dst, 'downstream' AS direction FROM edges UNION ALL SELECT dst, src, 'upstream' FROM edges),
walk(start, node, direction, depth) AS (
  SELECT src, dst, direction, 1 FROM both_ways
  UNION
  SELECT w.start, e.dst, w.direction, w.depth + 1 FROM walk w JOIN both_ways e ON e.src = w.node AND e.direction = w.direction
  WHERE w.depth < 10)
SELECT start AS table_name, node AS related, direction, min(depth) AS depth, min(depth) = 10 AS at_limit
FROM walk WHERE node <> start GROUP BY 1, 2, 3
"""
