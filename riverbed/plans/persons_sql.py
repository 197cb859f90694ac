"""Reference SQL (DuckDB dialect) for accounts of one person, used by the tests."""

DUPLICATE_CUSTOMERS = """
WITH RECURSIVE tokens AS (
  SELECT DISTINCT customer_id AS id, unnest(['e' || nullif(lower(trim(email)), ''), 'c' || nullif(trim(card_number), '')]) AS token
  FROM customer_feed WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM tokens a JOIN tokens b USING (token)),
reached(id, other) AS (
  SELECT DISTINCT customer_id, customer_id FROM customer_feed WHERE customer_id IS NOT NULL
  UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT id AS customer_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY 1
"""
