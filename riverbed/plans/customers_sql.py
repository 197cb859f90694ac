"""Reference SQL (DuckDB dialect) for the customer-history jobs, used by the tests.

The type 2 history is stated as a recursive walk over each customer's daily
batch rows in order, an independent formulation of the per-key fold.
"""

from riverbed.plans.orders_sql import ORDER_DOCUMENTS

_CK = ("md5(coalesce(first_name, '~~DBT_NULL_VALUE~~') || '|' || coalesce(last_name, '~~DBT_NULL_VALUE~~')"
       " || '|' || coalesce(email, '~~DBT_NULL_VALUE~~'))")

#: Daily batch rows (one per customer and load day) and the ghost seeds; {ghosts} chooses seeds.
_HISTORY = """
batch AS (
  SELECT customer_id, CAST(ingestion_timestamp AS DATE) AS day, updated_at, first_name, last_name, email,
         {ck} AS ck
  FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(ingestion_timestamp AS DATE)
          ORDER BY updated_at DESC, {ck} DESC) = 1),
seeds AS ({ghosts}),
steps AS (
  SELECT customer_id, NULL::DATE AS day, TIMESTAMPTZ '1970-01-01 00:00:00+00' AS updated_at,
         'UNKNOWN_LATE_ARRIVING' AS first_name, NULL::VARCHAR AS last_name, NULL::VARCHAR AS email,
         md5('UNKNOWN_LATE_ARRIVING|~~DBT_NULL_VALUE~~|~~DBT_NULL_VALUE~~') AS ck, true AS seed
  FROM seeds
  UNION ALL
  SELECT customer_id, day, updated_at, first_name, last_name, email, ck, false FROM batch),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day ASC NULLS FIRST) AS i FROM steps),
walk(customer_id, i, cur_ck, cur_from, accepted) AS (
  SELECT customer_id, i, ck, updated_at, true FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.customer_id, n.i,
         CASE WHEN n.ck <> w.cur_ck AND w.cur_from < n.updated_at THEN n.ck ELSE w.cur_ck END,
         CASE WHEN n.ck <> w.cur_ck AND w.cur_from < n.updated_at THEN n.updated_at ELSE w.cur_from END,
         n.ck <> w.cur_ck AND w.cur_from < n.updated_at
  FROM walk w JOIN numbered n ON n.customer_id = w.customer_id AND n.i = w.i + 1),
versions AS (
  SELECT n.*, lead(n.updated_at) OVER (PARTITION BY n.customer_id ORDER BY n.i) AS next_from
  FROM numbered n JOIN walk w ON n.customer_id = w.customer_id AND n.i = w.i
  WHERE w.accepted),
hist AS (
  SELECT CASE WHEN seed THEN md5(CAST(customer_id AS VARCHAR) || 'GHOST')
              ELSE md5(CAST(customer_id AS VARCHAR) || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) END
           AS surrogate_key,
         customer_id, first_name, last_name, email, ck AS record_checksum, updated_at AS valid_from,
         coalesce(next_from, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to, next_from IS NULL AS is_current,
         CASE WHEN seed THEN 'INFERRED_GHOST' ELSE 'SHOPIFY' END AS source_system
  FROM versions)
""".replace("{ck}", _CK)

_NO_GHOSTS = "SELECT NULL::BIGINT AS customer_id WHERE false"
#: The CTEs ending in ``hist``: type 2 history of every customer, without placeholders.
HISTORY_CTES = _HISTORY.format(ghosts=_NO_GHOSTS)

CUSTOMER_SCD2_MERGE = "WITH RECURSIVE " + _HISTORY.format(ghosts=_NO_GHOSTS) + """
SELECT surrogate_key, customer_id, first_name, last_name, email, record_checksum, valid_from, valid_to,
       is_current FROM hist
"""

DUPLICATE_CURRENT_VERSIONS = "WITH RECURSIVE " + _HISTORY.format(ghosts=_NO_GHOSTS) + """
SELECT customer_id, count(*) AS current_rows FROM hist WHERE is_current GROUP BY 1 HAVING count(*) > 1
"""

OVERLAPPING_VERSIONS = "WITH RECURSIVE " + _HISTORY.format(ghosts=_NO_GHOSTS) + """
SELECT a.customer_id, a.surrogate_key AS a_surrogate_key, b.surrogate_key AS b_surrogate_key,
       a.valid_from AS a_valid_from, b.valid_from AS b_valid_from
FROM hist a JOIN hist b ON a.customer_id = b.customer_id AND a.surrogate_key <> b.surrogate_key
 AND a.valid_from <= b.valid_from AND b.valid_from < a.valid_to
"""

APPLY_CUSTOMER_DELETES = "WITH RECURSIVE " + _HISTORY.format(ghosts=_NO_GHOSTS) + """
, del AS (SELECT customer_id, min(updated_at) AS at FROM customer_feed WHERE is_deleted GROUP BY 1)
SELECT h.surrogate_key, h.customer_id, h.email, h.valid_from,
       CASE WHEN d.at IS NOT NULL AND h.is_current AND h.valid_from < d.at THEN d.at ELSE h.valid_to END AS valid_to,
       CASE WHEN d.at IS NOT NULL AND h.is_current AND h.valid_from < d.at THEN false ELSE h.is_current END
         AS is_current,
       coalesce(d.at IS NOT NULL AND h.is_current AND h.valid_from < d.at, false) AS is_deleted
FROM hist h LEFT JOIN del d ON h.customer_id = d.customer_id
"""

_GHOSTS = """
SELECT o.customer_id FROM (
  SELECT customer_id, min(CAST(ingestion_timestamp AS DATE)) AS first_order FROM fields
  WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1) o
LEFT JOIN (SELECT customer_id, min(CAST(ingestion_timestamp AS DATE)) AS first_profile
           FROM customer_feed GROUP BY 1) p ON o.customer_id = p.customer_id
WHERE p.first_profile IS NULL OR p.first_profile > o.first_order
"""

LATE_ARRIVING_CUSTOMERS = ORDER_DOCUMENTS.replace("WITH raw AS", "WITH RECURSIVE raw AS") + "," + \
    _HISTORY.format(ghosts=_GHOSTS) + """
SELECT surrogate_key, customer_id, first_name, last_name, email, valid_from, valid_to, is_current,
       source_system FROM hist
"""

CUSTOMER_SNAPSHOT_HISTORY = """
WITH pts AS (
  SELECT * FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at
          ORDER BY ingestion_timestamp DESC, email DESC NULLS LAST,
          first_name DESC NULLS LAST, last_name DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, age DESC NULLS LAST, region DESC NULLS LAST, country_code DESC NULLS LAST, accepts_marketing DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
SELECT customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       first_name, last_name, email, region, accepts_marketing
FROM pts
"""

_HD = ("md5(coalesce(first_name, '~~DBT_NULL_VALUE~~') || '|' || coalesce(last_name, '~~DBT_NULL_VALUE~~')"
       " || '|' || coalesce(email, '~~DBT_NULL_VALUE~~') || '|' || coalesce(region, '~~DBT_NULL_VALUE~~'))")

CHANGED_CUSTOMER_ROWS = f"""
WITH cur AS (
  SELECT customer_id, {_HD} AS h FROM customer_feed
  WHERE ingestion_timestamp < TIMESTAMPTZ '2025-10-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY customer_id
          ORDER BY updated_at DESC, ingestion_timestamp DESC, email DESC NULLS LAST,
          first_name DESC NULLS LAST, last_name DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, age DESC NULLS LAST, region DESC NULLS LAST, country_code DESC NULLS LAST, accepts_marketing DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
inc AS (
  SELECT customer_id, {_HD} AS h FROM customer_feed
  WHERE ingestion_timestamp >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY customer_id
          ORDER BY updated_at DESC, ingestion_timestamp DESC, email DESC NULLS LAST,
          first_name DESC NULLS LAST, last_name DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, age DESC NULLS LAST, region DESC NULLS LAST, country_code DESC NULLS LAST, accepts_marketing DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
SELECT i.customer_id, i.h AS hash_diff, c.h IS NULL AS is_new
FROM inc i LEFT JOIN cur c ON i.customer_id = c.customer_id
WHERE c.h IS NULL OR c.h <> i.h
"""

CUSTOMER_SURROGATE_KEYS = """
SELECT DISTINCT customer_id, md5(CAST(customer_id AS VARCHAR)) AS customer_sk FROM customer_feed
UNION ALL SELECT NULL, md5('-1')
"""

_CUT = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"
_RANGE = "BETWEEN TIMESTAMPTZ '2025-09-01 00:00:00+00' AND TIMESTAMPTZ '2025-09-30 23:59:59.999999+00'"
_LAST = "TIMESTAMPTZ '9999-12-31 00:00:00+00'"

#: The dimension as of the cut, then the range's profiles and orders as one last batch.
REPLAY_CUSTOMER_DOMAIN = ORDER_DOCUMENTS.replace("WITH raw AS", "WITH RECURSIVE raw AS") + f"""
, replay_fields AS (
  SELECT * FROM fields WHERE ingestion_timestamp < {_CUT}
  UNION ALL
  SELECT * REPLACE ({_LAST} AS ingestion_timestamp) FROM fields WHERE updated_at {_RANGE}),
replay_feed AS (
  SELECT * FROM customer_feed WHERE ingestion_timestamp < {_CUT}
  UNION ALL
  SELECT * REPLACE ({_LAST} AS ingestion_timestamp) FROM customer_feed WHERE updated_at {_RANGE}),
""" + _HISTORY.format(ghosts=_GHOSTS.replace("FROM fields", "FROM replay_fields")
                      .replace("FROM customer_feed", "FROM replay_feed")).replace(
    "FROM customer_feed", "FROM replay_feed") + """
SELECT surrogate_key, customer_id, first_name, last_name, email, valid_from, valid_to, is_current,
       source_system FROM hist
"""
