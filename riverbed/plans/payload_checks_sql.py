"""Reference SQL (DuckDB dialect) for the raw payload checks, used by the tests."""

#: Valid JSON documents (arrays split), one row per landed row and element.
_DOCS = """
WITH raw AS (SELECT *, try(json(raw_payload)) AS j FROM order_payloads),
docs AS (
  SELECT ingestion_timestamp,
         unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') ELSE [j] END) AS doc
  FROM raw WHERE j IS NOT NULL),
ids AS (SELECT row_number() OVER () AS doc_id, * FROM docs),
entries AS (
  SELECT doc_id, ingestion_timestamp, k,
         CASE json_type(json_extract(doc, '$."' || k || '"'))
              WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'integer'
              WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number' WHEN 'VARCHAR' THEN 'string'
              WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS fam
  FROM (SELECT doc_id, ingestion_timestamp, doc,
               unnest(CASE WHEN json_type(doc) = 'OBJECT' THEN json_keys(doc) ELSE [] END) AS k FROM ids))
"""

PAYLOAD_CONTRACT_VIOLATIONS = _DOCS + """
, contract(field, fams) AS (VALUES ('order_id', ['integer']), ('status', ['string']), ('currency', ['string']),
    ('subtotal', ['integer', 'number']), ('tax_amount', ['integer', 'number']),
    ('shipping_amount', ['integer', 'number']), ('total_amount', ['integer', 'number']),
    ('created_at', ['string']), ('updated_at', ['string']), ('line_items', ['array'])),
per_doc AS (
  SELECT c.field, i.doc_id,
         bool_or(e.k IS NOT NULL) AS present,
         bool_or(e.k IS NOT NULL AND (list_contains(c.fams, e.fam) OR e.fam = 'null')) AS typed
  FROM contract c CROSS JOIN ids i LEFT JOIN entries e ON e.doc_id = i.doc_id AND lower(e.k) = c.field
  GROUP BY c.field, i.doc_id)
SELECT field, count(*) FILTER (WHERE NOT present) AS missing,
       count(*) FILTER (WHERE present AND NOT typed) AS wrong_type,
       CASE WHEN count(*) FILTER (WHERE NOT present) > 0 OR count(*) FILTER (WHERE present AND NOT typed) > 0
            THEN 'FAIL' ELSE 'PASS' END AS status
FROM per_doc GROUP BY field
"""

PAYLOAD_SCHEMA_DRIFT = _DOCS + """
SELECT k AS field, fam AS type_family, min(CAST(ingestion_timestamp AS DATE)) AS first_seen,
       max(CAST(ingestion_timestamp AS DATE)) AS last_seen, count(*) AS documents
FROM entries GROUP BY 1, 2
"""

QUARANTINE_VOLUME = """
WITH raw AS (SELECT *, try(json(raw_payload)) AS j FROM order_payloads),
err AS (
  SELECT ingestion_timestamp,
         CASE WHEN j IS NULL THEN 'MALFORMED_JSON'
              WHEN list_bool_or([TRY_CAST(json_extract_string(d, '$.order_id') AS BIGINT) IS NULL
                                 FOR d IN (CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
                                                ELSE [j] END)])
              THEN 'MISSING_ORDER_ID' END AS error
  FROM raw)
SELECT 'orders_json' AS source, date_trunc('hour', ingestion_timestamp) AS hour, error, count(*) AS records
FROM err WHERE error IS NOT NULL GROUP BY ALL
"""

LOAD_HISTORY = """
WITH lines AS (
  SELECT * FROM order_payloads
  QUALIFY row_number() OVER (PARTITION BY file_name, file_row_number, ingestion_timestamp) = 1),
agg AS (
  SELECT file_name, ingestion_timestamp AS loaded_at,
         count(*) FILTER (WHERE try(json(raw_payload)) IS NOT NULL) AS row_count,
         count(*) FILTER (WHERE try(json(raw_payload)) IS NULL) AS error_count,
         CAST(sum(octet_length(encode(raw_payload))) AS BIGINT) AS bytes
  FROM lines GROUP BY 1, 2)
SELECT *, CASE WHEN row_count = 0 THEN 'LOAD_FAILED' WHEN error_count = 0 THEN 'LOADED'
               ELSE 'PARTIALLY_LOADED' END AS status
FROM agg
"""

RELOAD_FAILED_FILES = """
WITH moment AS (
  SELECT max(last_load_time) + INTERVAL 1 MICROSECOND AS as_of FROM file_loads
  WHERE pipe_name = 'orders_json' AND status = 'LOAD_FAILED' AND file_name IN (SELECT file_name FROM order_payloads)),
files AS (
  SELECT DISTINCT file_name FROM file_loads, moment
  WHERE pipe_name = 'orders_json' AND status IN ('LOAD_FAILED', 'PARTIALLY_LOADED')
    AND last_load_time >= as_of - INTERVAL 24 HOUR AND last_load_time < as_of),
lines AS (SELECT * FROM order_payloads WHERE file_name IN (SELECT file_name FROM files)),
loaded AS (SELECT DISTINCT file_name, file_row_number FROM lines, moment WHERE ingestion_timestamp < as_of)
SELECT file_name, file_row_number, raw_payload AS payload FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM loaded d WHERE d.file_name = l.file_name AND d.file_row_number = l.file_row_number)
  AND try(json(raw_payload)) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, file_row_number ORDER BY ingestion_timestamp DESC) = 1
"""
