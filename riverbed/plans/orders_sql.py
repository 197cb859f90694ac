"""Reference SQL (DuckDB dialect) for the order jobs, used by the tests as an independent check.

Each constant states in plain SQL what the Spark job of the same name returns,
over the landed tables registered as views under their own names.
"""

#: Every landed order row split into JSON documents, with the typed order fields.
ORDER_DOCUMENTS = """
WITH raw AS (
  SELECT raw_payload, file_name, file_row_number, ingestion_timestamp,
         try(json(raw_payload)) AS j
  FROM order_payloads),
docs AS (
  SELECT raw_payload, file_name, file_row_number, ingestion_timestamp,
         unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') ELSE [j] END) AS doc,
         unnest(CASE WHEN json_type(j) = 'ARRAY' THEN range(CAST(json_array_length(j) AS BIGINT))
                     ELSE [NULL::BIGINT] END) AS element_index
  FROM raw WHERE j IS NOT NULL),
fields AS (
  SELECT *,
    TRY_CAST(json_extract_string(doc, '$.order_id') AS BIGINT) AS order_id,
    coalesce(TRY_CAST(json_extract_string(doc, '$.customer_id') AS BIGINT),
             TRY_CAST(json_extract_string(doc, '$.customer.id') AS BIGINT)) AS customer_id,
    nullif(json_extract_string(doc, '$.store_id'), '') AS store_id,
    json_extract_string(doc, '$.status') AS status,
    TRY_CAST(json_extract_string(doc, '$.created_at') AS TIMESTAMPTZ) AS created_at,
    TRY_CAST(json_extract_string(doc, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
    TRY_CAST(json_extract_string(doc, '$.subtotal') AS DECIMAL(38,2)) AS subtotal,
    TRY_CAST(json_extract_string(doc, '$.tax_amount') AS DECIMAL(38,2)) AS tax_amount,
    TRY_CAST(json_extract_string(doc, '$.shipping_amount') AS DECIMAL(38,2)) AS shipping_amount,
    TRY_CAST(json_extract_string(doc, '$.total_amount') AS DECIMAL(38,2)) AS total_amount,
    TRY_CAST(json_extract_string(doc, '$.is_deleted') AS BOOLEAN) AS is_deleted
  FROM docs),
chosen AS (
  SELECT * FROM fields WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC,
          file_name DESC, file_row_number DESC, coalesce(element_index, -1) DESC) = 1),
staged AS (
  SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(customer_id AS VARCHAR) AS customer_id,
         store_id, status AS order_status, created_at AS created_at_utc,
         updated_at AS updated_at_utc, CAST(total_amount AS DECIMAL(10,2)) AS total_price_usd,
         CAST(tax_amount AS DECIMAL(10,2)) AS tax_price_usd, ingestion_timestamp AS source_inserted_at
  FROM chosen)
"""

STAGE_ORDERS = ORDER_DOCUMENTS + "SELECT * FROM staged"

ORDER_LINE_ITEMS = ORDER_DOCUMENTS + """
, lines AS (
  SELECT order_id, file_name, file_row_number,
         CASE WHEN json_array_length(json_extract(doc, '$.line_items')) > 0
              THEN json_extract(doc, '$.line_items[*]') ELSE [NULL::JSON] END AS items
  FROM fields)
SELECT order_id, file_name, file_row_number,
       CASE WHEN l.item IS NULL THEN NULL ELSE CAST(l.pos - 1 AS INTEGER) END AS line_index,
       TRY_CAST(json_extract_string(l.item, '$.line_id') AS INTEGER) AS line_id,
       json_extract_string(l.item, '$.sku') AS sku,
       TRY_CAST(json_extract_string(l.item, '$.quantity') AS INTEGER) AS quantity,
       TRY_CAST(json_extract_string(l.item, '$.unit_price') AS DECIMAL(12,2)) AS unit_price,
       TRY_CAST(json_extract_string(l.item, '$.discount_amount') AS DECIMAL(12,2)) AS discount_amount
FROM lines, LATERAL (SELECT unnest(items) AS item, generate_subscripts(items, 1) AS pos) l
"""

FACT_SALES_LINES = ORDER_DOCUMENTS + """
, lines AS (
  SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(customer_id AS VARCHAR) AS customer_id, store_id,
         CAST(created_at AS DATE) AS sale_date, unnest(json_extract(doc, '$.line_items[*]')) AS item
  FROM chosen)
SELECT order_id, TRY_CAST(json_extract_string(item, '$.line_id') AS INTEGER) AS line_id, customer_id,
       json_extract_string(item, '$.sku') AS product_sku, store_id, sale_date,
       TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER) AS quantity,
       TRY_CAST(json_extract_string(item, '$.unit_price') AS DECIMAL(12,2)) AS unit_price,
       TRY_CAST(json_extract_string(item, '$.discount_amount') AS DECIMAL(12,2)) AS discount_amount,
       CAST(TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER)
            * TRY_CAST(json_extract_string(item, '$.unit_price') AS DECIMAL(12,2))
            - TRY_CAST(json_extract_string(item, '$.discount_amount') AS DECIMAL(12,2)) AS DECIMAL(24,2))
         AS net_amount
FROM lines
"""

ORDER_FIELDS_VERSIONED = """
WITH raw AS (SELECT try(json(raw_payload)) AS j FROM order_payloads),
docs AS (
  SELECT unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') ELSE [j] END) AS doc
  FROM raw WHERE j IS NOT NULL),
v AS (SELECT doc, TRY_CAST(json_extract_string(doc, '$.schema_version') AS INTEGER) AS schema_version FROM docs)
SELECT TRY_CAST(json_extract_string(doc, '$.order_id') AS BIGINT) AS order_id, schema_version,
       CASE WHEN schema_version = 2 THEN TRY_CAST(json_extract_string(doc, '$.customer.id') AS BIGINT)
            ELSE TRY_CAST(json_extract_string(doc, '$.customer_id') AS BIGINT) END AS customer_id,
       CASE WHEN schema_version = 2 THEN json_extract_string(doc, '$.customer.email') END AS customer_email,
       json_extract_string(doc, '$.status') AS status, json_extract_string(doc, '$.store_id') AS store_id,
       TRY_CAST(json_extract_string(doc, '$.total_amount') AS DECIMAL(38,2)) AS total_amount,
       TRY_CAST(json_extract_string(doc, '$.updated_at') AS TIMESTAMPTZ) AS updated_at
FROM v
"""
