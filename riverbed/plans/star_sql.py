"""Reference SQL (DuckDB dialect) for the star query and fact-layout jobs, used by the tests."""

from riverbed.plans.checks_sql import RUN_CHECKS
from riverbed.plans.customers_sql import CUSTOMER_SNAPSHOT_HISTORY
from riverbed.plans.marts_sql import DIM_CUSTOMER, DIM_PRODUCT, FACT_INVENTORY, FACT_ORDERS, FACT_SALES
from riverbed.plans.orders_sql import FACT_SALES_LINES, ORDER_DOCUMENTS, STAGE_ORDERS
from riverbed.plans.reference_sql import LOCATION_SNAPSHOT_HISTORY

WRITE_CLUSTERED_SALES = FACT_SALES_LINES
FACT_SALES_INCREMENTAL = FACT_SALES

_STAR = """
WITH lines AS ({lines}),
products AS ({products}),
stores AS (SELECT DISTINCT location_id FROM locations WHERE location_type = 'STORE')
SELECT TRY_CAST(l.store_id AS BIGINT) AS store_id, p.category,
       CAST(sum(l.net_amount) AS DECIMAL(38,2)) AS revenue, count(DISTINCT l.customer_id) AS customers
FROM lines l JOIN products p ON l.product_sku = p.product_sku
WHERE l.sale_date >= DATE '2025-07-01' AND l.sale_date < DATE '2026-01-01'
  AND TRY_CAST(l.store_id AS BIGINT) IN (SELECT location_id FROM stores)
GROUP BY 1, 2 ORDER BY revenue DESC, store_id, category
"""

REVENUE_BY_STORE_CATEGORY = _STAR.format(lines=FACT_SALES_LINES, products=DIM_PRODUCT)

EVOLVE_FACT_COLUMNS = ORDER_DOCUMENTS + """
, old_fields AS (SELECT * FROM fields WHERE ingestion_timestamp < TIMESTAMPTZ '2025-10-01 00:00:00+00'),
old_chosen AS (
  SELECT * FROM old_fields WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC,
          file_name DESC, file_row_number DESC, coalesce(element_index, -1) DESC) = 1),
target AS (
  SELECT CAST(order_id AS VARCHAR) AS order_id, status AS order_status,
         coalesce(CAST(total_amount AS DECIMAL(10,2)), CAST(0 AS DECIMAL(10,2))) AS total_amount
  FROM old_chosen),
changed AS (SELECT DISTINCT CAST(order_id AS VARCHAR) AS order_id FROM fields
            WHERE order_id IS NOT NULL AND ingestion_timestamp >= TIMESTAMPTZ '2025-10-01 00:00:00+00'),
delta AS (
  SELECT CAST(order_id AS VARCHAR) AS order_id, status AS order_status,
         coalesce(CAST(total_amount AS DECIMAL(10,2)), CAST(0 AS DECIMAL(10,2))) AS total_amount,
         json_extract_string(doc, '$.channel') AS channel
  FROM chosen WHERE CAST(order_id AS VARCHAR) IN (SELECT order_id FROM changed))
SELECT order_id, order_status, total_amount, NULL::VARCHAR AS channel FROM target
WHERE order_id NOT IN (SELECT order_id FROM delta)
UNION ALL SELECT * FROM delta
"""


NIGHTLY_GOLD_BUILD = """
WITH counts(table_name, rows) AS (
  SELECT 'dim_customer', (SELECT count(*) FROM ({dim_customer}))
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM ({dim_product}))
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM generate_series(DATE '2018-01-01', DATE '2030-12-30', INTERVAL 1 DAY))
  UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM ({fact_orders}))
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM ({fact_sales}))
  UNION ALL SELECT 'fact_sales_lines', (SELECT count(*) FROM ({fact_sales_lines}))
  UNION ALL SELECT 'fact_inventory', (SELECT count(*) FROM ({fact_inventory}))),
tests AS ({run_checks})
SELECT table_name, rows,
       CASE WHEN (SELECT count(*) FROM tests WHERE status = 'ERROR') > 0 THEN 'ERROR'
            WHEN (SELECT count(*) FROM tests WHERE status = 'WARN') > 0 THEN 'WARN' ELSE 'PASS' END AS tests_status
FROM counts
""".format(dim_customer=DIM_CUSTOMER, dim_product=DIM_PRODUCT, fact_orders=FACT_ORDERS, fact_sales=FACT_SALES,
           fact_sales_lines=FACT_SALES_LINES, fact_inventory=FACT_INVENTORY, run_checks=RUN_CHECKS)

_VERSION_KEY = "md5(CAST({v}.{id} AS VARCHAR) || strftime({v}.valid_from, '%Y-%m-%d %H:%M:%S.%f'))"
_VALID = "{v}.valid_from <= o.created_at_utc AND (o.created_at_utc < {v}.valid_to OR {v}.valid_to IS NULL)"

#: Every line with the versions valid at its order's time, compared pair by pair.
SALES_STAR = f"""
WITH lines AS ({FACT_SALES_LINES}), orders AS ({STAGE_ORDERS}), customers AS ({CUSTOMER_SNAPSHOT_HISTORY}),
stores AS ({LOCATION_SNAPSHOT_HISTORY}), products AS (SELECT DISTINCT product_sku FROM ({DIM_PRODUCT}))
SELECT l.order_id, l.line_id, CAST(strftime(o.created_at_utc, '%Y%m%d') AS INTEGER) AS date_sk,
       coalesce({_VERSION_KEY.format(v="c", id="customer_id")}, md5('-1')) AS customer_sk,
       coalesce({_VERSION_KEY.format(v="s", id="location_id")}, md5('-1')) AS store_sk,
       coalesce(md5(p.product_sku), md5('-1')) AS product_sk,
       coalesce(c.region, 'UNKNOWN') AS customer_region, coalesce(s.region, 'UNKNOWN') AS store_region, l.quantity, l.net_amount
FROM lines l JOIN orders o ON l.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = TRY_CAST(l.customer_id AS BIGINT) AND {_VALID.format(v="c")}
LEFT JOIN stores s ON s.location_id = TRY_CAST(l.store_id AS BIGINT) AND {_VALID.format(v="s")}
LEFT JOIN products p ON p.product_sku = l.product_sku
"""
