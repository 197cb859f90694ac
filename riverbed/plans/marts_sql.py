"""Reference SQL (DuckDB dialect) for the staging and star-schema jobs, used by the tests."""

from riverbed.plans.orders_sql import ORDER_DOCUMENTS

#: Whole-number text (after trimming) read as an integer, NULL otherwise.
_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"

STAGE_CUSTOMERS = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, first_name, last_name, email AS email_address,
       CASE WHEN lower(accepts_marketing) IN ('true','yes','1','t','y','on') THEN true
            WHEN lower(accepts_marketing) IN ('false','no','0','f','n','off') THEN false END
         AS is_marketing_opt_in,
       created_at AS created_at_utc
FROM customer_feed
"""

STAGE_PAYMENTS = """
SELECT charge_id AS payment_id, CAST(order_id AS VARCHAR) AS order_id,
       CAST(amount AS DECIMAL(12,2)) AS payment_amount, upper(currency) AS currency_code,
       lower(status) AS payment_status, payment_method_code, created_at AS created_at_utc
FROM charges
"""

STAGE_INVENTORY = f"""
SELECT sku_id AS product_sku, warehouse_id, CAST(snapshot_date AS DATE) AS snapshot_date,
       coalesce({_INT.format(c='quantity_on_hand')}, 0) AS quantity_on_hand,
       coalesce(upper(is_active) = 'Y', false) AS is_product_active
FROM stock_levels
"""

_LATEST_CUSTOMERS = """
latest_customers AS (
  SELECT * FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_id
          ORDER BY updated_at DESC, ingestion_timestamp DESC, email DESC NULLS LAST,
          first_name DESC NULLS LAST, last_name DESC NULLS LAST, phone DESC NULLS LAST, card_number DESC NULLS LAST, age DESC NULLS LAST, region DESC NULLS LAST, country_code DESC NULLS LAST, accepts_marketing DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
customers AS (
  SELECT CAST(customer_id AS VARCHAR) AS customer_id, first_name, last_name, email AS email_address,
         CASE WHEN lower(accepts_marketing) IN ('true','yes','1','t','y','on') THEN true
              WHEN lower(accepts_marketing) IN ('false','no','0','f','n','off') THEN false END
           AS is_marketing_opt_in,
         created_at AS created_at_utc
  FROM latest_customers),
spend AS (
  SELECT customer_id, count(DISTINCT order_id) AS n, sum(total_price_usd) AS v
  FROM staged WHERE order_status <> 'cancelled' GROUP BY customer_id),
value AS (
  SELECT md5(c.customer_id) AS customer_sk, c.customer_id, first_name, last_name, email_address,
         is_marketing_opt_in, created_at_utc AS customer_since_date,
         CAST(coalesce(n, 0) AS BIGINT) AS lifetime_order_count,
         CAST(coalesce(v, 0) AS DECIMAL(20,2)) AS lifetime_value_usd,
         CASE WHEN coalesce(v, 0) >= 1000 THEN 'VIP' WHEN coalesce(v, 0) >= 100 THEN 'Active'
              ELSE 'Occasional' END AS customer_segment
  FROM customers c LEFT JOIN spend s ON c.customer_id = s.customer_id),
dim AS (
  SELECT customer_sk, customer_id, coalesce(first_name, 'UNKNOWN') AS first_name,
         coalesce(last_name, 'UNKNOWN') AS last_name, coalesce(email_address, 'UNKNOWN') AS email_address,
         coalesce(is_marketing_opt_in, false) AS is_marketing_opt_in, customer_since_date,
         lifetime_order_count, lifetime_value_usd, customer_segment
  FROM value
  UNION ALL
  SELECT md5('-1'), '-1', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', false,
         TIMESTAMPTZ '1900-01-01 00:00:00+00', 0, CAST(0 AS DECIMAL(20,2)), 'UNKNOWN'),
known AS (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS k FROM customer_feed),
keyed AS (
  SELECT s.*, CASE WHEN k.k IS NOT NULL THEN md5(s.customer_id) ELSE md5('-1') END AS customer_sk
  FROM staged s LEFT JOIN known k ON s.customer_id = k.k),
sales AS (
  SELECT md5(coalesce(order_id, '_dbt_utils_surrogate_key_null_') || '-'
             || coalesce(customer_id, '_dbt_utils_surrogate_key_null_')) AS sales_sk,
         CAST(strftime(created_at_utc, '%Y%m%d') AS INTEGER) AS date_sk, customer_sk,
         order_id AS degenerate_order_id,
         CAST(coalesce(total_price_usd - coalesce(tax_price_usd, 0), 0) AS DECIMAL(11,2)) AS net_revenue,
         CAST(coalesce(tax_price_usd, 0) AS DECIMAL(10,2)) AS tax_amount
  FROM keyed)
"""

CUSTOMER_VALUE = ORDER_DOCUMENTS + "," + _LATEST_CUSTOMERS + "SELECT * FROM value"
DIM_CUSTOMER = ORDER_DOCUMENTS + "," + _LATEST_CUSTOMERS + "SELECT * FROM dim"
FACT_SALES = ORDER_DOCUMENTS + "," + _LATEST_CUSTOMERS + "SELECT * FROM sales"

FACT_ORDERS = ORDER_DOCUMENTS + "," + _LATEST_CUSTOMERS + """
SELECT md5(order_id) AS order_sk, order_id, CAST(strftime(created_at_utc, '%Y%m%d') AS INTEGER) AS date_sk,
       customer_sk, order_status, coalesce(total_price_usd, CAST(0 AS DECIMAL(10,2))) AS total_amount
FROM keyed
"""

ENRICH_ORDERS = ORDER_DOCUMENTS + "," + _LATEST_CUSTOMERS + """
SELECT md5(s.order_id) AS order_sk,
       CASE WHEN c.customer_id IS NOT NULL THEN md5(s.customer_id) ELSE md5('-1') END AS customer_sk,
       s.order_id, s.customer_id, s.order_status, c.is_marketing_opt_in AS is_customer_marketable,
       s.total_price_usd, s.tax_price_usd,
       CAST(s.total_price_usd - coalesce(s.tax_price_usd, 0) AS DECIMAL(11,2)) AS net_revenue_usd,
       s.created_at_utc, s.updated_at_utc
FROM staged s LEFT JOIN customers c ON s.customer_id = c.customer_id
"""

DAILY_REVENUE_BY_SEGMENT = ORDER_DOCUMENTS + "," + _LATEST_CUSTOMERS + """
SELECT strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d')::DATE AS sale_date, d.customer_segment,
       CAST(sum(f.net_revenue) AS DECIMAL(38,2)) AS net_revenue, count(*) AS orders
FROM sales f JOIN dim d ON f.customer_sk = d.customer_sk
GROUP BY 1, 2
"""

RECONCILE_REVENUE = ORDER_DOCUMENTS + "," + _LATEST_CUSTOMERS + """
, s AS (SELECT CAST(created_at_utc AS DATE) AS day, sum(coalesce(total_price_usd, 0)) AS t
        FROM staged GROUP BY 1),
  f AS (SELECT strptime(CAST(date_sk AS VARCHAR), '%Y%m%d')::DATE AS day,
               sum(net_revenue + tax_amount) AS t FROM sales GROUP BY 1),
  j AS (SELECT coalesce(s.day, f.day) AS day, CAST(coalesce(s.t, 0) AS DECIMAL(38,2)) AS staged_total,
               CAST(coalesce(f.t, 0) AS DECIMAL(38,2)) AS fact_total
        FROM s FULL OUTER JOIN f ON s.day = f.day)
SELECT day, staged_total, fact_total, CAST(staged_total - fact_total AS DECIMAL(38,2)) AS difference
FROM j WHERE abs(staged_total - fact_total) > 0.01
"""

_FACT_INVENTORY = f"""
WITH typed AS (
  SELECT sku_id AS product_sku, TRY_CAST(trim(warehouse_id) AS BIGINT) AS warehouse_id,
         CAST(snapshot_date AS DATE) AS snapshot_date,
         coalesce({_INT.format(c='quantity_on_hand')}, 0) AS quantity_on_hand, source_file, source_row_number
  FROM stock_levels),
fact AS (
  SELECT product_sku, warehouse_id, snapshot_date, quantity_on_hand FROM typed
  QUALIFY row_number() OVER (PARTITION BY product_sku, warehouse_id, snapshot_date
          ORDER BY source_file DESC, source_row_number DESC) = 1)
"""

FACT_INVENTORY = _FACT_INVENTORY + "SELECT * FROM fact"

INVENTORY_BALANCE = _FACT_INVENTORY + """
, daily AS (SELECT warehouse_id, snapshot_date, sum(quantity_on_hand) AS d FROM fact GROUP BY 1, 2)
SELECT warehouse_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
       CAST(avg(d) AS DOUBLE) AS avg_on_hand, count(*) AS snapshots
FROM daily GROUP BY 1, 2
"""

DIM_PRODUCT = """
WITH rows AS (
  SELECT sku_id, TRY_CAST(trim(warehouse_id) AS BIGINT) AS wh, CAST(snapshot_date AS DATE) AS snap,
         coalesce(upper(is_active) = 'Y', false) AS is_product_active, category, source_file,
         source_row_number
  FROM stock_levels),
best AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY snap DESC, wh ASC NULLS LAST,
          source_file DESC, source_row_number DESC) = 1)
SELECT md5(sku_id) AS product_sk, sku_id AS product_sku, CAST(wh AS VARCHAR) AS warehouse_id,
       is_product_active, coalesce(category, 'UNKNOWN') AS category
FROM best
UNION ALL
SELECT md5('-1'), '-1', NULL, false, 'UNKNOWN'
"""

REVENUE_KPIS = ORDER_DOCUMENTS + """
, lines AS (
  SELECT CAST(created_at AS DATE) AS sale_date, unnest(json_extract(doc, '$.line_items[*]')) AS item
  FROM chosen),
typed_lines AS (
  SELECT sale_date, TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER) AS quantity,
         TRY_CAST(json_extract_string(item, '$.unit_price') AS DECIMAL(12,2)) AS unit_price,
         TRY_CAST(json_extract_string(item, '$.discount_amount') AS DECIMAL(12,2)) AS discount_amount
  FROM lines),
g AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(quantity * unit_price) AS gmv,
             sum(discount_amount) AS discounts FROM typed_lines GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', created_at_utc) AS DATE) AS month,
             sum(coalesce(tax_price_usd, 0)) AS taxes FROM staged GROUP BY 1),
r AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, -sum(amount) AS refunds
      FROM (SELECT DISTINCT * FROM charges WHERE lower(status) = 'refunded') GROUP BY 1),
n AS (SELECT CAST(date_trunc('month', first_seen) AS DATE) AS month, count(*) AS new_customers
      FROM (SELECT customer_id, min(created_at) AS first_seen FROM customer_feed GROUP BY 1) GROUP BY 1),
months AS (SELECT month FROM g UNION SELECT month FROM t UNION SELECT month FROM r UNION SELECT month FROM n)
SELECT m.month,
       CAST(coalesce(gmv, 0) AS DECIMAL(38,2)) AS gmv, CAST(coalesce(discounts, 0) AS DECIMAL(38,2)) AS discounts,
       CAST(coalesce(taxes, 0) AS DECIMAL(38,2)) AS taxes, CAST(coalesce(refunds, 0) AS DECIMAL(38,2)) AS refunds,
       CAST(coalesce(gmv, 0) - coalesce(discounts, 0) - coalesce(taxes, 0) - coalesce(refunds, 0)
            AS DECIMAL(38,2)) AS net_revenue,
       CAST(coalesce(new_customers, 0) AS BIGINT) AS new_customers,
       CASE WHEN coalesce(new_customers, 0) > 0
            THEN CAST(round(CAST(10000.00 AS DECIMAL(38,6)) / new_customers, 2) AS DECIMAL(38,2)) END
         AS acquisition_cost
FROM months m LEFT JOIN g ON m.month = g.month LEFT JOIN t ON m.month = t.month
     LEFT JOIN r ON m.month = r.month LEFT JOIN n ON m.month = n.month
"""
