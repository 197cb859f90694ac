"""Reference SQL (DuckDB dialect) for the valuation jobs, used by the tests."""

from riverbed.plans.orders_sql import FACT_SALES_LINES

CHARGE_AMOUNTS_USD = """
WITH c AS (
  SELECT charge_id, upper(trim(currency)) AS currency_code, amount, created_at FROM charges
  QUALIFY row_number() OVER (PARTITION BY charge_id ORDER BY created_at NULLS FIRST, currency NULLS FIRST, amount NULLS FIRST) = 1),
rated AS (
  SELECT c.charge_id, c.currency_code, c.amount,
         CASE WHEN c.currency_code = 'USD' THEN 1 ELSE
           arg_max(CASE WHEN f.action = 'INSERT' THEN coalesce(f.conversion_rate, -1) ELSE -1 END,
                   f.seq * 2 + CAST(f.action = 'INSERT' AS INTEGER)) END AS rate
  FROM c LEFT JOIN fx_feed f ON f.currency_code = c.currency_code AND f.changed_at <= c.created_at
  GROUP BY c.charge_id, c.currency_code, c.amount)
SELECT charge_id, currency_code, CAST(nullif(rate, -1) AS DECIMAL(18,6)) AS conversion_rate,
       CAST(round(CAST(amount * CAST(nullif(rate, -1) AS DECIMAL(18,6)) AS DECIMAL(38,8)), 2) AS DECIMAL(38,2)) AS amount_usd,
       CASE WHEN nullif(rate, -1) IS NULL THEN 'MISSING_BUSINESS_KEY_currency_code' END AS conversion_rate_warning
FROM rated
"""

PRODUCT_MARGIN = f"""
WITH sales AS ({FACT_SALES_LINES}),
snapshots AS (
  SELECT sku_id, TRY_CAST(snapshot_date AS DATE) AS snapshot_day, TRY_CAST(trim(unit_cost) AS DECIMAL(12,2)) AS unit_cost
  FROM stock_levels WHERE TRY_CAST(snapshot_date AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku_id, snapshot_date ORDER BY TRY_CAST(trim(warehouse_id) AS BIGINT) NULLS LAST,
                             source_file DESC NULLS LAST, source_row_number DESC NULLS LAST) = 1),
costed AS (
  SELECT s.*, c.unit_cost FROM sales s ASOF LEFT JOIN snapshots c ON s.product_sku = c.sku_id AND s.sale_date >= c.snapshot_day),
sums AS (
  SELECT product_sku, coalesce(sum(quantity) FILTER (WHERE unit_cost IS NOT NULL), 0) AS units,
         coalesce(sum(net_amount) FILTER (WHERE unit_cost IS NOT NULL), 0) AS revenue,
         coalesce(sum(quantity * unit_cost), 0) AS cost, count(*) FILTER (WHERE unit_cost IS NULL) AS uncosted_lines
  FROM costed GROUP BY 1)
SELECT product_sku, units, revenue, cost, revenue - cost AS gross_profit,
       CAST(revenue - cost AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS gross_margin_pct, uncosted_lines
FROM sums
"""
