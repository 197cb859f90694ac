"""Reference SQL (DuckDB dialect) for the planning reports, used by the tests."""

from riverbed.plans.customers_sql import CUSTOMER_SNAPSHOT_HISTORY
from riverbed.plans.marts_sql import FACT_INVENTORY
from riverbed.plans.orders_sql import STAGE_ORDERS

REVENUE_BY_REGION_AT_SALE = f"""
WITH placed AS ({STAGE_ORDERS}), history AS ({CUSTOMER_SNAPSHOT_HISTORY})
SELECT CAST(date_trunc('month', o.created_at_utc) AS DATE) AS month, coalesce(h.region, 'UNKNOWN') AS region, count(*) AS orders,
       count(DISTINCT o.customer_id) AS customers,
       sum(coalesce(o.total_price_usd - coalesce(o.tax_price_usd, 0), 0)) AS revenue
FROM placed o LEFT JOIN history h ON CAST(h.customer_id AS VARCHAR) = o.customer_id AND h.valid_from <= o.created_at_utc
  AND (h.valid_to IS NULL OR o.created_at_utc < h.valid_to)
GROUP BY 1, 2
"""

STOCKOUT_OUTLOOK = f"""
WITH stock AS ({FACT_INVENTORY}),
latest AS (
  SELECT product_sku, snapshot_date, sum(quantity_on_hand) AS on_hand FROM stock GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY product_sku ORDER BY snapshot_date DESC NULLS LAST) = 1),
sales AS (
  SELECT move_id, sku_id, moved_at, qty_delta FROM stock_moves WHERE reason = 'SALE'
  QUALIFY row_number() OVER (PARTITION BY move_id ORDER BY moved_at NULLS FIRST, sku_id NULLS FIRST, qty_delta NULLS FIRST) = 1),
sums AS (
  SELECT l.product_sku, l.snapshot_date, l.on_hand, coalesce(-sum(s.qty_delta), 0) AS units_sold
  FROM latest l LEFT JOIN sales s ON s.sku_id = l.product_sku AND s.moved_at < CAST(l.snapshot_date AS TIMESTAMPTZ)
    AND s.moved_at >= CAST(l.snapshot_date - INTERVAL 28 DAY AS TIMESTAMPTZ)
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN units_sold > 0 THEN greatest(on_hand, 0) * 28.0::DOUBLE / units_sold END AS days_of_cover FROM sums
"""
