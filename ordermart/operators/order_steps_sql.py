"""Reference SQL (DuckDB dialect) for order stages and product profit, over the raw tables
registered as views under their own names."""

from __future__ import annotations

from ordermart.operators.cleaning_sql import CLEAN_SOURCES_CTES, leading_date_sql
from ordermart.operators.settlements_sql import BALANCES_CTES

ORDER_LIFECYCLE_SQL = f"""
WITH {CLEAN_SOURCES_CTES},
ordered AS (SELECT order_id, min({leading_date_sql('order_date')}) AS ordered_on FROM clean_order_lines GROUP BY 1),
money AS (
  SELECT p.order_id, lower(trim(s.kind)) AS kind, CAST(timezone('UTC', CAST(s.booked_at AS TIMESTAMPTZ)) AS DATE) AS day
  FROM settlements s JOIN clean_payments p USING (payment_id)
  WHERE lower(trim(s.kind)) IN ('charge', 'refund') AND s.amount >= 0 AND NOT isnan(s.amount)
),
charges AS (SELECT order_id, min(day) AS charged_on FROM money WHERE kind = 'charge' GROUP BY 1),
refunds AS (SELECT order_id, min(day) AS refunded_on FROM money WHERE kind = 'refund' GROUP BY 1),
parcels AS (
  SELECT order_id, min({leading_date_sql('ship_date')}) AS shipped_on,
    max(CASE WHEN status IN ('Delivered', 'Returned') THEN {leading_date_sql('delivery_date')} END) AS delivered_on,
    coalesce(bool_or(status = 'Returned'), false) AS returned,
    bool_and(coalesce(status = 'Delivered', false)) AS delivered
  FROM clean_shipments GROUP BY 1
)
SELECT o.order_id, ordered_on, charged_on, shipped_on, delivered_on, refunded_on,
  CASE WHEN returned AND r.order_id IS NOT NULL THEN 'refunded' WHEN returned THEN 'returned'
    WHEN delivered THEN 'delivered' WHEN p.order_id IS NOT NULL THEN 'shipped'
    WHEN c.order_id IS NOT NULL THEN 'paid' ELSE 'ordered' END AS stage
FROM ordered o LEFT JOIN charges c ON c.order_id = o.order_id LEFT JOIN refunds r ON r.order_id = o.order_id
LEFT JOIN parcels p ON p.order_id = o.order_id
"""

PRODUCT_PROFIT_SQL = f"""
WITH {BALANCES_CTES},
lines AS (
  SELECT order_id, product_id, quantity, quantity * unit_price - quantity * unit_price * discount_pct AS sales
  FROM clean_order_lines WHERE isfinite(quantity * unit_price - quantity * unit_price * discount_pct)
),
costs AS (
  SELECT order_id, sum(shipping_cost) AS cost FROM clean_shipments
  WHERE isfinite(shipping_cost) AND shipping_cost >= 0 GROUP BY 1
),
shares AS (
  SELECT l.*, coalesce(c.cost, 0) * CASE WHEN sum(sales) OVER w > 0 THEN sales / sum(sales) OVER w ELSE 1.0 / count(*) OVER w END AS shipping,
    CASE WHEN b.billed > 0 THEN sales * least(b.refunded / b.billed, 1) ELSE 0 END AS refunds
  FROM lines l JOIN balances b ON b.order_id = l.order_id LEFT JOIN costs c ON c.order_id = l.order_id
  WINDOW w AS (PARTITION BY l.order_id)
),
earned AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(sales) AS sales, sum(refunds) AS refunds, sum(shipping) AS shipping
  FROM shares GROUP BY 1
)
SELECT e.*, units * cost_price AS goods, sales - refunds - shipping - units * cost_price AS profit
FROM earned e LEFT JOIN (SELECT product_id, cost_price FROM clean_products WHERE isfinite(cost_price)) p ON p.product_id = e.product_id
"""
