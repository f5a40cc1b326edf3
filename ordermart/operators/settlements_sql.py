"""Reference SQL (DuckDB dialect) for matching settlements to orders, over the raw
tables registered as views under their own names."""

from __future__ import annotations

from ordermart.operators.cleaning_sql import CLEAN_SOURCES_CTES, leading_date_sql

#: What each order was billed, charged and refunded, as WITH-clause members.
BALANCES_CTES = f"""
{CLEAN_SOURCES_CTES},
valid AS (
  SELECT payment_id, lower(trim(kind)) AS kind, amount FROM settlements
  WHERE lower(trim(kind)) IN ('charge', 'refund') AND amount >= 0 AND NOT isnan(amount)
),
booked AS (
  SELECT (SELECT order_id FROM clean_payments p WHERE p.payment_id = v.payment_id) AS order_id, kind, amount FROM valid v
),
nets AS (
  SELECT order_id, {leading_date_sql('order_date')} AS day,
    quantity * unit_price - quantity * unit_price * discount_pct + quantity * unit_price * tax_pct AS net
  FROM clean_order_lines
),
ids AS (
  SELECT order_id FROM nets UNION SELECT order_id FROM clean_payments UNION SELECT order_id FROM booked
),
bills AS (SELECT order_id, sum(net) FILTER (NOT isnan(net)) AS billed, min(day) AS first_day FROM nets GROUP BY 1),
money AS (
  SELECT order_id, sum(amount) FILTER (kind = 'charge') AS charged, sum(amount) FILTER (kind = 'refund') AS refunded
  FROM booked GROUP BY 1
),
balances AS (
  SELECT i.order_id, coalesce(billed, 0) AS billed, coalesce(charged, 0) AS charged, coalesce(refunded, 0) AS refunded, first_day
  FROM ids i LEFT JOIN bills b ON b.order_id = i.order_id
  LEFT JOIN money m ON m.order_id IS NOT DISTINCT FROM i.order_id
)
"""

RECONCILE_PAYMENTS_SQL = f"""WITH {BALANCES_CTES}
SELECT order_id, billed, charged, refunded,
  CASE WHEN order_id IS NULL THEN NULL WHEN abs(charged - billed) < 0.01 THEN 'paid' WHEN charged = 0 THEN 'unpaid'
    WHEN charged < billed THEN 'short' ELSE 'over' END AS state
FROM balances
"""

REVENUE_AFTER_REFUNDS_SQL = f"""WITH {BALANCES_CTES}
SELECT CAST(year(first_day) AS INTEGER) AS year, CAST(month(first_day) AS INTEGER) AS month, sum(billed) AS billed,
  sum(charged) AS charged, sum(refunded) AS refunded, sum(charged) - sum(refunded) AS kept
FROM balances GROUP BY 1, 2
"""
