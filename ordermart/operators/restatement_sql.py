"""Reference SQL (DuckDB dialect) for restated months: the cleaning chain is applied
once for each month, to the lines landed until it closed."""

from __future__ import annotations

from ordermart.operators.cleaning_sql import CLEAN_SOURCES_CTES, ORDER_COLUMNS, leading_date_sql

_DAY = leading_date_sql("order_date")
_NET = "quantity * unit_price - quantity * unit_price * discount_pct + quantity * unit_price * tax_pct"
_ORDER = ", ".join(
    f"{c.strip()} ASC NULLS LAST" for c in ORDER_COLUMNS.split(",") if c.strip() not in ("order_id", "product_id")
)

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH {CLEAN_SOURCES_CTES},
months AS (
  SELECT DISTINCT date_trunc('month', {_DAY}) AS month FROM order_lines WHERE {_DAY} IS NOT NULL
),
landed AS (
  SELECT m.month, o.*, row_number() OVER (PARTITION BY m.month, order_id, product_id ORDER BY {_ORDER}) AS _rank
  FROM months m JOIN order_lines o ON o.ingested_at < CAST(CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) AS TIMESTAMPTZ)
),
at_close AS (
  SELECT month, count(*) AS lines, sum(net) FILTER (NOT isnan(net)) AS revenue FROM (
    SELECT month, {_NET} AS net FROM landed
    WHERE _rank = 1 AND date_trunc('month', {_DAY}) = month
      AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND quantity >= 0 AND unit_price >= 0 AND discount_pct >= 0 AND discount_pct <= 1 AND NOT isnan(discount_pct)
  ) GROUP BY 1
),
by_now AS (
  SELECT month, count(*) AS lines, sum(net) FILTER (NOT isnan(net)) AS revenue FROM (
    SELECT date_trunc('month', {_DAY}) AS month, {_NET} AS net FROM clean_order_lines WHERE {_DAY} IS NOT NULL
  ) GROUP BY 1
)
SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month,
  coalesce(c.lines, 0) AS lines_at_close, coalesce(n.lines, 0) AS lines_now,
  coalesce(c.revenue, 0) AS revenue_at_close, coalesce(n.revenue, 0) AS revenue_now
FROM at_close c FULL JOIN by_now n USING (month)
"""
