"""Reference SQL (DuckDB dialect) for the stored sales after all batches."""

from __future__ import annotations

from ordermart.operators.cleaning_sql import QUALITY_CHAIN_SQL, leading_date_sql
from ordermart.streaming.customers_sql import CUSTOMER_HISTORY_SQL

REFRESH_SALES_HISTORY_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_SQL}),
sales AS (
  SELECT order_id, product_id, customer_id, {leading_date_sql('order_date')} AS order_day,
    quantity * unit_price - quantity * unit_price * discount_pct + quantity * unit_price * tax_pct AS net_amount
  FROM ({QUALITY_CHAIN_SQL})
)
SELECT s.*, h.version AS customer_version, h.segment, h.state
FROM sales s LEFT JOIN history h ON h.customer_id = s.customer_id AND h.version = (
  SELECT max(version) FROM history v WHERE v.customer_id = s.customer_id AND s.order_day IS NOT NULL
    AND (v.valid_from IS NULL OR CAST(v.valid_from AS DATE) <= s.order_day)
)
"""
