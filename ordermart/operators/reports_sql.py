"""Reference SQL (DuckDB dialect) for the reports, over the raw tables
registered as views under their own names. The tests run both and compare.
The estimating reports have no statement here: their tests check the stated
error bounds against the exact reports instead."""

from __future__ import annotations

from ordermart.operators.cleaning_sql import (
    CLEAN_SOURCES_CTES,
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    PAYMENT_COLUMNS,
    PRODUCT_COLUMNS,
    SHIPMENT_COLUMNS,
    leading_date_sql,
)
from ordermart.operators.star_sql import MASKED_ADDRESS, MASKED_CARD, MASKED_EMAIL, MASKED_PHONE, WAREHOUSE_CTES

DUPLICATE_REPORT_SQL = f"""
SELECT 'orders' AS source, (SELECT count(*) FROM order_lines) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {ORDER_COLUMNS} FROM order_lines)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM order_lines)) AS distinct_keys
UNION ALL SELECT 'customers', (SELECT count(*) FROM shoppers),
  (SELECT count(*) FROM (SELECT DISTINCT {CUSTOMER_COLUMNS} FROM shoppers)),
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shoppers))
UNION ALL SELECT 'products', (SELECT count(*) FROM products),
  (SELECT count(*) FROM (SELECT DISTINCT {PRODUCT_COLUMNS} FROM products)),
  (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products))
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments),
  (SELECT count(*) FROM (SELECT DISTINCT {PAYMENT_COLUMNS} FROM payments)),
  (SELECT count(*) FROM (SELECT DISTINCT payment_id FROM payments))
UNION ALL SELECT 'shipping', (SELECT count(*) FROM shipments),
  (SELECT count(*) FROM (SELECT DISTINCT {SHIPMENT_COLUMNS} FROM shipments)),
  (SELECT count(*) FROM (SELECT DISTINCT shipping_id FROM shipments))
"""



ORPHAN_REPORT_SQL = f"""
WITH {CLEAN_SOURCES_CTES},
line_orders AS (SELECT DISTINCT order_id FROM clean_order_lines)
SELECT 'line_unknown_customer' AS check_name,
  (SELECT count(*) FROM clean_order_lines l WHERE NOT EXISTS (SELECT 1 FROM clean_shoppers c WHERE c.customer_id = l.customer_id)) AS row_count
UNION ALL SELECT 'line_unknown_product',
  (SELECT count(*) FROM clean_order_lines l WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = l.product_id))
UNION ALL SELECT 'line_bad_order_date',
  (SELECT count(*) FROM clean_order_lines WHERE {leading_date_sql('order_date')} IS NULL)
UNION ALL SELECT 'order_without_payment',
  (SELECT count(*) FROM line_orders o WHERE NOT EXISTS (SELECT 1 FROM clean_payments p WHERE p.order_id = o.order_id))
UNION ALL SELECT 'order_without_shipment',
  (SELECT count(*) FROM line_orders o WHERE NOT EXISTS (SELECT 1 FROM clean_shipments s WHERE s.order_id = o.order_id))
UNION ALL SELECT 'payment_unknown_order',
  (SELECT count(*) FROM clean_payments p WHERE NOT EXISTS (SELECT 1 FROM line_orders o WHERE o.order_id = p.order_id))
UNION ALL SELECT 'shipment_unknown_order',
  (SELECT count(*) FROM clean_shipments s WHERE NOT EXISTS (SELECT 1 FROM line_orders o WHERE o.order_id = s.order_id))
"""

LANDING_LAG_HISTOGRAM_SQL = f"""
SELECT CAST(date_diff('day', {leading_date_sql('order_date')}, CAST(ingested_at AS DATE)) AS INTEGER) AS lag_days,
  count(*) AS row_count
FROM order_lines GROUP BY 1
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH {WAREHOUSE_CTES}
SELECT carrier, shipping_mode, count(*) AS shipments,
  count(*) FILTER (WHERE status = 'Delivered') AS delivered,
  count(*) FILTER (WHERE status = 'Returned') AS returned,
  avg(delivery_days) AS avg_delivery_days, max(delivery_days) AS max_delivery_days
FROM dim_shipping GROUP BY carrier, shipping_mode
"""

PAYMENT_STATUS_SUMMARY_SQL = f"""
WITH {WAREHOUSE_CTES}
SELECT payment_method, payment_status, count(*) AS payments, count(DISTINCT order_id) AS orders
FROM dim_payment GROUP BY payment_method, payment_status
"""

_DATED_BUYERS = """SELECT f.customer_key, f.order_id, f.net_amount, d.full_date, d.year, d.month
  FROM fact_orders f JOIN dim_date d ON d.date_key = f.date_key
  WHERE f.customer_key IS NOT NULL"""

MONTHLY_ACTIVE_BUYERS_SQL = f"""
WITH {WAREHOUSE_CTES}
SELECT year, month, count(DISTINCT customer_key) AS buyers FROM ({_DATED_BUYERS}) GROUP BY year, month
"""

COHORT_RETENTION_SQL = f"""
WITH {WAREHOUSE_CTES},
buyer_months AS (SELECT DISTINCT customer_key, year * 12 + month - 1 AS m FROM ({_DATED_BUYERS})),
cohorts AS (SELECT customer_key, min(m) AS cohort FROM buyer_months GROUP BY customer_key),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT CAST(c.cohort // 12 AS INTEGER) AS cohort_year, CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(b.m - c.cohort AS INTEGER) AS months_since, s.cohort_size, count(*) AS active_buyers
FROM buyer_months b JOIN cohorts c USING (customer_key) JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, b.m - c.cohort, s.cohort_size
"""

# Score = 1 + floor(5 p), p = share of non-NULL values strictly below; rank()
# minus one counts them. Recency is reversed.
RFM_SCORES_SQL = f"""
WITH {WAREHOUSE_CTES},
latest AS (SELECT max(d.full_date) AS latest FROM fact_orders f JOIN dim_date d ON d.date_key = f.date_key),
per_buyer AS (
  SELECT f.customer_key,
    CAST(date_diff('day', max(d.full_date), (SELECT latest FROM latest)) AS INTEGER) AS recency_days,
    count(DISTINCT f.order_id) AS frequency, sum(f.net_amount) AS monetary
  FROM fact_orders f LEFT JOIN dim_date d ON d.date_key = f.date_key
  WHERE f.customer_key IS NOT NULL GROUP BY f.customer_key
),
ranked AS (
  SELECT *,
    CASE WHEN recency_days IS NOT NULL THEN (rank() OVER (ORDER BY recency_days) - 1)
      / (count(recency_days) OVER ()) END AS p_r,
    (rank() OVER (ORDER BY frequency) - 1) / (count(*) OVER ()) AS p_f,
    CASE WHEN monetary IS NOT NULL THEN (rank() OVER (ORDER BY monetary) - 1)
      / (count(monetary) OVER ()) END AS p_m
  FROM per_buyer
)
SELECT customer_key, recency_days, frequency, monetary,
  CAST(5 - floor(5 * p_r) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * p_f) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * p_m) AS INTEGER) AS m_score
FROM ranked
"""

PRODUCT_AFFINITY_SQL = f"""
WITH {CLEAN_SOURCES_CTES},
baskets AS (SELECT DISTINCT order_id, product_id FROM clean_order_lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY orders DESC, product_a, product_b LIMIT 100
"""

# Text columns of the six masked warehouse tables, in table order.
WAREHOUSE_TEXT_COLUMNS = {
    "dim_customer": ["customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
                     "country", "segment", "age_group"],
    "dim_product": ["product_id", "product_name", "category", "sub_category", "brand", "supplier"],
    "dim_date": ["month_name", "day_name"],
    "dim_shipping": ["shipping_id", "order_id", "carrier", "shipping_mode", "tracking_number", "status"],
    "dim_payment": ["payment_id", "order_id", "payment_method", "card_type", "card_number", "payment_status",
                    "transaction_id"],
    "fact_orders": ["order_id"],
}

_MASKED_EXPR = {
    ("dim_customer", "email"): MASKED_EMAIL,
    ("dim_customer", "phone"): MASKED_PHONE,
    ("dim_customer", "address"): MASKED_ADDRESS,
    ("dim_payment", "card_number"): MASKED_CARD,
}


def _leak_branch(table: str, column: str) -> str:
    expr = _MASKED_EXPR.get((table, column), column)
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"(SELECT count(*) FROM {table} WHERE ({expr}) IN (SELECT value FROM personal)) AS leaked"
    )


PII_LEAK_CHECK_SQL = (
    f"WITH {WAREHOUSE_CTES}, personal AS ("
    "SELECT email AS value FROM shoppers WHERE email IS NOT NULL "
    "UNION SELECT phone FROM shoppers WHERE phone IS NOT NULL "
    "UNION SELECT address FROM shoppers WHERE address IS NOT NULL "
    "UNION SELECT card_number FROM payments WHERE card_number IS NOT NULL) "
    + " UNION ALL ".join(_leak_branch(t, c) for t, cols in WAREHOUSE_TEXT_COLUMNS.items() for c in cols)
)

REFUND_REPORT_SQL = f"""
WITH {CLEAN_SOURCES_CTES},
priced AS (
  SELECT order_id, {leading_date_sql('order_date')} AS day,
    quantity * unit_price - quantity * unit_price * discount_pct + quantity * unit_price * tax_pct AS net
  FROM clean_order_lines
),
per_order AS (SELECT order_id, min(day) AS day, sum(net) FILTER (WHERE NOT isnan(net)) AS net FROM priced GROUP BY order_id),
marks AS (
  SELECT order_id, 1 AS returned, 0 AS failed FROM clean_shipments WHERE status = 'Returned'
  UNION ALL SELECT order_id, 0, 1 FROM clean_payments WHERE payment_status = 'Failed'
),
touched AS (SELECT order_id, sum(returned) AS returned, sum(failed) AS failed FROM marks GROUP BY order_id)
SELECT year(day) AS year, month(day) AS month, sum(returned) AS returned_shipments, sum(failed) AS failed_payments,
  coalesce(sum(net) FILTER (WHERE returned > 0), 0) AS returned_revenue,
  coalesce(sum(net) FILTER (WHERE failed > 0), 0) AS failed_revenue,
  coalesce(sum(net), 0) AS touched_revenue
FROM touched LEFT JOIN per_order USING (order_id) GROUP BY 1, 2
"""
