"""Reference SQL (DuckDB dialect) for the cleaning jobs.

Each constant states, over the raw tables registered as views under their own
names (order_lines, shoppers, products, payments, shipments), what the
matching Spark job returns. The tests run both and compare.
"""

from __future__ import annotations

ORDER_COLUMNS = (
    "order_id, customer_id, product_id, order_date, quantity, unit_price, discount_pct, tax_pct, ingested_at"
)
CUSTOMER_COLUMNS = (
    "customer_id, first_name, last_name, email, phone, address, city, state, country, segment, signup_date"
)
PRODUCT_COLUMNS = (
    "product_id, product_name, category, sub_category, brand, unit_price, cost_price, weight, supplier"
)
PAYMENT_COLUMNS = (
    "payment_id, order_id, payment_method, card_type, card_number, payment_status, payment_date, transaction_id"
)
SHIPMENT_COLUMNS = (
    "shipping_id, order_id, carrier, shipping_mode, tracking_number, ship_date, delivery_date, shipping_cost, status"
)


def _survivors(table: str, columns: str, keys: tuple[str, ...]) -> str:
    """Rows of ``table`` ranked within each key by the other columns, ascending,
    NULL last; rank 1 is the survivor."""
    others = [c.strip() for c in columns.split(",") if c.strip() not in keys]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in others)
    return (
        f"SELECT {columns}, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _rank "
        f"FROM {table}"
    )


# Survivors of the default chain of each source, as WITH-clause members.
CLEAN_SOURCES_CTES = f"""
dedup_order_lines AS (SELECT {ORDER_COLUMNS} FROM ({_survivors('order_lines', ORDER_COLUMNS, ('order_id', 'product_id'))}) WHERE _rank = 1),
clean_order_lines AS (
  SELECT * FROM dedup_order_lines
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity >= 0 AND unit_price >= 0
    AND discount_pct >= 0 AND discount_pct <= 1 AND NOT isnan(discount_pct)
),
clean_shoppers AS (
  SELECT {CUSTOMER_COLUMNS} FROM ({_survivors('shoppers', CUSTOMER_COLUMNS, ('customer_id',))})
  WHERE _rank = 1 AND customer_id IS NOT NULL
),
clean_products AS (
  SELECT {PRODUCT_COLUMNS} FROM ({_survivors('products', PRODUCT_COLUMNS, ('product_id',))})
  WHERE _rank = 1 AND unit_price >= 0 AND cost_price >= 0
),
clean_payments AS (
  SELECT {PAYMENT_COLUMNS} FROM ({_survivors('payments', PAYMENT_COLUMNS, ('payment_id',))})
  WHERE _rank = 1 AND payment_id IS NOT NULL AND order_id IS NOT NULL
),
clean_shipments AS (
  SELECT {SHIPMENT_COLUMNS} FROM ({_survivors('shipments', SHIPMENT_COLUMNS, ('shipping_id',))})
  WHERE _rank = 1 AND shipping_id IS NOT NULL AND order_id IS NOT NULL
)
"""

QUALITY_CHAIN_SQL = f"WITH {CLEAN_SOURCES_CTES} SELECT * FROM clean_order_lines"

DEDUP_BY_KEY_SQL = f"WITH {CLEAN_SOURCES_CTES} SELECT * FROM dedup_order_lines"

DEDUP_ROWS_SQL = f"SELECT DISTINCT {ORDER_COLUMNS} FROM order_lines"

DROP_NULL_COLUMNS_SQL = (
    f"SELECT {ORDER_COLUMNS} FROM order_lines "
    "WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL"
)

DROP_NULL_ANY_SQL = (
    f"SELECT {SHIPMENT_COLUMNS} FROM shipments WHERE "
    + " AND ".join(f"{c.strip()} IS NOT NULL" for c in SHIPMENT_COLUMNS.split(","))
    + " AND NOT isnan(shipping_cost)"
)

FILTER_RANGE_SQL = (
    f"SELECT {ORDER_COLUMNS} FROM order_lines WHERE discount_pct >= 0 AND discount_pct <= 1 AND NOT isnan(discount_pct)"
)

FILTER_NON_NEGATIVE_SQL = f"SELECT {ORDER_COLUMNS} FROM order_lines WHERE quantity >= 0 AND unit_price >= 0"

CLEAN_SOURCES_SQL = f"""
WITH {CLEAN_SOURCES_CTES}
SELECT 'orders' AS source, (SELECT count(*) FROM order_lines) AS rows_in, (SELECT count(*) FROM clean_order_lines) AS rows_out
UNION ALL SELECT 'customers', (SELECT count(*) FROM shoppers), (SELECT count(*) FROM clean_shoppers)
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM clean_payments)
UNION ALL SELECT 'shipping', (SELECT count(*) FROM shipments), (SELECT count(*) FROM clean_shipments)
"""

# Rows after each step of each chain, then before/after/removed per step.
QUALITY_AUDIT_SQL = f"""
WITH {CLEAN_SOURCES_CTES},
o2 AS (SELECT * FROM dedup_order_lines WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
o3 AS (SELECT * FROM o2 WHERE quantity >= 0 AND unit_price >= 0),
c1 AS (SELECT {CUSTOMER_COLUMNS} FROM ({_survivors('shoppers', CUSTOMER_COLUMNS, ('customer_id',))}) WHERE _rank = 1),
p1 AS (SELECT {PRODUCT_COLUMNS} FROM ({_survivors('products', PRODUCT_COLUMNS, ('product_id',))}) WHERE _rank = 1),
y1 AS (SELECT {PAYMENT_COLUMNS} FROM ({_survivors('payments', PAYMENT_COLUMNS, ('payment_id',))}) WHERE _rank = 1),
s1 AS (SELECT {SHIPMENT_COLUMNS} FROM ({_survivors('shipments', SHIPMENT_COLUMNS, ('shipping_id',))}) WHERE _rank = 1),
steps AS (
  SELECT 'orders' AS source, 1 AS step, 'deduplication' AS rule, (SELECT count(*) FROM order_lines) AS rows_before, (SELECT count(*) FROM dedup_order_lines) AS rows_after
  UNION ALL SELECT 'orders', 2, 'null_removal', (SELECT count(*) FROM dedup_order_lines), (SELECT count(*) FROM o2)
  UNION ALL SELECT 'orders', 3, 'non_negative(quantity,unit_price)', (SELECT count(*) FROM o2), (SELECT count(*) FROM o3)
  UNION ALL SELECT 'orders', 4, 'range_validation(discount_pct)', (SELECT count(*) FROM o3), (SELECT count(*) FROM clean_order_lines)
  UNION ALL SELECT 'customers', 1, 'deduplication', (SELECT count(*) FROM shoppers), (SELECT count(*) FROM c1)
  UNION ALL SELECT 'customers', 2, 'null_removal', (SELECT count(*) FROM c1), (SELECT count(*) FROM clean_shoppers)
  UNION ALL SELECT 'products', 1, 'deduplication', (SELECT count(*) FROM products), (SELECT count(*) FROM p1)
  UNION ALL SELECT 'products', 2, 'non_negative(unit_price,cost_price)', (SELECT count(*) FROM p1), (SELECT count(*) FROM clean_products)
  UNION ALL SELECT 'payments', 1, 'deduplication', (SELECT count(*) FROM payments), (SELECT count(*) FROM y1)
  UNION ALL SELECT 'payments', 2, 'null_removal', (SELECT count(*) FROM y1), (SELECT count(*) FROM clean_payments)
  UNION ALL SELECT 'shipping', 1, 'deduplication', (SELECT count(*) FROM shipments), (SELECT count(*) FROM s1)
  UNION ALL SELECT 'shipping', 2, 'null_removal', (SELECT count(*) FROM s1), (SELECT count(*) FROM clean_shipments)
)
SELECT source, CAST(step AS INTEGER) AS step, rule, rows_before, rows_after, rows_before - rows_after AS rows_removed FROM steps
"""

# Each raw row once per occurrence, labelled with the first step that removes it.
REJECT_REPORT_SQL = f"""
WITH ranked AS ({_survivors('order_lines', ORDER_COLUMNS, ('order_id', 'product_id'))})
SELECT {ORDER_COLUMNS},
  CASE
    WHEN _rank > 1 THEN 'deduplication'
    WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'null_removal'
    WHEN NOT (coalesce(quantity >= 0, false) AND coalesce(unit_price >= 0, false)) THEN 'non_negative(quantity,unit_price)'
    ELSE 'range_validation(discount_pct)'
  END AS rejected_by
FROM ranked
WHERE NOT (
  _rank = 1 AND order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND coalesce(quantity >= 0, false) AND coalesce(unit_price >= 0, false)
  AND coalesce(discount_pct >= 0 AND discount_pct <= 1 AND NOT isnan(discount_pct), false)
)
"""

def leading_date_sql(column: str) -> str:
    """The valid yyyy-MM-dd day at the start of ``column``, else NULL."""
    return (
        f"CAST(TRY_STRPTIME(NULLIF(regexp_extract({column}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), ''), "
        f"'%Y-%m-%d') AS DATE)"
    )
