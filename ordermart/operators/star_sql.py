"""Reference SQL (DuckDB dialect) for the star schema, masking and KPI jobs.

The WITH-clause members below build the six warehouse tables from the raw
tables by the same rules as the Spark jobs; each query constant
then selects one result. The tests run both and compare.
"""

from __future__ import annotations

from ordermart.operators.cleaning_sql import CLEAN_SOURCES_CTES, leading_date_sql

AS_OF = "DATE '2025-01-01'"

WAREHOUSE_CTES = f"""
{CLEAN_SOURCES_CTES},
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST) AS customer_key,
    customer_id, first_name, last_name, email, phone, address, city, state, country, segment,
    {leading_date_sql('signup_date')} AS signup_date,
    CASE
      WHEN {leading_date_sql('signup_date')} IS NULL THEN 'Loyal'
      WHEN date_diff('day', {leading_date_sql('signup_date')}, {AS_OF}) < 365 THEN 'New'
      WHEN date_diff('day', {leading_date_sql('signup_date')}, {AS_OF}) < 730 THEN 'Regular'
      ELSE 'Loyal'
    END AS age_group
  FROM clean_shoppers
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id ASC NULLS FIRST) AS product_key, *
  FROM clean_products
),
order_days AS (SELECT {leading_date_sql('order_date')} AS d FROM clean_order_lines),
dim_date AS (
  SELECT row_number() OVER (ORDER BY full_date) AS date_key, full_date,
    CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
    CAST(month(full_date) AS INTEGER) AS month, monthname(full_date) AS month_name,
    CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
    CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, dayname(full_date) AS day_name,
    dayofweek(full_date) IN (0, 6) AS is_weekend
  FROM (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS full_date
    FROM order_days HAVING min(d) IS NOT NULL
  )
),
dim_shipping AS (
  SELECT row_number() OVER (ORDER BY shipping_id) AS shipping_key,
    shipping_id, order_id, carrier, shipping_mode, tracking_number,
    {leading_date_sql('ship_date')} AS ship_date, {leading_date_sql('delivery_date')} AS delivery_date,
    CAST(date_diff('day', {leading_date_sql('ship_date')}, {leading_date_sql('delivery_date')}) AS INTEGER) AS delivery_days,
    shipping_cost, status
  FROM clean_shipments
),
dim_payment AS (
  SELECT row_number() OVER (ORDER BY payment_id) AS payment_key,
    payment_id, order_id, payment_method, card_type, card_number, payment_status,
    {leading_date_sql('payment_date')} AS payment_date, transaction_id
  FROM clean_payments
),
line_amounts AS (
  SELECT order_id, customer_id, product_id, {leading_date_sql('order_date')} AS order_day,
    quantity, unit_price, discount_pct, tax_pct,
    quantity * unit_price AS total_amount,
    quantity * unit_price * discount_pct AS discount_amount,
    quantity * unit_price * tax_pct AS tax_amount,
    quantity * unit_price - quantity * unit_price * discount_pct + quantity * unit_price * tax_pct AS net_amount
  FROM clean_order_lines
),
keyed_lines AS (
  SELECT l.*, c.customer_key, p.product_key, d.date_key
  FROM line_amounts l
  LEFT JOIN dim_customer c ON c.customer_id = l.customer_id
  LEFT JOIN dim_product p ON p.product_id = l.product_id
  LEFT JOIN dim_date d ON d.full_date = l.order_day
),
fact_orders AS (
  SELECT l.order_id, l.customer_key, l.product_key, l.date_key, s.shipping_key, y.payment_key,
    l.quantity, l.unit_price, l.total_amount, l.discount_amount, l.tax_amount, l.net_amount
  FROM keyed_lines l
  LEFT JOIN dim_payment y ON y.order_id = l.order_id
  LEFT JOIN dim_shipping s ON s.order_id = l.order_id
)
"""


def _with(body: str) -> str:
    return f"WITH {WAREHOUSE_CTES} {body}"


SURROGATE_KEYS_SQL = _with("SELECT customer_key, customer_id FROM dim_customer")
CUSTOMER_TENURE_SQL = _with("SELECT customer_id, signup_date, age_group FROM dim_customer")
DIM_CUSTOMER_SQL = _with("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _with("SELECT * FROM dim_product")
DIM_DATE_SQL = _with("SELECT * FROM dim_date")
DIM_SHIPPING_SQL = _with("SELECT * FROM dim_shipping")
DIM_PAYMENT_SQL = _with("SELECT * FROM dim_payment")
LINE_AMOUNTS_SQL = _with(
    "SELECT order_id, product_id, quantity, unit_price, discount_pct, tax_pct, "
    "total_amount, discount_amount, tax_amount, net_amount FROM line_amounts"
)
FACT_ORDERS_SQL = _with("SELECT * FROM fact_orders")
FACT_ORDERS_FIRST_MATCH_SQL = _with(
    """SELECT l.order_id, l.customer_key, l.product_key, l.date_key,
      (SELECT min(shipping_key) FROM dim_shipping s WHERE s.order_id = l.order_id) AS shipping_key,
      (SELECT min(payment_key) FROM dim_payment y WHERE y.order_id = l.order_id) AS payment_key,
      l.quantity, l.unit_price, l.total_amount, l.discount_amount, l.tax_amount, l.net_amount
    FROM keyed_lines l"""
)
MULTI_PAYMENT_ORDERS_SQL = _with(
    """SELECT order_id, lines, payments, shipments,
      lines * greatest(payments, 1) * greatest(shipments, 1) AS fact_rows
    FROM (
      SELECT o.order_id, o.lines,
        (SELECT count(*) FROM clean_payments p WHERE p.order_id = o.order_id) AS payments,
        (SELECT count(*) FROM clean_shipments s WHERE s.order_id = o.order_id) AS shipments
      FROM (SELECT order_id, count(*) AS lines FROM clean_order_lines GROUP BY order_id) o
    ) WHERE payments > 1 OR shipments > 1"""
)
STAR_SCHEMA_SQL = _with(
    """SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS row_count
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
    UNION ALL SELECT 'dim_shipping', (SELECT count(*) FROM dim_shipping)
    UNION ALL SELECT 'dim_payment', (SELECT count(*) FROM dim_payment)
    UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact_orders)"""
)

# Display masks: two leading characters of the local part then ****@domain;
# **** and the last four characters; the literal [REDACTED].
MASKED_EMAIL = (
    "CASE WHEN strpos(email, '@') > 0 THEN left(split_part(email, '@', 1), 2) || '****@' || split_part(email, '@', 2) END"
)
MASKED_PHONE = "'****' || right(phone, 4)"
MASKED_ADDRESS = "CASE WHEN address IS NOT NULL THEN '[REDACTED]' END"
MASKED_CARD = "'****' || right(card_number, 4)"

MASK_EMAIL_SQL = _with(f"SELECT customer_id, {MASKED_EMAIL} AS email FROM dim_customer")
MASK_PHONE_SQL = _with(f"SELECT customer_id, {MASKED_PHONE} AS phone FROM dim_customer")
MASK_REDACT_SQL = _with(f"SELECT customer_id, {MASKED_ADDRESS} AS address FROM dim_customer")
MASK_CARD_SQL = _with(f"SELECT payment_id, {MASKED_CARD} AS card_number FROM dim_payment")
MASK_TABLES_SQL = _with(
    f"""SELECT 'dim_customer' AS table_name, customer_id AS row_id, 'email' AS column_name, {MASKED_EMAIL} AS masked_value FROM dim_customer
    UNION ALL SELECT 'dim_customer', customer_id, 'phone', {MASKED_PHONE} FROM dim_customer
    UNION ALL SELECT 'dim_customer', customer_id, 'address', {MASKED_ADDRESS} FROM dim_customer
    UNION ALL SELECT 'dim_payment', payment_id, 'card_number', {MASKED_CARD} FROM dim_payment"""
)

# ------------------------------------------------------------------ KPIs

KPI_TOTAL_REVENUE_SQL = _with(
    "SELECT sum(net_amount) AS total_revenue, count(order_id) AS total_orders, "
    "count(DISTINCT order_id) AS unique_orders FROM fact_orders"
)

_MONTHLY = """SELECT d.year, d.month, d.month_name, sum(f.net_amount) AS revenue,
    count(DISTINCT f.order_id) AS num_orders, avg(f.net_amount) AS avg_order_value
  FROM fact_orders f LEFT JOIN dim_date d ON d.date_key = f.date_key
  GROUP BY d.year, d.month, d.month_name"""

KPI_REVENUE_BY_MONTH_SQL = _with(f"{_MONTHLY} ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST")

# Monthly revenue with each order line counted once (no payment or shipment fan-out).
KPI_REVENUE_BY_MONTH_FIRST_MATCH_SQL = _with(
    """SELECT d.year, d.month, d.month_name, sum(l.net_amount) AS revenue,
      count(DISTINCT l.order_id) AS num_orders, avg(l.net_amount) AS avg_order_value
    FROM keyed_lines l LEFT JOIN dim_date d ON d.date_key = l.date_key
    GROUP BY d.year, d.month, d.month_name
    ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST"""
)

KPI_REVENUE_GROWTH_SQL = _with(
    f"""SELECT year, month, month_name, revenue,
      CASE WHEN lag(revenue) OVER w IS NULL OR lag(revenue) OVER w = 0 THEN NULL
        ELSE (revenue - lag(revenue) OVER w) / lag(revenue) OVER w * 100 END AS mom_growth_pct
    FROM ({_MONTHLY})
    WINDOW w AS (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST)
    ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST"""
)

KPI_REVENUE_BY_CATEGORY_SQL = _with(
    """SELECT p.category, sum(f.net_amount) AS revenue, count(DISTINCT f.order_id) AS num_orders
    FROM fact_orders f LEFT JOIN dim_product p ON p.product_key = f.product_key
    GROUP BY p.category ORDER BY revenue DESC NULLS LAST"""
)

KPI_REVENUE_BY_SEGMENT_SQL = _with(
    """SELECT c.segment, sum(f.net_amount) AS revenue, count(DISTINCT f.order_id) AS num_orders,
      avg(f.net_amount) AS avg_order_value
    FROM fact_orders f LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
    GROUP BY c.segment ORDER BY revenue DESC NULLS LAST"""
)

_ORDER_VALUES = "SELECT order_id, sum(net_amount) AS order_value FROM fact_orders GROUP BY order_id"

KPI_AOV_SQL = _with(
    f"""SELECT avg(order_value) AS average_order_value, min(order_value) AS min_order_value,
      max(order_value) AS max_order_value FROM ({_ORDER_VALUES})"""
)

KPI_CUSTOMER_LIFETIME_VALUE_SQL = _with(
    """SELECT f.customer_key, c.customer_id, c.segment, f.total_spent, f.num_orders, f.avg_order_value
    FROM (SELECT customer_key, sum(net_amount) AS total_spent, count(DISTINCT order_id) AS num_orders,
            avg(net_amount) AS avg_order_value FROM fact_orders GROUP BY customer_key) f
    LEFT JOIN dim_customer c ON c.customer_key = f.customer_key"""
)

KPI_CUSTOMER_ACQUISITION_SQL = _with(
    """SELECT CAST(year(signup_date) AS INTEGER) AS signup_year, CAST(month(signup_date) AS INTEGER) AS signup_month,
      count(customer_id) AS new_customers
    FROM dim_customer GROUP BY 1, 2 ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST"""
)

# Exact halves of the binary value round to even: DECIMAL(38,20) holds every
# such double exactly, and ROUND_EVEN rounds the decimal.
KPI_CHURN_RATE_SQL = _with(
    """, buyers AS (
      SELECT f.customer_key, max(d.full_date) AS last_day
      FROM fact_orders f LEFT JOIN dim_date d ON d.date_key = f.date_key GROUP BY f.customer_key
    ), latest AS (SELECT max(last_day) AS latest FROM buyers)
    SELECT
      CASE WHEN (SELECT latest FROM latest) IS NULL THEN 0 ELSE count(*) END AS total_customers,
      CASE WHEN (SELECT latest FROM latest) IS NULL THEN 0
        ELSE count(*) FILTER (WHERE date_diff('day', last_day, (SELECT latest FROM latest)) > 90) END AS churned_customers,
      CASE WHEN (SELECT latest FROM latest) IS NULL OR count(*) = 0 THEN 0.0
        ELSE CAST(round_even(CAST(count(*) FILTER (WHERE date_diff('day', last_day, (SELECT latest FROM latest)) > 90) / count(*) * 100 AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS churn_rate_pct
    FROM buyers"""
).replace("WITH \n,", "WITH ")

_BUYER_ORDERS = "SELECT customer_key, count(DISTINCT order_id) AS orders FROM fact_orders GROUP BY customer_key"

KPI_REPEAT_PURCHASE_RATE_SQL = _with(
    f"""SELECT count(*) AS total_customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
      CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round_even(CAST(count(*) FILTER (WHERE orders >= 2) / count(*) * 100 AS DECIMAL(38, 20)), 2) AS DOUBLE) END
        AS repeat_purchase_rate_pct
    FROM ({_BUYER_ORDERS})"""
)

KPI_AVG_ORDERS_PER_CUSTOMER_SQL = _with(
    f"""SELECT avg(orders) AS avg_orders_per_customer, min(orders) AS min_orders, max(orders) AS max_orders
    FROM ({_BUYER_ORDERS})"""
)

KPI_TOP_PRODUCTS_BY_REVENUE_SQL = _with(
    """SELECT p.product_id, p.product_name, p.category, f.total_revenue
    FROM (SELECT product_key, sum(net_amount) AS total_revenue FROM fact_orders GROUP BY product_key) f
    LEFT JOIN dim_product p ON p.product_key = f.product_key
    ORDER BY f.total_revenue DESC NULLS LAST, p.product_id ASC NULLS LAST LIMIT 10"""
)

KPI_TOP_PRODUCTS_BY_QUANTITY_SQL = _with(
    """SELECT p.product_id, p.product_name, p.category, f.total_quantity
    FROM (SELECT product_key, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_orders GROUP BY product_key) f
    LEFT JOIN dim_product p ON p.product_key = f.product_key
    ORDER BY f.total_quantity DESC NULLS LAST, p.product_id ASC NULLS LAST LIMIT 10"""
)

# Half away from zero on the shortest decimal text of the double.
def _round_text(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


KPI_PRODUCT_PROFIT_MARGIN_SQL = _with(
    f"""SELECT product_id, product_name, category, unit_price, cost_price,
      CASE WHEN unit_price = 0 OR unit_price IS NULL OR cost_price IS NULL THEN NULL
        ELSE {_round_text('(unit_price - cost_price) / unit_price * 100')} END AS profit_margin_pct
    FROM dim_product ORDER BY profit_margin_pct DESC NULLS LAST"""
)

KPI_CATEGORY_CONTRIBUTION_SQL = _with(
    f"""SELECT p.category, sum(f.net_amount) AS category_revenue,
      {_round_text("sum(f.net_amount) / (SELECT coalesce(nullif(sum(net_amount), 0), 1) FROM fact_orders) * 100")} AS contribution_pct
    FROM fact_orders f LEFT JOIN dim_product p ON p.product_key = f.product_key
    GROUP BY p.category ORDER BY contribution_pct DESC NULLS LAST"""
)

KPI_AVG_DISCOUNT_BY_CATEGORY_SQL = _with(
    f"""SELECT p.category,
      {_round_text("avg(CASE WHEN f.total_amount > 0 THEN f.discount_amount / f.total_amount * 100 ELSE 0 END)")} AS avg_discount_pct
    FROM fact_orders f LEFT JOIN dim_product p ON p.product_key = f.product_key
    GROUP BY p.category ORDER BY p.category ASC NULLS FIRST"""
)
