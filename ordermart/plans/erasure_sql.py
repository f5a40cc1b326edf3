"""Reference SQL (DuckDB dialect) for the values that erasing deleted customers removes."""

from __future__ import annotations

from ordermart.plans.erasure import PERSONAL

_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS erased FROM {table} WHERE "
    + ("order_id IN (SELECT order_id FROM their_orders)" if table == "payments" else "lower(trim(customer_id)) IN (SELECT person FROM people)")
    for table, columns in PERSONAL.items()
    for column in columns
)

ERASE_CUSTOMERS_SQL = f"""
WITH people AS (
  SELECT lower(trim(customer_id)) AS person FROM (
    SELECT customer_id, op, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_seq DESC) AS rn
    FROM shopper_updates
  ) WHERE rn = 1 AND op = 'delete'
),
their_orders AS (SELECT order_id FROM order_lines WHERE lower(trim(customer_id)) IN (SELECT person FROM people))
{_COUNTS}
"""
