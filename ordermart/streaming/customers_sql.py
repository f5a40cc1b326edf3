"""Reference SQL (DuckDB dialect) for merging the customer change feed, over
the raw tables registered as views under their own names."""

from __future__ import annotations

from ordermart.operators.cleaning_sql import CLEAN_SOURCES_CTES

ATTRIBUTES = ("first_name", "last_name", "email", "phone", "address", "city", "state", "country", "segment",
              "signup_date")
_ATTRS = ", ".join(ATTRIBUTES)
_CHANGED_ATTRS = ", ".join(f"CASE WHEN op = 'delete' THEN NULL ELSE {a} END AS {a}" for a in ATTRIBUTES)

UPSERT_CUSTOMERS_SQL = f"""
WITH {CLEAN_SOURCES_CTES},
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_seq DESC) AS rn
    FROM shopper_updates
  ) WHERE rn = 1
)
SELECT customer_id, {_ATTRS} FROM clean_shoppers c
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.customer_id = c.customer_id)
UNION ALL
SELECT customer_id, {_ATTRS} FROM winners WHERE op <> 'delete'
"""

CUSTOMER_HISTORY_SQL = f"""
WITH {CLEAN_SOURCES_CTES},
versions AS (
  SELECT customer_id, {_ATTRS}, CAST(NULL AS TIMESTAMPTZ) AS valid_from, CAST(NULL AS BIGINT) AS change_seq,
    false AS is_deleted, 0 AS later
  FROM clean_shoppers
  UNION ALL
  SELECT customer_id, {_CHANGED_ATTRS}, CAST(changed_at AS TIMESTAMPTZ), change_seq, op = 'delete', 1
  FROM shopper_updates
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from,
  lead(valid_from) OVER w AS valid_to,
  row_number() OVER w = count(*) OVER (PARTITION BY customer_id) AS is_current,
  is_deleted, {_ATTRS}
FROM versions
WINDOW w AS (PARTITION BY customer_id ORDER BY later, valid_from NULLS FIRST, change_seq NULLS FIRST)
"""
