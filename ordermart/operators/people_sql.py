"""Reference SQL (DuckDB dialect) for linking customer ids, over the raw tables registered
as views under their own names."""

from __future__ import annotations

from ordermart.operators.cleaning_sql import CLEAN_SOURCES_CTES

LINK_CUSTOMERS_SQL = f"""
WITH RECURSIVE {CLEAN_SOURCES_CTES},
gone AS (
  SELECT customer_id FROM shopper_updates GROUP BY 1
  HAVING arg_max(op, (changed_at, change_seq)) = 'delete'
),
versions AS (
  SELECT customer_id, last_name, email, phone FROM clean_shoppers
  UNION ALL SELECT customer_id, last_name, email, phone FROM shopper_updates WHERE op <> 'delete'
),
records AS (
  SELECT customer_id, lower(trim(last_name)) AS name, lower(trim(email)) AS email,
    regexp_replace(regexp_replace(regexp_extract(lower(phone), '^(.*?)(ext|$)', 1, 's'), '[^0-9]', '', 'g'), '^1', '') AS phone
  FROM versions WHERE customer_id NOT IN (SELECT customer_id FROM gone)
),
contacts AS (
  SELECT customer_id, 'email ' || email AS contact FROM records WHERE email LIKE '%@%'
  UNION SELECT customer_id, 'phone ' || phone || ' ' || name FROM records WHERE length(phone) >= 7 AND name <> ''
),
links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b ON a.contact = b.contact
),
reach AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM records
  UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS ids FROM reach GROUP BY 1
"""
