"""Reference SQL (DuckDB dialect) for repaired spellings, over the raw tables registered as
views under their own names."""

from __future__ import annotations

from ordermart.plans.repair import ISSUED_IDS, LABELS


def _ids(table: str, column: str, master: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS old_value,
  (SELECT min(m.{column}) FROM {master} m WHERE lower(trim(m.{column})) = lower(trim(t.{column}))) AS new_value, count(*) AS row_count
FROM {table} t WHERE {column} NOT IN (SELECT {column} FROM {master} WHERE {column} IS NOT NULL) GROUP BY ALL"""


def _labels(table: str, column: str) -> str:
    return f"""
SELECT '{table}', '{column}', {column},
  first_value({column}) OVER (PARTITION BY lower(trim({column})) ORDER BY count(*) DESC, {column}), count(*)
FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""


REPAIR_SOURCES_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join([_ids(*key, master) for key, master in ISSUED_IDS.items()] + [_labels(*key) for key in LABELS])
    + ") WHERE new_value <> old_value"
)
