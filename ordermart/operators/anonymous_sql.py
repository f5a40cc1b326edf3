"""Reference SQL (DuckDB dialect) for the anonymous customer report, over the raw tables
registered as views under their own names."""

from __future__ import annotations

from ordermart.operators.cleaning_sql import CLEAN_SOURCES_CTES, leading_date_sql

_COLUMNS = ("signup_year", "segment", "state", "city")
_ROUNDS = (_COLUMNS, ("signup_year", "segment", "state"), ("segment", "state"), ("segment",), ())


def _round(number: int, kept: tuple[str, ...]) -> str:
    """Customers still left, each with the size of its group in this round."""
    columns = ", ".join(f"{c} AS g_{c}" if c in kept else f"NULL AS g_{c}" for c in _COLUMNS)
    window = f"PARTITION BY {', '.join(kept)}" if kept else ""
    source = "buyers" if number == 1 else f"(SELECT customer_id, {', '.join(_COLUMNS)} FROM round{number - 1} WHERE size < 10)"
    return f"round{number} AS (SELECT *, {columns}, count(*) OVER ({window}) AS size FROM {source})"


ANONYMOUS_CUSTOMER_REPORT_SQL = f"""
WITH {CLEAN_SOURCES_CTES},
buyers AS (
  SELECT customer_id, CAST(year({leading_date_sql('signup_date')}) AS INTEGER) AS signup_year, segment, state, city
  FROM clean_shoppers WHERE customer_id IN (SELECT customer_id FROM clean_order_lines)
),
{", ".join(_round(i, kept) for i, kept in enumerate(_ROUNDS, 1))},
published AS ({" UNION ALL ".join(f"SELECT customer_id, g_signup_year, g_segment, g_state, g_city FROM round{i} WHERE size >= 10" for i in range(1, 6))}),
lines AS (
  SELECT customer_id, order_id, quantity * unit_price - quantity * unit_price * discount_pct + quantity * unit_price * tax_pct AS net
  FROM clean_order_lines
)
SELECT g_signup_year AS signup_year, g_segment AS segment, g_state AS state, g_city AS city, count(DISTINCT customer_id) AS customers,
  count(DISTINCT order_id) AS orders, coalesce(sum(net) FILTER (NOT isnan(net)), 0) AS revenue
FROM published JOIN lines USING (customer_id) GROUP BY 1, 2, 3, 4
"""
