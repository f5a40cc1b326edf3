"""Reference SQL (DuckDB dialect) for the file round trips and the whole job,
over the raw tables registered as views under their own names."""

from __future__ import annotations

from ordermart.operators import star_sql as S
from ordermart.operators.cleaning_sql import (
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    PAYMENT_COLUMNS,
    PRODUCT_COLUMNS,
    SHIPMENT_COLUMNS,
)

READ_CSV_SQL = f"SELECT {ORDER_COLUMNS} FROM order_lines"
READ_JSON_SQL = f"SELECT {CUSTOMER_COLUMNS} FROM shoppers"
READ_PARQUET_SQL = f"SELECT {PAYMENT_COLUMNS} FROM payments"


def _columns(listing: str) -> int:
    return len(listing.split(","))


INGEST_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, '{fmt}' AS format, (SELECT count(*) FROM {table}) AS row_count, "
    f"CAST({_columns(cols)} AS INTEGER) AS column_count"
    for name, fmt, table, cols in [
        ("orders", "csv", "order_lines", ORDER_COLUMNS),
        ("customers", "json", "shoppers", CUSTOMER_COLUMNS),
        ("products", "csv", "products", PRODUCT_COLUMNS),
        ("payments", "parquet", "payments", PAYMENT_COLUMNS),
        ("shipping", "json", "shipments", SHIPMENT_COLUMNS),
    ]
)

# Column counts of the six warehouse tables.
WAREHOUSE_WIDTHS = {
    "dim_customer": 13,
    "dim_product": 10,
    "dim_date": 10,
    "dim_shipping": 11,
    "dim_payment": 9,
    "fact_orders": 12,
}

WRITE_WAREHOUSE_SQL = S._with(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, CAST({w} AS INTEGER) AS column_count"
        for t, w in WAREHOUSE_WIDTHS.items()
    )
)

KPI_STATEMENTS = {
    "kpi_total_revenue": S.KPI_TOTAL_REVENUE_SQL,
    "kpi_revenue_by_month": S.KPI_REVENUE_BY_MONTH_SQL,
    "kpi_revenue_growth": S.KPI_REVENUE_GROWTH_SQL,
    "kpi_revenue_by_category": S.KPI_REVENUE_BY_CATEGORY_SQL,
    "kpi_revenue_by_segment": S.KPI_REVENUE_BY_SEGMENT_SQL,
    "kpi_aov": S.KPI_AOV_SQL,
    "kpi_customer_lifetime_value": S.KPI_CUSTOMER_LIFETIME_VALUE_SQL,
    "kpi_customer_acquisition": S.KPI_CUSTOMER_ACQUISITION_SQL,
    "kpi_churn_rate": S.KPI_CHURN_RATE_SQL,
    "kpi_repeat_purchase_rate": S.KPI_REPEAT_PURCHASE_RATE_SQL,
    "kpi_avg_orders_per_customer": S.KPI_AVG_ORDERS_PER_CUSTOMER_SQL,
    "kpi_top_products_by_revenue": S.KPI_TOP_PRODUCTS_BY_REVENUE_SQL,
    "kpi_top_products_by_quantity": S.KPI_TOP_PRODUCTS_BY_QUANTITY_SQL,
    "kpi_product_profit_margin": S.KPI_PRODUCT_PROFIT_MARGIN_SQL,
    "kpi_category_contribution": S.KPI_CATEGORY_CONTRIBUTION_SQL,
    "kpi_avg_discount_by_category": S.KPI_AVG_DISCOUNT_BY_CATEGORY_SQL,
}

WRITE_KPIS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS kpi_name, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in KPI_STATEMENTS.items()
)

RUN_WAREHOUSE_JOB_SQL = (
    "SELECT table_name, 'warehouse' AS kind, row_count FROM ("
    + WRITE_WAREHOUSE_SQL
    + ") UNION ALL SELECT kpi_name, 'kpi', row_count FROM ("
    + WRITE_KPIS_SQL
    + ")"
)
