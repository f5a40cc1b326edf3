"""Declared schemas of the five raw sources, the change feed and the warehouse tables.

Sources are read with these schemas so that no pass is spent on inference and
ids keep their text form (``00123`` stays text).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS, DT, B = (
    T.StringType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.TimestampType(),
    T.DateType(),
    T.BooleanType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_LINES = _struct(
    ("order_id", S),
    ("customer_id", S),
    ("product_id", S),
    ("order_date", S),
    ("quantity", I),
    ("unit_price", D),
    ("discount_pct", D),
    ("tax_pct", D),
    ("ingested_at", TS),
)

CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "country",
    "segment",
    "signup_date",
)

SHOPPERS = _struct(("customer_id", S), *[(c, S) for c in CUSTOMER_ATTRIBUTES])

PRODUCTS = _struct(
    ("product_id", S),
    ("product_name", S),
    ("category", S),
    ("sub_category", S),
    ("brand", S),
    ("unit_price", D),
    ("cost_price", D),
    ("weight", D),
    ("supplier", S),
)

PAYMENTS = _struct(
    ("payment_id", S),
    ("order_id", S),
    ("payment_method", S),
    ("card_type", S),
    ("card_number", S),
    ("payment_status", S),
    ("payment_date", S),
    ("transaction_id", S),
)

SHIPMENTS = _struct(
    ("shipping_id", S),
    ("order_id", S),
    ("carrier", S),
    ("shipping_mode", S),
    ("tracking_number", S),
    ("ship_date", S),
    ("delivery_date", S),
    ("shipping_cost", D),
    ("status", S),
)

SHOPPER_UPDATES = _struct(
    ("change_seq", L),
    ("customer_id", S),
    ("op", S),
    ("changed_at", TS),
    *[(c, S) for c in CUSTOMER_ATTRIBUTES],
)

# Source name -> (table file name, declared schema). The source names are the
# ones the job description, the cleaning chains and the reports use.
SOURCES: dict[str, tuple[str, T.StructType]] = {
    "orders": ("order_lines", ORDER_LINES),
    "customers": ("shoppers", SHOPPERS),
    "products": ("products", PRODUCTS),
    "payments": ("payments", PAYMENTS),
    "shipping": ("shipments", SHIPMENTS),
}

SOURCE_ORDER = ("orders", "customers", "products", "payments", "shipping")

# Natural key of each source, used by deduplication and the duplicate report.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "orders": ("order_id", "product_id"),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "payments": ("payment_id",),
    "shipping": ("shipping_id",),
}

WAREHOUSE_TABLES = (
    "dim_customer",
    "dim_product",
    "dim_date",
    "dim_shipping",
    "dim_payment",
    "fact_orders",
)

FACT_COLUMNS = (
    "order_id",
    "customer_key",
    "product_key",
    "date_key",
    "shipping_key",
    "payment_key",
    "quantity",
    "unit_price",
    "total_amount",
    "discount_amount",
    "tax_amount",
    "net_amount",
)
