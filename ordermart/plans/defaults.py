"""Default job description: rule chains per source, masking policy, outputs.

These mirror the shape of a job description file: plain mappings that callers
can copy and change.
"""

from __future__ import annotations

import datetime as _dt

DEFAULT_AS_OF = _dt.date(2025, 1, 1)

# Cleaning chains, rules applied in order to the survivors of the previous rule.
DEFAULT_RULES: dict[str, list[dict]] = {
    "orders": [
        {"name": "deduplication", "params": {"subset": ["order_id", "product_id"]}},
        {"name": "null_removal", "params": {"columns": ["order_id", "customer_id", "product_id"]}},
        {"name": "non_negative", "params": {"columns": ["quantity", "unit_price"]}},
        {"name": "range_validation", "params": {"column": "discount_pct", "min_val": 0.0, "max_val": 1.0}},
    ],
    "customers": [
        {"name": "deduplication", "params": {"subset": ["customer_id"]}},
        {"name": "null_removal", "params": {"columns": ["customer_id"]}},
    ],
    "products": [
        {"name": "deduplication", "params": {"subset": ["product_id"]}},
        {"name": "non_negative", "params": {"columns": ["unit_price", "cost_price"]}},
    ],
    "payments": [
        {"name": "deduplication", "params": {"subset": ["payment_id"]}},
        {"name": "null_removal", "params": {"columns": ["payment_id", "order_id"]}},
    ],
    "shipping": [
        {"name": "deduplication", "params": {"subset": ["shipping_id"]}},
        {"name": "null_removal", "params": {"columns": ["shipping_id", "order_id"]}},
    ],
}

# Masking policy: rules applied in order, per table and column.
DEFAULT_MASKING: list[dict] = [
    {
        "table": "dim_customer",
        "fields": [
            {"column": "email", "strategy": "partial_email"},
            {"column": "phone", "strategy": "partial_phone"},
            {"column": "address", "strategy": "redact"},
        ],
    },
    {"table": "dim_payment", "fields": [{"column": "card_number", "strategy": "hash_partial"}]},
]

# Formats in which the warehouse job receives each source.
DEFAULT_SOURCE_FORMATS: dict[str, str] = {
    "orders": "csv",
    "customers": "json",
    "products": "csv",
    "payments": "parquet",
    "shipping": "json",
}
