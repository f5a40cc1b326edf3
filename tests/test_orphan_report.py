"""Orphan checks on built rows against counts made by hand."""

from __future__ import annotations

from ordermart.operators import reports

# Rows made up for the test: a line with no customer id, a line whose product
# is unknown, a repeated customer, an unreadable order day, an order with no
# payment, a payment with no order id and a shipment for an order with no
# lines.
LINES = [
    ("O1", "C1", "P1", "2024-01-01"),
    ("O1", "C1", "P2", "2024-01-01"),
    ("O2", None, "P1", "2024-01-02"),
    ("O3", "C9", "P9", "N/A"),
    ("O4", "C1", "P1", "2024-02-30"),
]
CUSTOMERS = [("C1",), ("C2",), (None,)]
PRODUCTS = [("P1",), ("P2",)]
PAYMENTS = [("O1",), ("O1",), ("O2",), (None,), ("O7",)]
SHIPMENTS = [("O1",), ("O3",), ("O8",), ("O8",)]


def _brute():
    customers = {c for (c,) in CUSTOMERS if c is not None}
    products = {p for (p,) in PRODUCTS if p is not None}
    line_orders = {o for o, *_ in LINES}
    paid = {o for (o,) in PAYMENTS if o is not None}
    shipped = {o for (o,) in SHIPMENTS if o is not None}
    return {
        "line_unknown_customer": sum(1 for _, c, _, _ in LINES if c not in customers),
        "line_unknown_product": sum(1 for _, _, p, _ in LINES if p not in products),
        "line_bad_order_date": 2,
        "order_without_payment": sum(1 for o in line_orders if o not in paid),
        "order_without_shipment": sum(1 for o in line_orders if o not in shipped),
        "payment_unknown_order": sum(1 for (o,) in PAYMENTS if o not in line_orders),
        "shipment_unknown_order": sum(1 for (o,) in SHIPMENTS if o not in line_orders),
    }


def test_orphan_counts_match_brute_force(spark):
    clean = {
        "orders": spark.createDataFrame(
            LINES, "order_id string, customer_id string, product_id string, order_date string"
        ),
        "customers": spark.createDataFrame(CUSTOMERS, "customer_id string"),
        "products": spark.createDataFrame(PRODUCTS, "product_id string"),
        "payments": spark.createDataFrame(PAYMENTS, "order_id string"),
        "shipping": spark.createDataFrame(SHIPMENTS, "order_id string"),
    }
    rows = reports.orphan_report(clean).collect()
    assert [r.check_name for r in rows] == list(_brute())
    assert {r.check_name: r.row_count for r in rows} == _brute()
