"""Orders against the payment ledger, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermart.operators import settlements as S
from ordermart.schemas import ORDER_LINES, PAYMENTS

NOW = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def shop(spark):
    """Orders A (two lines, two payments), B (short), C (never charged) and D (payment only)."""
    lines = [("A", "P1", 2, 10.0), ("A", "P2", 1, 5.0), ("B", "P1", 1, 10.0), ("C", "P1", 1, 7.0)]
    orders = [(o, "CUST-1", p, "2024-04-30", q, price, 0.0, 0.0, NOW) for o, p, q, price in lines]
    payments = [(p, o, *[None] * 6) for p, o in [("a1", "A"), ("a2", "A"), ("b", "B"), ("c", "C"), ("d", "D")]]
    ledger = [
        ("a1", "charge", 20.0), ("a2", " Charge ", 5.0), ("a2", "REFUND", 3.0), ("b", "charge", 9.0), ("d", "charge", 1.0),
        ("lost", "charge", 4.0), (None, "refund", 2.0),
        ("a1", "charge", -1.0), ("a1", "charge", None), ("a1", "charge", float("nan")), ("a1", None, 8.0), ("b", "fee", 8.0),
    ]
    return (
        spark.createDataFrame(orders, ORDER_LINES),
        spark.createDataFrame(payments, PAYMENTS),
        spark.createDataFrame([(i, p, k, a, NOW) for i, (p, k, a) in enumerate(ledger)],
                              "movement_id bigint, payment_id string, kind string, amount double, booked_at timestamp"),
    )


def test_states_and_totals(shop):
    found = {r.order_id: tuple(r)[1:] for r in S.reconciled_orders(S.order_balances(*shop)).collect()}
    assert found == {
        "A": (25.0, 25.0, 3.0, "paid"),
        "B": (10.0, 9.0, 0.0, "short"),
        "C": (7.0, 0.0, 0.0, "unpaid"),
        "D": (0.0, 1.0, 0.0, "over"),
        None: (0.0, 4.0, 2.0, None),
    }


def test_unusable_and_unmatched_movements_are_told_apart(shop):
    _, payments, ledger = shop
    assert {r.movement_id for r in S.invalid_movements(ledger).collect()} == {7, 8, 9, 10, 11}
    assert {r.movement_id for r in S.unmatched_movements(ledger, payments).collect()} == {5, 6}


def test_months_keep_all_money(shop):
    found = {(r.year, r.month): tuple(r)[2:] for r in S.revenue_after_refunds(S.order_balances(*shop)).collect()}
    assert found == {(2024, 4): (42.0, 34.0, 3.0, 31.0), (None, None): (0.0, 5.0, 2.0, 3.0)}
