"""KPIs and edge cases against values worked out by hand.

All customers, orders, cards and payments here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.functions import masks
from ordermart.operators import cleaning, dimensions, kpis
from ordermart.plans.star import build_star
from ordermart.schemas import ORDER_LINES, PAYMENTS, PRODUCTS, SHIPMENTS, SHOPPERS

LANDED = dt.datetime(2023, 3, 1)
#: Net amounts 45, 10, 24 and 12.
ORDERS = [
    ("A7", "K1", "TEA", "2023-03-04", 4, 12.5, 0.2, 0.1),
    ("A7", "K1", "MUG", "2023-03-04", 1, 8.0, 0.0, 0.25),
    ("B2", "K2", "MUG", "2023-04-09", 5, 8.0, 0.5, 0.1),
    ("C5", "K2", "MUG", "2023-04-30", 2, 8.0, 0.25, 0.0),
]


def _customer(key: str, segment: str, signup: str | None) -> tuple:
    return (key, "Ann", "Example", "ann@example.com", "555-0100", "1 Main St", "Town", "State", "Land", segment, signup)


def _star(spark, orders=ORDERS, payments=None, shipments=None, **options):
    ids = sorted({o[0] for o in orders})
    payments = [(f"PAY-{i}", i, "Completed") for i in ids] if payments is None else payments
    shipments = [(f"SHIP-{i}", i) for i in ids] if shipments is None else shipments
    rows = {
        "orders": ([(*o, LANDED) for o in orders], ORDER_LINES),
        "customers": ([_customer("K1", "Personal", "2022-11-05"), _customer("K2", "Enterprise", "2023-04-20")], SHOPPERS),
        "products": (
            [("TEA", "Green tea", "Beverages", "Tea", "Leaf", 12.5, 5.0, 0.2, "S9"), ("MUG", "Blue mug", "Kitchen", "Cups", "Clay", 8.0, 6.0, 0.4, "S3")],
            PRODUCTS,
        ),
        "payments": ([(p, o, "Credit Card", None, None, status, "2023-01-10T10:00:00", "T") for p, o, status in payments], PAYMENTS),
        "shipping": ([(s, o, "Post", "Standard", "N", "2023-01-11", "2023-01-14", 5.0, "Delivered") for s, o in shipments], SHIPMENTS),
    }
    return build_star({n: spark.createDataFrame(r, schema) for n, (r, schema) in rows.items()}, "2025-01-01", **options)


@pytest.fixture(scope="module")
def found(spark):
    return {name: df.collect() for name, df in kpis.kpi_suite(_star(spark)).items()}


@pytest.mark.parametrize(
    "name,expected",
    [
        ("kpi_total_revenue", [(91.0, 4, 3)]),
        ("kpi_revenue_by_month", [(2023, 3, "March", 55.0, 1, 27.5), (2023, 4, "April", 36.0, 2, 18.0)]),
        ("kpi_revenue_by_category", [("Kitchen", 46.0, 3), ("Beverages", 45.0, 1)]),
        ("kpi_revenue_by_segment", [("Personal", 55.0, 1, 27.5), ("Enterprise", 36.0, 2, 18.0)]),
        ("kpi_aov", [(91.0 / 3, 12.0, 55.0)]),
        ("kpi_customer_lifetime_value", [(1, "K1", "Personal", 55.0, 1, 27.5), (2, "K2", "Enterprise", 36.0, 2, 18.0)]),
        ("kpi_customer_acquisition", [(2022, 11, 1), (2023, 4, 1)]),
        ("kpi_churn_rate", [(2, 0, 0.0)]),
        ("kpi_repeat_purchase_rate", [(2, 1, 50.0)]),
        ("kpi_avg_orders_per_customer", [(1.5, 1, 2)]),
        ("kpi_category_contribution", [("Kitchen", 46.0, 50.55), ("Beverages", 45.0, 49.45)]),
        ("kpi_avg_discount_by_category", [("Beverages", 20.0), ("Kitchen", 25.0)]),
    ],
)
def test_three_orders(found, name, expected):
    got = sorted(map(tuple, found[name]), key=repr)
    for row, wanted in zip(got, sorted(expected, key=repr), strict=True):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in wanted)


def test_three_orders_growth_margin_and_top_products(found):
    growth = {r.month: r[-1] for r in found["kpi_revenue_growth"]}
    assert growth[3] is None and growth[4] == pytest.approx(-34.545455, abs=1e-6)
    assert sorted(r[-1] for r in found["kpi_product_profit_margin"]) == [25.0, 60.0]
    assert [r[-1] for r in found["kpi_top_products_by_revenue"]] == pytest.approx([46.0, 45.0])
    assert [r[-1] for r in found["kpi_top_products_by_quantity"]] == [8, 4]


def test_a_failed_payment_still_counts_as_revenue(spark):
    star = _star(spark, [("O", "K1", "TEA", "2023-01-10", 1, 100.0, 0.5, 0.1)], payments=[("P", "O", "Failed")])
    assert kpis.kpi_total_revenue(star["fact_orders"]).first()[0] == pytest.approx(60.0)


@pytest.mark.parametrize("first_match,rows", [(False, 4), (True, 1)])
def test_two_payments_and_two_shipments(spark, first_match, rows):
    star = _star(spark, ORDERS[:1], [("P1", "A7", "Failed"), ("P2", "A7", "Completed")], [("S1", "A7"), ("S2", "A7")], first_match=first_match)
    assert star["fact_orders"].count() == rows


def test_unknown_customers_are_one_buyer(spark):
    orders = [("A", "X1", "TEA", "2023-01-01", 1, 1.0, 0.0, 0.0), ("B", "X2", "TEA", "2023-01-02", 1, 1.0, 0.0, 0.0)]
    assert tuple(kpis.kpi_repeat_purchase_rate(_star(spark, orders)["fact_orders"]).first()) == (1, 1, 100.0)


def test_growth_skips_months_without_orders(spark):
    star = _star(spark, [("A", "K1", "TEA", "2023-01-01", 1, 100.0, 0.0, 0.0), ("B", "K1", "TEA", "2023-03-01", 1, 150.0, 0.0, 0.0)])
    by_month = kpis.kpi_revenue_by_month(star["fact_orders"], star["dim_date"])
    assert {r.month: r[-1] for r in kpis.kpi_revenue_growth(by_month).collect()} == {1: None, 3: 50.0}


def test_churn_starts_after_ninety_days(spark):
    last = dt.date(2023, 6, 30)
    orders = [(f"O{d}", c, "TEA", str(last - dt.timedelta(d)), 1, 1.0, 0.0, 0.0) for d, c in ((0, "K1"), (90, "K2"), (91, "X"))]
    star = _star(spark, orders)
    assert tuple(kpis.kpi_churn_rate(star["fact_orders"], star["dim_date"]).first()) == (3, 1, 33.33)


def test_no_orders(spark):
    star = _star(spark, [])
    assert star["dim_date"].count() == 0
    assert tuple(kpis.kpi_total_revenue(star["fact_orders"]).first()) == (None, 0, 0)
    assert tuple(kpis.kpi_churn_rate(star["fact_orders"], star["dim_date"]).first()) == (0, 0, 0.0)
    assert tuple(kpis.kpi_repeat_purchase_rate(star["fact_orders"]).first()) == (0, 0, 0.0)


def test_tenure_bands_at_their_limits(spark):
    as_of = dt.date(2025, 1, 1)
    days = {-1: "New", 364: "New", 365: "Regular", 729: "Regular", 730: "Loyal"}
    rows = [_customer(str(n), "Personal", str(as_of - dt.timedelta(n))) for n in days] + [_customer("none", "Personal", None)]
    got = {r.customer_id: r.age_group for r in dimensions.customer_tenure(spark.createDataFrame(rows, SHOPPERS), as_of).collect()}
    assert got == {**{str(n): band for n, band in days.items()}, "none": "Loyal"}


def test_order_of_rules_matters(spark):
    rows = spark.createDataFrame([("A", "P", -1), ("A", "P", 2)], "order_id string, product_id string, quantity int")
    keys = ["order_id", "product_id"]
    assert cleaning.keep_non_negative(cleaning.dedup_by_key(rows, keys), ["quantity"]).count() == 0
    assert cleaning.dedup_by_key(cleaning.keep_non_negative(rows, ["quantity"]), keys).count() == 1


def test_filters_on_nan_and_null(spark):
    rows = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    kept = (cleaning.drop_nulls(rows, ["v"]), cleaning.keep_in_range(rows, "v", 0.0, 1.0), cleaning.keep_non_negative(rows, ["v"]))
    assert [df.count() for df in kept] == [1, 1, 2]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_values_become_null_with_and_without_ansi(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        row = spark.createDataFrame([("abc", "a@b@c", "123")], "plain string, email string, phone string").select(
            masks.mask_email(F.col("plain")), masks.mask_email(F.col("email")), masks.mask_phone(F.col("phone")), masks.mask_email(F.lit(None).cast("string"))
        ).first()
        assert tuple(row) == (None, "a****@b", "****123", None)
        free = spark.createDataFrame([(1, "P", "Gift", "Free", 0.0, 5.0)], "product_key long, product_id string, product_name string, category string, unit_price double, cost_price double")
        assert kpis.kpi_product_profit_margin(free).first()[-1] is None
        dated = spark.createDataFrame([_customer("C", "Personal", "x")], SHOPPERS)
        assert dimensions.customer_tenure(dated, "2025-01-01").first().signup_date is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_families_can_be_chosen_and_added(spark):
    star = _star(spark)
    assert set(kpis.kpi_suite(star, [kpis.REVENUE])) == set(kpis.revenue_kpis(star))
    custom = kpis.kpi_suite(star, [kpis.REVENUE, lambda t: {"kpi_aov": t["fact_orders"].limit(0)}])
    assert custom["kpi_aov"].count() == 0
    with pytest.raises(ValueError, match="weather"):
        kpis.kpi_suite(star, ["weather"])
