"""What the jobs build, and reports on rows made up for the test."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.operators import dimensions, reports


@pytest.fixture
def built(monkeypatch):
    """Names of the keyed dimensions that a job numbers."""
    names = []
    for name in ("dim_customer", "dim_product", "dim_date", "dim_shipping", "dim_payment"):
        original = getattr(dimensions, name)
        monkeypatch.setattr(dimensions, name, lambda *a, n=name, f=original, **k: names.append(n) or f(*a, **k))
    return names


@pytest.mark.parametrize(
    "job,expected",
    [
        (jobs.run_mask_email, ["dim_customer"]),
        (jobs.run_mask_card, ["dim_payment"]),
        (jobs.run_mask_tables, ["dim_customer", "dim_payment"]),
        (jobs.run_kpi_customer_acquisition, ["dim_customer"]),
        (jobs.run_kpi_product_profit_margin, ["dim_product"]),
        (jobs.run_cohort_retention, ["dim_customer", "dim_date"]),
    ],
)
def test_jobs_build_only_the_tables_they_need(spark, small_dir, built, job, expected):
    job(spark, small_dir)
    assert sorted(built) == expected


def test_refunds_count_each_order_line_once(spark):
    lines = spark.createDataFrame(
        [("A", "2024-01-31", 1, 10.0, 0.0, 0.1), ("A", "2024-02-01", 2, 10.0, 0.5, 0.0), ("B", "2024-01-05", 1, 5.0, 0.0, 0.0), ("C", "N/A", 1, 7.0, 0.0, 0.0), ("D", "2024-01-09", 1, 99.0, 0.0, 0.0)],
        "order_id string, order_date string, quantity int, unit_price double, discount_pct double, tax_pct double",
    )
    shipments = spark.createDataFrame([("A", "Returned"), ("A", "Returned"), ("D", "Delivered"), ("C", "Returned"), (None, "Returned")], "order_id string, status string")
    payments = spark.createDataFrame([("A", "Failed"), ("B", "Failed"), ("B", "Completed"), ("lost", "Failed")], "order_id string, payment_status string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in reports.refund_report(lines, payments, shipments).collect()}
    assert found == {(2024, 1): (2, 2, 21.0, 26.0, 26.0), (None, None): (2, 1, 7.0, 0.0, 7.0)}


def test_heavy_products_are_found_among_many_light_ones(spark):
    light = spark.range(20_000).selectExpr("id + 100 as product_key", "1 as quantity")
    heavy = spark.createDataFrame([(1, 900), (2, 150), (2, 150), (3, 100), (None, 10_000), (4, None)], "product_key bigint, quantity int")
    found = reports.heavy_hitter_products(light.union(heavy)).collect()
    assert {r.product_key: r.est_quantity for r in found} == {1: 900.0, 2: 300.0}
