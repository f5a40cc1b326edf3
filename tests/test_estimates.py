"""Estimating reports checked against exact answers and their stated bounds."""

from __future__ import annotations

import math

import pytest

from ordermart import jobs
from ordermart.operators import reports
from ordermart.operators import star_sql as S
from tests.sqlcheck import duck_connection


@pytest.fixture(scope="module")
def star(spark, small_dir):
    tables = jobs.star_tables(spark, small_dir)
    return {name: df.checkpoint() for name, df in tables.items()}


def test_monthly_buyer_estimates_within_bound(star):
    exact = {
        (r.year, r.month): r.buyers
        for r in reports.monthly_active_buyers(star["fact_orders"], star["dim_date"]).collect()
    }
    est = {
        (r.year, r.month): r.buyers_estimate
        for r in reports.approx_monthly_buyers(star["fact_orders"], star["dim_date"]).collect()
    }
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.1 * n, (month, est[month], n)


def test_monthly_buyer_estimates_are_repeatable(star):
    a = reports.approx_monthly_buyers(star["fact_orders"], star["dim_date"]).collect()
    b = reports.approx_monthly_buyers(star["fact_orders"].repartition(3), star["dim_date"]).collect()
    assert sorted(a) == sorted(b)


def test_order_value_quantiles_rank_error(star, small_dir):
    got = {r.quantile: r.order_value for r in reports.order_value_quantiles(star["fact_orders"]).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    con = duck_connection(small_dir)
    sql = S._with("SELECT order_value FROM (" + S._ORDER_VALUES + ") WHERE order_value IS NOT NULL")
    values = sorted(v for (v,) in con.execute(sql).fetchall())
    n = len(values)
    for q, v in got.items():
        at_or_below = sum(1 for x in values if x <= v + 1e-9 * max(1.0, abs(v)))
        assert abs(at_or_below / n - q) <= 0.01, (q, v, at_or_below / n)


def test_order_value_quantiles_are_repeatable(star):
    a = reports.order_value_quantiles(star["fact_orders"]).collect()
    b = reports.order_value_quantiles(star["fact_orders"].repartition(5)).collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("n", [1, 7, 5000])
def test_order_value_quantiles_of_skewed_values(spark, n):
    """Values over many magnitudes, half of them equal, one infinite and one NaN."""
    values = [1.0 if i % 2 else 1.01**i * (-1) ** (i // 2) for i in range(n)] + [float("inf"), float("nan")] * (n > 10)
    fact = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)] + [("none", None)], "order_id string, net_amount double")
    ranked = sorted(values, key=lambda v: (math.isnan(v), v))
    for r in reports.order_value_quantiles(fact, (0.1, 0.5, 0.99)).collect():
        below = sum(v < r.order_value for v in ranked) / len(ranked)
        upto = sum(v <= r.order_value for v in ranked) / len(ranked)
        assert r.order_value in values and below - 0.001 <= r.quantile <= upto


def test_order_value_quantiles_without_orders(spark):
    assert reports.order_value_quantiles(spark.createDataFrame([], "order_id string, net_amount double")).count() == 0


def test_heavy_hitters_meet_share_bounds(star, small_dir):
    got = {r.product_key: r.est_quantity for r in reports.heavy_hitter_products(star["fact_orders"]).collect()}
    con = duck_connection(small_dir)
    sql = S._with(
        "SELECT product_key, sum(quantity) FROM fact_orders "
        "WHERE product_key IS NOT NULL AND quantity IS NOT NULL GROUP BY product_key"
    )
    units = dict(con.execute(sql).fetchall())
    total = sum(units.values())
    for key, q in units.items():
        share = q / total
        if share >= 0.01:
            assert key in got, (key, share)
        if share < 0.005:
            assert key not in got, (key, share)
    for key, est in got.items():
        assert abs(est - units[key]) <= 0.001 * total


def test_light_products_are_not_totalled(spark, monkeypatch):
    """200,000 products sell one unit each, and four sell 10,000 each."""
    fact = spark.range(200_000).selectExpr("id as product_key", "if(id % 50000 = 7, 10000, 1) as quantity")
    totalled = []
    plain = reports.in_heavy_buckets
    monkeypatch.setattr(reports, "in_heavy_buckets", lambda *given: totalled.append(plain(*given)) or totalled[0])
    found = {r.product_key: r.est_quantity for r in reports.heavy_hitter_products(fact).collect()}
    assert found == {7 + 50000 * i: 10000.0 for i in range(4)}
    assert totalled[0].count() < 10
    assert reports.heavy_hitter_products(fact.limit(0)).isEmpty()
