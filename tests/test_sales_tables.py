"""The fact for sales reports: the same lines, without numbering payments and shipments."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.operators import dimensions


@pytest.mark.parametrize("first_match", [False, True])
def test_same_rows_as_the_whole_warehouse(spark, odd_dir, monkeypatch, first_match):
    full = jobs.star_tables(spark, odd_dir, first_match)["fact_orders"]
    numbered, number = [], dimensions.surrogate_keys
    monkeypatch.setattr(dimensions, "surrogate_keys", lambda df, of, key: numbered.append(of) or number(df, of, key))
    sales = jobs.sales_tables(spark, odd_dir, first_match)["fact_orders"]
    assert sorted(numbered) == ["customer_id", "product_id"]
    expected = full.drop("payment_key", "shipping_key")
    assert sales.columns == expected.columns
    assert sales.exceptAll(expected).count() == expected.exceptAll(sales).count() == 0
