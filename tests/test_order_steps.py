"""Profit per product keeps the totals of the orders it is spread from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.functions.amounts import line_amount_columns


def test_shipping_and_sales_add_up(spark, mid_dir):
    clean = jobs.clean_tables(spark, mid_dir)
    amounts = line_amount_columns()
    lines = clean["orders"].select("order_id", (amounts["total_amount"] - amounts["discount_amount"]).alias("sales")).cache()
    costs = clean["shipping"].where("shipping_cost >= 0 and not isnan(shipping_cost)").join(lines, "order_id", "left_semi")
    found = jobs.run_product_profit(spark, mid_dir).agg(F.sum("shipping"), F.sum("sales"), F.max(F.col("refunds") - F.col("sales"))).first()
    assert found[0] == pytest.approx(costs.agg(F.sum("shipping_cost")).first()[0])
    assert found[1] == pytest.approx(lines.agg(F.sum("sales")).first()[0])
    assert found[2] <= 1e-6
