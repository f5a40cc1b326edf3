"""The demand forecast: its rows, and whether it beats repeating the latest sales."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.forecast import block_features, block_units, demand_forecast
from ordermart.schemas import ORDER_LINES


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_beats_the_plain_forecast(spark, data_root, scale):
    lines = jobs.run_quality_chain(spark, f"{data_root}/{scale}")
    units = block_units(lines).groupBy("product_id").pivot("block", [0, 1]).sum("units").fillna(0)
    check = demand_forecast(lines).where("period = 'check'").join(units, "product_id")
    ours, plain = (F.sum((F.col(guess) - F.col("units")) ** 2) for guess in ("forecast", "1"))
    errors = check.agg(ours, plain, F.count_if(F.col("0") != F.col("units")), F.min("forecast")).first()
    assert errors[0] < errors[1] and errors[2] == 0 and errors[3] >= 0


def _lines(spark, sold: list[tuple[str, int, int]]):
    """Lines made up for the test: product, days before the last one, units."""
    last = dt.date(2024, 6, 30)
    rows = [(f"O{i}", "C", p, str(last - dt.timedelta(d)), n, 1.0, 0.0, 0.0, dt.datetime(2024, 7, 1)) for i, (p, d, n) in enumerate(sold)]
    return spark.createDataFrame(rows, ORDER_LINES)


def test_blocks_end_with_the_latest_day(spark):
    units = block_units(_lines(spark, [("A", 0, 1), ("A", 27, 2), ("A", 28, 4), ("B", 56, 8)]))
    assert {(r.product_id, r.block): r.units for r in units.collect()} == {("A", 0): 3, ("A", 1): 4, ("B", 2): 8}
    rows = {(r.target, r.product_id): (r.units, r.last, r.recent) for r in block_features(units, range(-1, 2)).collect()}
    assert rows == {(-1, "A"): (0, 3, 2), (-1, "B"): (0, 0, 4), (0, "A"): (3, 4, 0), (0, "B"): (0, 0, 4), (1, "B"): (0, 8, 0)}


def test_new_products_and_short_histories(spark):
    found = {(r.period, r.product_id): (r.units, r.forecast) for r in demand_forecast(_lines(spark, [("A", 0, 5), ("B", 3, 2), ("A", 30, 7)])).collect()}
    assert set(found) == {("check", "A"), ("next", "A"), ("next", "B")}
    assert found["check", "A"] == (5, 7.0) and found["next", "A"][0] is None
    assert demand_forecast(_lines(spark, []).limit(0)).count() == 0
