"""Erasing deleted customers, twice."""

from __future__ import annotations

from ordermart.plans.erasure import PERSONAL, erase_customers
from ordermart.session import scratch_dir
from ordermart.sources.tables import read_table


def test_a_second_run_erases_nothing_and_other_values_stay(spark, small_dir):
    raw = {name: read_table(spark, small_dir, name) for name in [*PERSONAL, "order_lines"]}
    first, second = scratch_dir(spark, "test-erasure"), scratch_dir(spark, "test-erasure")
    assert sum(r.erased for r in erase_customers(raw, first).collect()) > 0
    written = {name: spark.read.parquet(f"{first}/{name}") for name in PERSONAL}
    again = erase_customers({**written, "order_lines": raw["order_lines"]}, second)
    assert {r.erased for r in again.collect()} == {0} and again.count() == 11
    for name, columns in PERSONAL.items():
        assert written[name].columns == raw[name].columns
        assert written[name].drop(*columns).exceptAll(raw[name].drop(*columns)).count() == 0
