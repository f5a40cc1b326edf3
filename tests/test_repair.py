"""Repaired spellings: a second run finds nothing, and nothing else changes."""

from __future__ import annotations

from ordermart.plans.repair import ISSUED_IDS, LABELS, repair_sources
from ordermart.session import scratch_dir
from ordermart.sources.tables import read_table


def test_a_second_run_changes_nothing(spark, mid_dir):
    names = ("order_lines", "shoppers", "products", "payments")
    raw = {name: read_table(spark, mid_dir, name) for name in names}
    first = scratch_dir(spark, "test-repair")
    assert {(r.table_name, r.column_name) for r in repair_sources(raw, first).collect()} >= {("order_lines", "customer_id")}
    written = {name: spark.read.parquet(f"{first}/{name}") for name in names}
    assert repair_sources(written, scratch_dir(spark, "test-repair")).isEmpty()
    for name in names:
        repaired = [c for t, c in [*ISSUED_IDS, *LABELS] if t == name]
        assert written[name].columns == raw[name].columns
        assert written[name].drop(*repaired).exceptAll(raw[name].drop(*repaired)).isEmpty()


def test_which_spelling_is_right(spark):
    """Rows made up for the test."""
    def table(columns, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    tables = {
        "order_lines": table(["customer_id", "product_id"], [("c1", "P1"), (" C1", "p9"), ("C1 ", None), (None, "p1"), ("c2", "P1")]),
        "shoppers": table(["customer_id", "segment", "country"], [("C1", "b", "US"), ("c1 ", "B", "us"), ("c2", "B", "us"), ("C2", None, "US")]),
        "products": table(["product_id", "category"], [("P1", "Toys "), ("P1", "Toys"), (None, " ")]),
        "payments": table(["payment_status"], [("Paid",), ("paid",), ("paid",)]),
    }
    found = {tuple(r) for r in repair_sources(tables, scratch_dir(spark, "test-repair")).collect()}
    assert found == {
        ("order_lines", "customer_id", "c1", "C1", 1), ("order_lines", "customer_id", " C1", "C1", 1),
        ("order_lines", "customer_id", "C1 ", "C1", 1), ("order_lines", "product_id", "p1", "P1", 1),
        ("shoppers", "segment", "b", "B", 1), ("shoppers", "country", "us", "US", 2),
        ("products", "category", "Toys ", "Toys", 1), ("payments", "payment_status", "Paid", "paid", 1),
    }
