"""The stored sales history, fed in any order, twice and with stops, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermart import jobs
from ordermart.operators.cleaning import dedup_by_key, rules_from_config
from ordermart.plans.defaults import DEFAULT_MASKING, DEFAULT_RULES
from ordermart.schemas import ORDER_LINES, SHOPPER_UPDATES, SHOPPERS
from ordermart.session import scratch_dir
from ordermart.streaming import sales_history
from ordermart.streaming.sales_history import SalesHistory
from ordermart.streaming.sales_history_sql import REFRESH_SALES_HISTORY_SQL
from tests.sqlcheck import assert_same_rows, duck_connection


def test_matches_sql(spark, small_dir):
    assert_same_rows(jobs.run_refresh_sales_history(spark, small_dir), duck_connection(small_dir), REFRESH_SALES_HISTORY_SQL)


def _record(segment: str) -> list:
    return ["Ann", "Lee", "ann.lee@example.com", "555-0100", "1 Main St", "Reno", "NV", "US", segment, "2024-01-01"]


def _line(order: str, ordered: int, landed: int, quantity: int = 1) -> tuple:
    return (order, "C1", "P1", f"2024-03-{ordered:02d}", quantity, 10.0, 0.0, 0.0, dt.datetime(2024, 3, landed, 12))


def _change(seq: int, day: int, op: str = "upsert", segment: str | None = None) -> tuple:
    return (seq, "C1", op, dt.datetime(2024, 3, day, 9), *(_record(segment) if segment else [None] * 10))


@pytest.fixture(scope="module")
def feed(spark):
    """Order A is sent again with a smaller quantity; C1 changes twice and is deleted on the 8th."""
    lines = [_line("A", 3, 3, 2), _line("B", 5, 5), _line("A", 3, 6, 1), _line("C", 8, 8), _line("D", 1, 8), _line("E", 7, 7, -1)]
    changes = [_change(1, 4, segment="Enterprise"), _change(2, 5, segment="Personal"), _change(3, 8, "delete")]
    customers = spark.createDataFrame([("C1", *_record("Small Business"))], SHOPPERS)
    return customers, spark.createDataFrame(lines, ORDER_LINES), spark.createDataFrame(changes, SHOPPER_UPDATES)


EXPECTED = {
    ("A", 10.0, 1, "Small Business"),
    ("B", 10.0, 3, "Personal"),
    ("C", 10.0, 4, None),
    ("D", 10.0, 1, "Small Business"),
}


def _store(spark, customers) -> SalesHistory:
    store = SalesHistory(spark, scratch_dir(spark, "test-history"), rules_from_config(DEFAULT_RULES["orders"]), DEFAULT_MASKING)
    assert store.start(customers) and not store.start(customers)
    return store


def _sales(store: SalesHistory) -> set:
    return {(r.order_id, r.net_amount, r.customer_version, r.segment) for r in store.sales().collect()}


def test_late_changes_correct_stored_sales(spark, feed):
    """Newest days first: every change arrives after lines that should have known it."""
    customers, lines, changes = feed
    store = _store(spark, customers)
    assert store.load_days(lines, changes, newest_first=True) == 6
    assert _sales(store) == EXPECTED
    versions = {r.version: r for r in store.customers().collect()}
    assert [versions[v].segment for v in (1, 2, 3, 4)] == ["Small Business", "Enterprise", "Personal", None]
    assert versions[1].email == "an****@example.com" and versions[3].address == "[REDACTED]"


def test_a_stopped_load_goes_on_and_a_repeated_one_changes_nothing(spark, feed):
    customers, lines, changes = feed
    store = _store(spark, customers)
    assert store.load_days(lines, changes, days_per_commit=2, stop_after=1) == 1
    store.merge("never committed", lines.limit(0), changes.limit(0), ["2024-03-03"])
    assert store.load_days(lines, changes, days_per_commit=2) == 2
    assert _sales(store) == EXPECTED
    assert store.load_days(lines, changes) == 0
    assert _sales(store) == EXPECTED


def test_a_batch_is_deduplicated_once(spark, feed, monkeypatch):
    """Deduplication sorts every line of a batch, which is most of the work of a merge."""
    customers, lines, changes = feed
    store = _store(spark, customers)
    sorted_tables = []

    def counted(rows, keys):
        sorted_tables.append(rows)
        return dedup_by_key(rows, keys)

    monkeypatch.setattr(sales_history, "dedup_by_key", counted)
    assert store.merge("all days", lines, changes)
    assert len(sorted_tables) == 1
    assert _sales(store) == EXPECTED
