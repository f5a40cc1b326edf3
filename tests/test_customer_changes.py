"""Merging the customer change feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.schemas import SHOPPER_UPDATES, SHOPPERS
from ordermart.streaming import customers
from ordermart.streaming import customers_sql as Q
from tests.sqlcheck import assert_same_rows, duck_connection


@pytest.fixture(scope="module")
def duck(small_dir):
    return duck_connection(small_dir)


def test_upsert_matches_sql(spark, small_dir, duck):
    assert_same_rows(jobs.run_upsert_customers(spark, small_dir), duck, Q.UPSERT_CUSTOMERS_SQL)


def test_history_matches_sql(spark, small_dir, duck):
    assert_same_rows(jobs.run_customer_history(spark, small_dir), duck, Q.CUSTOMER_HISTORY_SQL)


def _attrs(name):
    return [name, "L", f"{name}@example.com", None, None, None, None, "US", "Personal", "2024-01-01"]


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up customers and changes: out-of-order arrival, a shared changed_at,
    # a delete, a late older upsert after the delete and a brand-new customer.
    start = spark.createDataFrame(
        [("C1", *_attrs("a")), ("C2", *_attrs("b")), ("C3", *_attrs("c"))], SHOPPERS
    )
    t = dt.datetime
    changes = spark.createDataFrame(
        [
            (1, "C1", "upsert", t(2025, 1, 3), *_attrs("a3")),
            (2, "C1", "upsert", t(2025, 1, 2), *_attrs("a2")),
            (3, "C2", "delete", t(2025, 1, 5), *[None] * 10),
            (4, "C2", "upsert", t(2025, 1, 4), *_attrs("b4")),
            (5, "C4", "upsert", t(2025, 1, 1), *_attrs("d")),
            (6, "C1", "upsert", t(2025, 1, 3), *_attrs("a3b")),
        ],
        SHOPPER_UPDATES,
    )
    return start, changes


def _names(df):
    return sorted((r.customer_id, r.first_name) for r in df.collect())


def test_latest_change_wins_whatever_the_batches(spark, feed):
    start, changes = feed
    expected = [("C1", "a3b"), ("C3", "c"), ("C4", "d")]
    assert _names(customers.upsert_customers(start, changes)) == expected
    state = customers.customer_state(start)
    for seqs in ([6, 3], [5], [1, 2, 4]):
        state = customers.apply_changes(state, changes.where(F.col("change_seq").isin(seqs))).checkpoint()
    assert _names(customers.current_customers(state)) == expected
    again = customers.apply_changes(state, changes)
    assert _names(customers.current_customers(again)) == expected


def test_history_versions_and_append(spark, feed):
    start, changes = feed
    full = customers.customer_history(start, changes)
    rows = {(r.customer_id, r.version): r for r in full.collect()}
    assert [rows[("C1", v)].first_name for v in (1, 2, 3, 4)] == ["a", "a2", "a3", "a3b"]
    assert rows[("C1", 1)].valid_from is None and rows[("C1", 1)].valid_to == dt.datetime(2025, 1, 2)
    assert rows[("C1", 4)].is_current and not rows[("C1", 3)].is_current
    assert rows[("C2", 3)].is_deleted and rows[("C2", 3)].first_name is None
    assert ("C4", 1) in rows and rows[("C4", 1)].valid_from == dt.datetime(2025, 1, 1)
    first = customers.history_store(start, changes.where("change_seq IN (1, 3, 5)")).checkpoint()
    grown = customers.append_history(first, changes.where("change_seq IN (2, 4, 6, 1)"))
    def key(r):
        return (r.customer_id, r.version)

    assert sorted(grown.select(*customers.HISTORY_COLUMNS).collect(), key=key) == sorted(full.collect(), key=key)
