"""Linking customer ids, and figures that single nobody out. All people are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.anonymous import published_groups
from ordermart.operators.people import customer_records, link_customers
from ordermart.schemas import SHOPPER_UPDATES, SHOPPERS

RECORD = "customer_id string, last_name string, email string, phone string"


def _people(spark, rows):
    return {r.customer_id: (r.person_id, r.ids) for r in link_customers(spark.createDataFrame(rows, RECORD)).collect()}


def test_ids_link_over_emails_and_phones(spark):
    found = _people(spark, [
        ("C5", "Ebers", "eb@x.test", None),
        ("C4", "Ebers", " EB@x.test ", "+1 (555) 010-0001 ext. 9"),
        ("C3", " ebers", "other@x.test", "555.010.0001"),
        ("C2", "Okoye", "none", "555 010 0001"),  # the same phone under another name
        ("C1", "Okoye", "none", "010-001"),  # no @, and too few digits
        ("C0", None, None, None), ("C6", "", "", "5550100001"), ("C7", "", "", "5550100001"),
    ])
    assert found == {"C5": ("C3", 3), "C4": ("C3", 3), "C3": ("C3", 3), **{c: (c, 1) for c in ("C0", "C1", "C2", "C6", "C7")}}


def test_long_chains_and_shared_emails(spark):
    chain = [(f"A{i:03}", "n", f"{i + step}@x.test", None) for i in range(60) for step in (0, 1)]
    shared = [(f"B{i:03}", "n", "office@x.test", None) for i in range(500)]
    found = _people(spark, chain + shared)
    assert set(found.values()) == {("A000", 60), ("B000", 500)} and len(found) == 560


def test_old_records_count_unless_the_customer_is_deleted(spark):
    start = [("C1", "A", "N", "one@x.test", *[None] * 7), ("C2", "A", "N", "two@x.test", *[None] * 7)]
    def change(seq, customer, op, email):
        return {"change_seq": seq, "customer_id": customer, "op": op, "changed_at": dt.datetime(2024, 1, seq), "email": email}
    changes = [change(1, "C3", "upsert", "one@x.test"), change(2, "C3", "upsert", "new@x.test"),
               change(3, "C4", "upsert", "two@x.test"), change(4, "C4", "delete", None)]
    records = customer_records(spark.createDataFrame(start, SHOPPERS), spark.createDataFrame(changes, SHOPPER_UPDATES))
    found = {r.customer_id: r.person_id for r in link_customers(records).collect()}
    assert found == {"C1": "C1", "C2": "C2", "C3": "C1"}


def test_small_groups_merge_until_large_enough(spark):
    kinds = [(2020, "S", "TX", "A", 10), (2020, "S", "TX", "B", 6), (2020, "S", "TX", None, 4), (2021, "S", "TX", "B", 9),
             (2021, "S", "CA", "B", 3), (None, "E", None, "A", 9)]
    rows = spark.createDataFrame(kinds, "signup_year int, segment string, state string, city string, customers bigint")
    found = {tuple(r.group): r.customers for r in published_groups(rows).groupBy("group").agg(F.sum("customers").alias("customers")).collect()}
    assert found == {(2020, "S", "TX", "A"): 10, (2020, "S", "TX", None): 10, (None, "S", None, None): 12}


def test_published_rows_stand_for_ten_customers(spark, mid_dir):
    assert jobs.run_anonymous_customer_report(spark, mid_dir).agg(F.min("customers")).first()[0] >= 10
