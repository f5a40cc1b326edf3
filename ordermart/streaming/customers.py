"""Merging the customer change feed: latest-wins upserts and dated history.

A change is ``(change_seq, customer_id, op, changed_at, <ten attributes>)``
with ``op`` either ``upsert`` (the full new record) or ``delete``. Changes may
arrive late and out of order, in any number of batches, and may be delivered
twice.

Upserts keep, per customer, the winning change's ``changed_at`` and
``change_seq`` and a deletion flag (a tombstone), so a later batch is compared
against the winner rather than applied blindly: an older change that arrives
late never overwrites a newer one, a delete is not undone by an older upsert,
and applying the same changes again changes nothing.

The history keeps one dated version per record state, numbered 1, 2, ... per
customer, from positions in one total order computed by range partitioning,
so a customer with very many changes is spread over tasks instead of being
numbered inside one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.numbering import with_global_position
from ordermart.schemas import CUSTOMER_ATTRIBUTES

STATE_COLUMNS = ("customer_id", *CUSTOMER_ATTRIBUTES, "changed_at", "change_seq", "is_deleted")

HISTORY_COLUMNS = (
    "customer_id",
    "version",
    "valid_from",
    "valid_to",
    "is_current",
    "is_deleted",
    *CUSTOMER_ATTRIBUTES,
)


def _is_delete(op: Column) -> Column:
    return op == F.lit("delete")


def _change_rows(changes: DataFrame) -> DataFrame:
    """Changes in state form: a delete carries NULL attributes."""
    deleted = _is_delete(F.col("op"))
    return changes.select(
        "customer_id",
        *[F.when(~deleted, F.col(c)).alias(c) for c in CUSTOMER_ATTRIBUTES],
        F.col("changed_at").cast("timestamp").alias("changed_at"),
        F.col("change_seq").cast("long").alias("change_seq"),
        deleted.alias("is_deleted"),
    )


def customer_state(customers: DataFrame) -> DataFrame:
    """Clean customer records as the starting state, older than every change."""
    return customers.select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_seq"),
        F.lit(False).alias("is_deleted"),
    )


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The state after a batch of changes: per customer the row with the latest
    ``changed_at``, ties broken by the larger ``change_seq``; the starting
    record (no change) loses to any change.

    ``row_number() = 1`` lets Spark keep one row per customer in each map task
    before the shuffle, so a customer with many changes sends few rows.
    """
    both = state.select(*STATE_COLUMNS).unionByName(_change_rows(changes).select(*STATE_COLUMNS))
    w = Window.partitionBy("customer_id").orderBy(
        F.col("changed_at").desc_nulls_last(), F.col("change_seq").desc_nulls_last()
    )
    return both.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def current_customers(state: DataFrame) -> DataFrame:
    """Customers that exist in the state, with the eleven source columns."""
    return state.where(~F.col("is_deleted")).select("customer_id", *CUSTOMER_ATTRIBUTES)


def upsert_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Clean customers with every change merged, latest change per customer winning."""
    return current_customers(apply_changes(customer_state(customers), changes))


# ------------------------------------------------------------------ history


def start_versions(initial: DataFrame) -> DataFrame:
    """Starting records as unnumbered versions, older than every change."""
    return initial.select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("long").alias("change_seq"),
        F.lit(False).alias("is_deleted"),
        F.lit(0).alias("_later"),
    )


def change_versions(changes: DataFrame) -> DataFrame:
    """Changes as unnumbered versions."""
    return _change_rows(changes).select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        F.col("changed_at").alias("valid_from"),
        "change_seq",
        "is_deleted",
        F.lit(1).alias("_later"),
    )


def number_versions(rows: DataFrame) -> DataFrame:
    """Version numbers and validity ranges from one total order of all rows.

    Rows are ordered by customer, then the starting record, then changed_at and
    change_seq. Each row's position in that order comes from range partitioning;
    a customer's first position (one partially aggregated row per customer)
    turns positions into version numbers, and a join of each position with the
    next one gives ``valid_to``; positions are unique, so that join has no
    hot key.
    """
    order = [
        F.col("customer_id").asc(),
        F.col("_later").asc(),
        F.col("valid_from").asc_nulls_first(),
        F.col("change_seq").asc_nulls_first(),
    ]
    positioned = with_global_position(rows, order, "_pos")
    first = positioned.groupBy("customer_id").agg(F.min("_pos").alias("_first"))
    following = positioned.select(
        F.col("customer_id").alias("_next_customer"),
        (F.col("_pos") - 1).alias("_pos"),
        F.col("valid_from").alias("valid_to"),
    )
    return (
        positioned.join(first, "customer_id")
        .join(
            following,
            (positioned["_pos"] == following["_pos"]) & (positioned["customer_id"] == following["_next_customer"]),
            "left",
        )
        .select(
            "customer_id",
            (positioned["_pos"] - F.col("_first") + 1).cast("int").alias("version"),
            "valid_from",
            "valid_to",
            F.col("_next_customer").isNull().alias("is_current"),
            "is_deleted",
            *CUSTOMER_ATTRIBUTES,
            "change_seq",
        )
    )


def history_store(initial: DataFrame, changes: DataFrame) -> DataFrame:
    """The full history, keeping ``change_seq`` so it can be extended later.

    A change delivered twice (same customer and ``change_seq``) is one version.
    """
    rows = start_versions(initial).unionByName(change_versions(changes))
    rows = rows.dropDuplicates(["customer_id", "_later", "change_seq"])
    return number_versions(rows)


def append_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Extend a history (as returned by ``history_store``) with more changes.

    Customers without new changes keep their versions. For customers with new
    changes the versions are renumbered from their stored versions plus the new
    changes, so the previous current version is closed and a late change lands
    in its place in time.
    """
    touched = changes.select("customer_id").distinct()
    untouched = history.join(touched, "customer_id", "left_anti")
    redo = history.join(touched, "customer_id", "left_semi")
    stored = redo.select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "valid_from",
        "change_seq",
        "is_deleted",
        F.when(F.col("valid_from").isNull() & F.col("change_seq").isNull(), 0).otherwise(1).alias("_later"),
    )
    rows = stored.unionByName(change_versions(changes)).dropDuplicates(["customer_id", "_later", "change_seq"])
    return untouched.select(*HISTORY_COLUMNS, "change_seq").unionByName(number_versions(rows))


def customer_history(initial: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version: starting record first (if any), then each change."""
    return history_store(initial, changes).select(*HISTORY_COLUMNS)
