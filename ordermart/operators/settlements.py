"""Matching the payment processor's ledger to orders.

A movement is money charged for a payment or refunded for it. Movements are added up
per payment before anything is joined, and lines per order, so neither a payment with
very many bookings nor the group of bookings without a payment gathers in one task.
Each order line and each movement counts once, however many payments an order has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.amounts import line_amount_columns
from ordermart.functions.dates import leading_date

#: Amounts that differ by less than this are the same money.
CENT = 0.01


def movement_kind() -> Column:
    """``charge`` or ``refund``, whatever the case and the spaces around it."""
    return F.lower(F.trim("kind"))


def _is_valid() -> Column:
    known = movement_kind().isin("charge", "refund") & (F.col("amount") >= 0) & ~F.isnan("amount")
    return F.coalesce(known, F.lit(False))


def valid_movements(settlements: DataFrame) -> DataFrame:
    """Charges and refunds of a known, non-negative amount."""
    return settlements.where(_is_valid())


def invalid_movements(settlements: DataFrame) -> DataFrame:
    """Movements of another kind, or whose amount is negative, NaN or NULL."""
    return settlements.where(~_is_valid())


def unmatched_movements(settlements: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Valid movements whose payment is NULL or not among the clean payments."""
    valid = valid_movements(settlements)
    named = valid.where("payment_id is not null").join(clean_payments.select("payment_id"), "payment_id", "left_anti")
    return valid.where("payment_id is null").unionByName(named)


def finite_sum(amount: Column) -> Column:
    """Sum without NULL and NaN; 0 if nothing is left."""
    return F.coalesce(F.sum(F.when(~F.isnan(amount), amount)), F.lit(0.0))


def order_balances(clean_lines: DataFrame, clean_payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """What each order was billed, charged and refunded, and its first order day.

    One row per order on a line or a payment, and one with a NULL order_id for valid
    movements without a known payment, if there are any. Charges and refunds therefore
    add up to all valid movements.
    """
    amount = F.col("amount")
    moved = valid_movements(settlements).groupBy("payment_id").agg(
        F.sum(F.when(movement_kind() == "charge", amount)).alias("charged"),
        F.sum(F.when(movement_kind() == "refund", amount)).alias("refunded"),
    )
    paid = clean_payments.select("payment_id", "order_id").join(moved, "payment_id", "full")
    billed = clean_lines.select(
        "order_id", line_amount_columns()["net_amount"].alias("billed"), leading_date("order_date").alias("first_day")
    )
    rows = billed.unionByName(paid.select("order_id", "charged", "refunded"), allowMissingColumns=True)
    sums = [finite_sum(F.col(c)).alias(c) for c in ("billed", "charged", "refunded")]
    return rows.groupBy("order_id").agg(*sums, F.min("first_day").alias("first_day"))


def _state() -> Column:
    billed, charged = F.col("billed"), F.col("charged")
    state = (
        F.when(F.abs(charged - billed) < CENT, "paid")
        .when(charged == 0, "unpaid")
        .when(charged < billed, "short")
        .otherwise("over")
    )
    return F.when(F.col("order_id").isNotNull(), state)


def reconciled_orders(balances: DataFrame) -> DataFrame:
    """Each order's balance and whether it is paid, unpaid, short or overcharged."""
    return balances.select("order_id", "billed", "charged", "refunded", _state().alias("state"))


def revenue_after_refunds(balances: DataFrame) -> DataFrame:
    """Money billed, charged, refunded and kept per month of order.

    An order belongs to the month of its first order day. Orders without one, and
    money without an order, share the row with NULL year and month.
    """
    sums = [F.sum(c).alias(c) for c in ("billed", "charged", "refunded")]
    months = balances.groupBy(F.year("first_day").alias("year"), F.month("first_day").alias("month")).agg(*sums)
    return months.withColumn("kept", F.col("charged") - F.col("refunded"))
