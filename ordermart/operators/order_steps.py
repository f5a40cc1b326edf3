"""What became of each order, and what each product earned once all is settled.

Lines, shipments and money movements are each brought to one row per order before they
meet, so several payments or shipments never multiply a line or an amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.amounts import line_amount_columns
from ordermart.functions.dates import leading_date, utc_day
from ordermart.operators.dimensions import shipping_days
from ordermart.operators.settlements import movement_kind, valid_movements


def _stage() -> Column:
    return (
        F.when((F.col("returned") > 0) & (F.col("refunds") > 0), "refunded")
        .when(F.col("returned") > 0, "returned")
        .when((F.col("shipments") > 0) & (F.col("delivered") == F.col("shipments")), "delivered")
        .when(F.col("shipments") > 0, "shipped")
        .when(F.col("charges") > 0, "paid")
        .otherwise("ordered")
    )


def order_lifecycle(clean_lines: DataFrame, clean_payments: DataFrame, clean_shipments: DataFrame, settlements: DataFrame) -> DataFrame:
    """The day of each step of every order with a line, and the last step it reached.

    A step's day is NULL if it did not happen or its day is unknown; the stage does not
    depend on days. Days may be out of order, as the sources have them.
    """
    ordered = clean_lines.select("order_id", leading_date("order_date").alias("ordered_on"), F.lit(1).alias("lines"))
    arrived = F.col("status").isin("Delivered", "Returned")
    shipped = shipping_days(clean_shipments).select(
        "order_id",
        F.lit(1).alias("shipments"),
        F.when(F.col("status") == "Delivered", 1).alias("delivered"),
        F.when(F.col("status") == "Returned", 1).alias("returned"),
        F.col("ship_date").alias("shipped_on"),
        F.when(arrived, F.col("delivery_date")).alias("delivered_on"),
    )
    kind, day = movement_kind(), utc_day("booked_at")
    moved = valid_movements(settlements).groupBy("payment_id").agg(
        F.count_if(kind == "charge").alias("charges"),
        F.count_if(kind == "refund").alias("refunds"),
        F.min(F.when(kind == "charge", day)).alias("charged_on"),
        F.min(F.when(kind == "refund", day)).alias("refunded_on"),
    )
    money = clean_payments.select("payment_id", "order_id").join(moved, "payment_id").drop("payment_id")
    steps = ordered.unionByName(shipped, allowMissingColumns=True).unionByName(money, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "shipments", "delivered", "returned", "charges", "refunds")]
    firsts = [F.min(c).alias(c) for c in ("ordered_on", "charged_on", "shipped_on", "refunded_on")]
    orders = steps.groupBy("order_id").agg(*counts, *firsts, F.max("delivered_on").alias("delivered_on")).where("lines > 0")
    return orders.select("order_id", "ordered_on", "charged_on", "shipped_on", "delivered_on", "refunded_on", _stage().alias("stage"))


def _finite(amount: Column) -> Column:
    """Whether an amount is a number: not NULL, NaN or infinite."""
    return F.coalesce(F.abs(amount) < float("inf"), F.lit(False))


def product_profit(clean_lines: DataFrame, clean_products: DataFrame, clean_shipments: DataFrame, balances: DataFrame) -> DataFrame:
    """What each product earned after discounts, refunds, shipping and the cost of goods.

    ``balances`` are those of ``settlements.order_balances``. Sales leave out tax. The part
    of an order that was refunded is taken from each of its lines alike, and the cost of
    its shipments is spread over its lines by their sales, or evenly if none has any.
    Without a known cost of the product, goods and profit are NULL.
    """
    amounts = line_amount_columns()
    sales = (amounts["total_amount"] - amounts["discount_amount"]).alias("sales")
    lines = clean_lines.select("order_id", "product_id", "quantity", sales).where(_finite(F.col("sales")))
    cost = F.col("shipping_cost")
    costs = clean_shipments.where(_finite(cost) & (cost >= 0)).groupBy("order_id").agg(F.sum(cost).alias("cost"))
    orders = lines.groupBy("order_id").agg(F.sum("sales").alias("order_sales"), F.count("*").alias("order_lines"))
    refunded = F.when(F.col("billed") > 0, F.least(F.col("refunded") / F.col("billed"), F.lit(1.0))).otherwise(0.0)
    orders = (
        orders.join(costs, "order_id", "left")
        .join(balances.select("order_id", refunded.alias("refunded_part")), "order_id", "left")
    )
    share = F.when(F.col("order_sales") > 0, F.col("sales") / F.col("order_sales")).otherwise(1 / F.col("order_lines"))
    earned = lines.join(orders, "order_id").groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("sales").alias("sales"),
        F.sum(F.col("sales") * F.col("refunded_part")).alias("refunds"),
        F.sum(F.coalesce("cost", F.lit(0.0)) * share).alias("shipping"),
    )
    priced = clean_products.where(_finite(F.col("cost_price"))).select("product_id", "cost_price")
    goods = (F.col("units") * F.col("cost_price")).alias("goods")
    result = earned.join(priced, "product_id", "left").select(*earned.columns, goods)
    return result.withColumn("profit", F.expr("sales - refunds - shipping - goods"))
