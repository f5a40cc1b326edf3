"""Line amounts and the order-line fact table.

The fact keeps every clean line: a lookup that finds nothing leaves a NULL key.
Payments and shipments are joined by order_id, so an order with p payments and
s shipments contributes max(p,1) x max(s,1) rows per line (``fact_orders``);
``fact_orders_first_match`` instead takes the lowest key per order and keeps
exactly one row per line.

Plan shape: customer and product keys are plain equi-joins whose strategy Spark
chooses at runtime (broadcast when the dimension's measured size is under the
broadcast threshold, sort-merge otherwise, with skewed partitions split). The
date key needs no join: the calendar is gap-free from its first day, so the
key is a day difference against the first day, a scalar subquery. The two order_id joins sit
next to each other, so they share one hash partitioning of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.amounts import line_amount_columns
from ordermart.functions.dates import leading_date
from ordermart.schemas import FACT_COLUMNS


def line_amounts(clean_lines: DataFrame) -> DataFrame:
    """Gross, discount, tax and net amount of each clean order line."""
    return clean_lines.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "tax_pct",
        *[c.alias(n) for n, c in line_amount_columns().items()],
    )


def lines_with_keys(
    clean_lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Each clean line once, with its customer, product and date keys.

    Its rates are kept, not its amounts: they take less room in the joins that follow.
    """
    lines = clean_lines.select(
        "order_id",
        "customer_id",
        "product_id",
        leading_date("order_date").alias("_order_day"),
        "quantity",
        "unit_price",
        "discount_pct",
        "tax_pct",
    )
    return (
        lines.join(dim_customer.select("customer_id", "customer_key"), "customer_id", "left")
        .join(dim_product.select("product_id", "product_key"), "product_id", "left")
        .withColumn("date_key", _date_key("_order_day", dim_date))
    )


def _date_key(day: str, dim_date: DataFrame) -> Column:
    """The calendar's key of a day: days since its first day, from 1."""
    return (F.datediff(day, dim_date.agg(F.min("full_date")).scalar()) + 1).cast("long")


def buyer_days(clean_lines: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Customer and date key of each clean line.

    Payments and shipments never change who ordered when, so reports that count
    buyers use this in place of the whole fact.
    """
    lines = clean_lines.select("customer_id", leading_date("order_date").alias("_order_day"))
    known = lines.join(dim_customer.select("customer_id", "customer_key"), "customer_id", "left")
    return known.select("customer_key", _date_key("_order_day", dim_date).alias("date_key"))


def fact_orders(
    clean_lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    dim_shipping: DataFrame,
    dim_payment: DataFrame,
) -> DataFrame:
    """One row per clean line and matching (payment, shipment) pair."""
    lines = lines_with_keys(clean_lines, dim_customer, dim_product, dim_date)
    fact = lines.join(dim_payment.select("order_id", "payment_key"), "order_id", "left").join(
        dim_shipping.select("order_id", "shipping_key"), "order_id", "left"
    )
    return fact.withColumns(line_amount_columns()).select(*FACT_COLUMNS)


def fact_orders_first_match(
    clean_lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    dim_shipping: DataFrame,
    dim_payment: DataFrame,
) -> DataFrame:
    """One row per clean line, with the lowest payment and shipping key of its order."""
    lines = lines_with_keys(clean_lines, dim_customer, dim_product, dim_date)
    first_payment = dim_payment.groupBy("order_id").agg(F.min("payment_key").alias("payment_key"))
    first_shipping = dim_shipping.groupBy("order_id").agg(F.min("shipping_key").alias("shipping_key"))
    fact = lines.join(first_payment, "order_id", "left").join(first_shipping, "order_id", "left")
    return fact.withColumns(line_amount_columns()).select(*FACT_COLUMNS)


def multi_payment_orders(clean_lines: DataFrame, clean_payments: DataFrame, clean_shipments: DataFrame) -> DataFrame:
    """Orders whose several payments or shipments multiply their fact rows.

    Each side is counted per order_id first (partial aggregation), so the joins
    are between one-row-per-order tables.
    """
    lines = clean_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    pays = clean_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"))
    ships = clean_shipments.groupBy("order_id").agg(F.count(F.lit(1)).alias("shipments"))
    joined = (
        lines.join(pays, "order_id", "left")
        .join(ships, "order_id", "left")
        .select(
            "order_id",
            "lines",
            F.coalesce("payments", F.lit(0)).alias("payments"),
            F.coalesce("shipments", F.lit(0)).alias("shipments"),
        )
    )
    return joined.where((F.col("payments") > 1) | (F.col("shipments") > 1)).select(
        "order_id",
        F.col("lines").cast("long").alias("lines"),
        F.col("payments").cast("long").alias("payments"),
        F.col("shipments").cast("long").alias("shipments"),
        (F.col("lines") * F.greatest("payments", F.lit(1)) * F.greatest("shipments", F.lit(1)))
        .cast("long")
        .alias("fact_rows"),
    )
