"""How far months were restated after they closed.

The clean table as it stood at any past moment follows from one pass over the lines.
The survivor of a key at that moment is its smallest row landed until then, so a row
was the survivor exactly if it had landed and no smaller row of its key had. One
window gives each row the earliest landing among the smaller rows of its key, and the
close of the row's own month is the only moment that matters for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.amounts import line_amount_columns
from ordermart.functions.dates import leading_date, utc_day
from ordermart.operators.cleaning import Rule, dedup_by_key, survivor_order
from ordermart.operators.settlements import finite_sum
from ordermart.streaming.survivors import split_chain


def line_restatements(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that counted when their order month closed, or count now.

    ``rules`` starts with a keyed deduplication, followed by row filters. Returns the
    first day of the order ``month``, ``net_amount``, and whether the row was
    ``known_at_close`` and is ``known_now``.

    A month closes at a month's end, so of a key's rows that land in one calendar month
    only the smallest can ever count. They are reduced to it first, before the shuffle
    where possible; a key repeated without end then brings one row per month.
    """
    keys, filters = split_chain(rules)
    monthly = dedup_by_key(lines.withColumn("_landed", F.trunc(utc_day("ingested_at"), "month")), [*keys, "_landed"])
    order = survivor_order(lines, keys)
    of_key = Window.partitionBy(*keys)
    smaller = of_key.orderBy(*order, "_landed").rowsBetween(Window.unboundedPreceding, -1)
    rows = monthly.select(
        "*",
        F.min("_landed").over(smaller).alias("_replaced"),
        F.trunc(leading_date("order_date"), "month").alias("month"),
    )
    passed = F.lit(True)
    for rule in filters:
        passed = passed & F.coalesce(rule.keep(lines), F.lit(False))
    month = F.col("month")
    return rows.where(passed & month.isNotNull()).select(
        "month",
        line_amount_columns()["net_amount"].alias("net_amount"),
        ((F.col("_landed") <= month) & F.coalesce(F.col("_replaced") > month, F.lit(True))).alias("known_at_close"),
        F.col("_replaced").isNull().alias("known_now"),
    ).where("known_at_close or known_now")


def month_close_restatement(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Lines and revenue of each order month, as known at its close and now.

    A month closes at midnight UTC after its last day. Months without a line at either
    time have no row.
    """

    def revenue(known: str) -> Column:
        return finite_sum(F.when(F.col(known), F.col("net_amount")))

    return (
        line_restatements(lines, rules)
        .groupBy("month")
        .agg(
            F.count_if("known_at_close").alias("lines_at_close"),
            F.count_if("known_now").alias("lines_now"),
            revenue("known_at_close").alias("revenue_at_close"),
            revenue("known_now").alias("revenue_now"),
        )
        .select(F.year("month").alias("year"), F.month("month").alias("month"), "lines_at_close", "lines_now",
                "revenue_at_close", "revenue_now")
    )
