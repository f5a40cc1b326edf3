"""Erasing the personal data of customers who were deleted.

A deleted customer's name and contact data go from the customer master and from every
change ever sent for them, and the card numbers go from the payments of their orders.
Orders, amounts and all other values stay, so revenue does not change.

The three tables are written anew to a folder of their own and only reported once a
second look at the written files has found no value left and no row lost.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import checkpoint_root

#: Personal columns of each table that holds them.
PERSONAL = {
    "shoppers": ("first_name", "last_name", "email", "phone", "address"),
    "shopper_updates": ("first_name", "last_name", "email", "phone", "address"),
    "payments": ("card_number",),
}


def _person(customer_id: str) -> Column:
    """A customer id as people write it: without case and outer spaces."""
    return F.lower(F.trim(customer_id))


def deleted_customers(changes: DataFrame) -> DataFrame:
    """The customers whose latest change is a delete, one ``person`` each."""
    latest = changes.groupBy("customer_id").agg(F.max_by("op", F.struct("changed_at", "change_seq")).alias("op"))
    return latest.where("op = 'delete'").select(_person("customer_id").alias("person")).distinct()


def _orders_of(people: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order that names one of ``people`` on any of its raw lines."""
    named = lines.select("order_id", _person("customer_id").alias("person")).where("order_id is not null").distinct()
    return named.join(people, "person", "left_semi").select("order_id").distinct()


def _theirs(table: DataFrame, key: Column, marked: DataFrame) -> DataFrame:
    """``table`` with the column ``_theirs``: whether its row belongs to ``marked``."""
    (name,) = marked.columns
    flags = marked.select(F.col(name).alias("_marked"), F.lit(True).alias("_theirs"))
    joined = table.withColumn("_key", key).join(flags, F.col("_key") == F.col("_marked"), "left")
    return joined.withColumn("_theirs", F.coalesce("_theirs", F.lit(False))).drop("_key", "_marked")


def _counts(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows, values of each personal column, and values left in marked rows."""
    left = reduce(lambda a, b: a + b, [F.count_if(F.col("_theirs") & F.col(c).isNotNull()) for c in columns])
    return table.agg(F.count("*").alias("rows"), left.alias("left"), *[F.count(c).alias(c) for c in columns])


def erase_customers(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write ``shoppers``, ``shopper_updates`` and ``payments`` without the personal data
    of deleted customers to ``<folder>/<table>``, and count the values erased.

    ``tables`` holds these three and ``order_lines``, all raw. A row belongs to a deleted
    customer if its customer id is the same but for case and outer spaces; a NULL id is
    nobody's. A second run on the written tables erases nothing. Raises ``RuntimeError``
    if the written tables still hold such a value or lack a row.
    """
    spark = tables["shoppers"].sparkSession
    checkpoint_root(spark)
    people = deleted_customers(tables["shopper_updates"]).checkpoint()
    orders = _orders_of(people, tables["order_lines"]).checkpoint()
    report = []
    for name, columns in PERSONAL.items():
        key, marked = (F.col("order_id"), orders) if name == "payments" else (_person("customer_id"), people)
        rows = _theirs(tables[name], key, marked)
        kept = {c: F.when(~F.col("_theirs"), F.col(c)).alias(c) if c in columns else F.col(c) for c in tables[name].columns}
        rows.select(*kept.values()).write.mode("overwrite").parquet(f"{folder}/{name}")
        written = spark.read.schema(tables[name].schema).parquet(f"{folder}/{name}")
        before = _counts(rows, columns).first()
        after = _counts(_theirs(written, key, marked), columns).first()
        if after["left"] or after["rows"] != before["rows"]:
            raise RuntimeError(f"{name}: {after['left']} values left, {before['rows'] - after['rows']} rows lost")
        report += [(name, c, before[c] - after[c]) for c in columns]
    return spark.createDataFrame(report, "table_name string, column_name string, erased bigint")
