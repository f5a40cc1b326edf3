"""Repairing ids and labels that differ from the right spelling only in case or spaces.

Two texts are alike if they are equal in lower case without surrounding spaces. An id in
the order lines takes the spelling of the master table that issues it; a label takes the
spelling most frequent in its own column. Spellings are counted first, so only the few
that change travel to the rows that hold them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import stage

#: Ids repaired by a master table: (table, column) to the table that issues them.
ISSUED_IDS = {("order_lines", "customer_id"): "shoppers", ("order_lines", "product_id"): "products"}
#: Labels repaired by the most frequent spelling in their own column.
LABELS = (("products", "category"), ("shoppers", "segment"), ("shoppers", "country"), ("payments", "payment_status"))


def _plain(text: str) -> Column:
    return F.lower(F.trim(text))


def spellings(table: DataFrame, column: str) -> DataFrame:
    """Each text of a column with its number of rows; NULL is no text."""
    return table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("old_value")).agg(F.count("*").alias("row_count"))


def issued_spelling(used: DataFrame, issued: DataFrame) -> DataFrame:
    """Ids in ``used`` that are not in ``issued`` but have an alike one there, with the
    smallest such as ``new_value``."""
    unknown = used.join(issued.select("old_value"), "old_value", "left_anti").withColumn("plain", _plain("old_value"))
    right = issued.groupBy(_plain("old_value").alias("plain")).agg(F.min("old_value").alias("new_value"))
    return unknown.join(right, "plain").select("old_value", "new_value", "row_count")


def usual_spelling(used: DataFrame) -> DataFrame:
    """Labels that have a more frequent alike one, with the most frequent as
    ``new_value``; of equally frequent ones the smallest."""
    rank = F.struct(-F.col("row_count"), F.col("old_value"))
    right = used.groupBy(_plain("old_value").alias("plain")).agg(F.min_by("old_value", rank).alias("new_value"))
    alike = used.withColumn("plain", _plain("old_value")).join(right, "plain")
    return alike.where("old_value != new_value").select("old_value", "new_value", "row_count")


def _repaired(table: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``table`` with the listed values of one column replaced."""
    right = changes.select(F.col("old_value").alias("_old"), F.col("new_value").alias("_new"))
    joined = table.join(right, F.col(column) == F.col("_old"), "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def repair_sources(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write ``order_lines``, ``shoppers``, ``products`` and ``payments`` with repaired ids
    and labels to ``<folder>/<table>``, and list every spelling changed with its rows.

    Rows, their number and all other values stay as they are, and NULL stays NULL. A
    second run on the written tables changes nothing. Raises ``RuntimeError`` if a written
    table has another number of rows than its source.
    """
    found = {}
    for (name, column), master in ISSUED_IDS.items():
        found[name, column] = issued_spelling(spellings(tables[name], column), spellings(tables[master], column))
    for name, column in LABELS:
        found[name, column] = usual_spelling(spellings(tables[name], column))
    named = [rows.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*") for (t, c), rows in found.items()]
    report = stage(reduce(DataFrame.unionByName, named), "spellings")
    for name in dict.fromkeys(t for t, _ in found):
        table = tables[name]
        for _, column in [key for key in found if key[0] == name]:
            table = _repaired(table, column, report.where((F.col("table_name") == name) & (F.col("column_name") == column)))
        table.select(*tables[name].columns).write.mode("overwrite").parquet(f"{folder}/{name}")
        rows, written = tables[name].count(), table.sparkSession.read.parquet(f"{folder}/{name}").count()
        if written != rows:
            raise RuntimeError(f"{name}: {written} rows written of {rows}")
    return report
