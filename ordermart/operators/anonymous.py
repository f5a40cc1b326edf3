"""Customer figures that can be published without singling anybody out.

Customers are grouped by all they have in common. Groups that are too small are joined with
their like in coarser and coarser groups until they are large enough. No row stands for
fewer than ten customers; whoever fits nowhere is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.amounts import line_amount_columns
from ordermart.functions.dates import leading_date
from ordermart.operators.settlements import finite_sum
from ordermart.session import stage

#: Customers that a published row stands for, at least.
SMALLEST_GROUP = 10
TRAITS = ("signup_year", "segment", "state", "city")
#: What the groups of each round have in common.
ROUNDS = (TRAITS, ("signup_year", "segment", "state"), ("segment", "state"), ("segment",), ())


def _group(kept: tuple[str, ...]) -> Column:
    """The traits of a customer's group, NULL where the round does not look at them."""
    return F.struct(*[(F.col(c) if c in kept else F.lit(None).cast("int" if c == "signup_year" else "string")).alias(c) for c in TRAITS])


def published_groups(kinds: DataFrame) -> DataFrame:
    """The published ``group`` of each kind of customer; kinds that are withheld are left out.

    ``kinds`` has one row per combination of traits, with its number of ``customers``.
    """
    left, done = stage(kinds, "kinds"), None
    for kept in ROUNDS:
        grouped = left.withColumn("group", _group(kept))
        large = grouped.groupBy("group").agg(F.sum("customers").alias("size")).where(F.col("size") >= SMALLEST_GROUP)
        grouped = stage(grouped.join(large, "group", "left"), "groups")
        fits = grouped.where("size is not null").drop("size")
        done = fits if done is None else done.unionByName(fits)
        left = grouped.where("size is null").drop("size", "group")
    return done


def anonymous_customer_report(clean_lines: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Customers, orders and revenue by signup year, segment, state and city.

    Counts known customers with a clean line. An order counts once per row even if its
    lines name several customers. Raises ``RuntimeError`` instead of returning a row that
    stands for fewer than ten customers.
    """
    traits = clean_customers.select("customer_id", F.year(leading_date("signup_date")).alias("signup_year"), *TRAITS[1:])
    buyers = stage(traits.join(clean_lines.select("customer_id"), "customer_id", "left_semi"), "buyers")
    kinds = published_groups(buyers.groupBy(*TRAITS).agg(F.count("*").alias("customers")))
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"k.{c}")) for c in TRAITS]
    members = buyers.alias("b").join(kinds.alias("k"), same).select("customer_id", "group")
    lines = clean_lines.select("customer_id", "order_id", line_amount_columns()["net_amount"].alias("net"))
    orders = lines.join(members, "customer_id").groupBy("group", "order_id").agg(finite_sum(F.col("net")).alias("revenue"))
    sales = orders.groupBy("group").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    sizes = kinds.groupBy("group").agg(F.sum("customers").alias("customers"))
    report = stage(sizes.join(sales, "group").select("group.*", "customers", "orders", "revenue"), "anonymous-report")
    if not report.where(F.col("customers") < SMALLEST_GROUP).isEmpty():
        raise RuntimeError(f"a row stands for fewer than {SMALLEST_GROUP} customers")
    return report
