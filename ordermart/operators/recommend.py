"""Products to offer each buyer next.

Buyers whose purchases lie mostly in the same category are taken to have similar tastes.
Each taste has a ranked list of all products: by the share of its buyers who bought a
product, drawn towards the share among all buyers where the taste has few. A buyer is
offered the first products of that list that are new to them.

No buyer's purchases are compared with another buyer's, so neither a buyer of everything
nor a product that everybody buys costs more than its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import leading_date
from ordermart.session import stage

PERIOD_DAYS = 28
OFFERS = 10
#: Buyers that the share among all buyers counts for in the list of a taste.
PRIOR_BUYERS = 1000.0


def _tastes(bought: DataFrame, products: DataFrame) -> DataFrame:
    """The category in which each buyer bought most products; of equal ones the first."""
    category = F.coalesce(F.lower(F.trim("category")), F.lit("")).alias("taste")
    counts = bought.join(products.select("product_id", category), "product_id").groupBy("customer_id", "taste").agg(F.count("*").alias("n"))
    return counts.groupBy("customer_id").agg(F.min_by("taste", F.struct(-F.col("n"), F.col("taste"))).alias("taste"))


def ranked_lists(buyers: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's position, from 1, in the list of each taste.

    ``buyers`` has a row (customer_id, product_id, taste) for each product a buyer bought.
    """
    sizes = buyers.groupBy("taste").agg(F.count_distinct("customer_id").alias("size"))
    everybody = sizes.agg(F.sum("size")).scalar()
    own = buyers.groupBy("taste", "product_id").agg(F.count("*").alias("own"))
    overall = own.groupBy("product_id").agg(F.sum("own").alias("overall"))
    catalogue = products.select("product_id").join(overall, "product_id", "left").fillna(0, "overall")
    # one row per taste and product: as many rows as the catalogue for each of its categories
    tastes = sizes.agg(F.collect_list(F.struct("taste", "size")).alias("tastes")).scalar()
    listed = catalogue.withColumn("tastes", tastes).select("product_id", "overall", F.inline("tastes"))
    listed = listed.join(own, ["taste", "product_id"], "left").fillna(0, "own")
    score = (F.col("own") + PRIOR_BUYERS * F.col("overall") / everybody) / (F.col("size") + PRIOR_BUYERS)
    order = Window.partitionBy("taste").orderBy(score.desc(), "product_id")
    return listed.select("taste", "product_id", F.row_number().over(order).alias("position"))


def first_new(buyers: DataFrame, lists: DataFrame) -> DataFrame:
    """The first ``OFFERS`` products of each buyer's list that they have not bought.

    The products bought split the list into stretches of new ones. Each stretch adds its
    products until the offers are full, so a buyer makes no more rows than offers however
    long their history or the list is.
    """
    ends = lists.groupBy("taste").agg((F.max("position") + 1).alias("position"))
    known = buyers.join(lists, ["taste", "product_id"]).select("customer_id", "taste", "position")
    stops = known.unionByName(buyers.select("customer_id", "taste").distinct().join(ends, "taste"), allowMissingColumns=True)
    order = Window.partitionBy("customer_id", "taste").orderBy("position")
    stops = stops.withColumn("passed", F.row_number().over(order) - 1)
    new_before = F.col("position") - 1 - F.col("passed")
    stops = stops.withColumn("upto", new_before).withColumn("since", F.lag("upto", 1, 0).over(order))
    stretch = stops.where((F.col("upto") > F.col("since")) & (F.col("since") < OFFERS))
    ranks = F.explode(F.sequence(F.col("since") + 1, F.least("upto", F.lit(OFFERS)))).alias("rank")
    offers = stretch.select("customer_id", "taste", "passed", ranks)
    offers = offers.withColumn("position", F.col("rank") + F.col("passed"))
    return offers.join(lists, ["taste", "position"]).select("customer_id", "rank", "product_id")


def purchases(clean_lines: DataFrame, clean_customers: DataFrame, clean_products: DataFrame) -> DataFrame:
    """The day on which each known buyer first bought each known product."""
    lines = clean_lines.select("customer_id", "product_id", leading_date("order_date").alias("day")).where("day is not null")
    bought = lines.groupBy("customer_id", "product_id").agg(F.min("day").alias("first_day"))
    return bought.join(clean_customers.select("customer_id"), "customer_id", "left_semi").join(
        clean_products.select("product_id"), "product_id", "left_semi"
    )


def recommend_products(clean_lines: DataFrame, clean_customers: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Ten products to offer each known buyer, in two periods of 28 days.

    Period ``check`` ends on the latest order day, and ``bought`` says whether the buyer
    bought the product in it; ``next`` follows, and its ``bought`` is NULL. Both are learned
    from lines before the period alone. Buyers with fewer than ten products left to buy get
    those; without a line before the period a buyer gets none.
    """
    products = clean_products.where("product_id is not null").select("product_id", "category")
    history = stage(purchases(clean_lines, clean_customers, products), "purchases")
    latest = clean_lines.agg(F.max(leading_date("order_date"))).first()[0]
    periods = []
    for name, days in (("check", PERIOD_DAYS), ("next", 0)):
        before = history.where(F.col("first_day") <= F.date_sub(F.lit(latest).cast("date"), days)).select("customer_id", "product_id")
        buyers = stage(before.join(_tastes(before, products), "customer_id"), "tastes")
        offers = first_new(buyers, stage(ranked_lists(buyers, products), "lists"))
        if name == "check":  # new to the buyer before the period, so any line lies in it
            hits = history.select("customer_id", "product_id", F.lit(True).alias("bought"))
            offers = offers.join(hits, ["customer_id", "product_id"], "left").fillna(False, "bought")
        else:
            offers = offers.withColumn("bought", F.lit(None).cast("boolean"))
        periods.append(offers.select(F.lit(name).alias("period"), "customer_id", "rank", "product_id", "bought"))
    return periods[0].unionByName(periods[1])
