"""Recommendations: what they offer, and how often they hit beside the plain list."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.recommend import OFFERS, PERIOD_DAYS, first_new, purchases


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_offers_hit_as_often_as_the_plain_list(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    clean = jobs.clean_tables(spark, folder)
    found = jobs.run_recommend_products(spark, folder).cache()
    history = purchases(clean["orders"], clean["customers"], clean["products"].where("product_id is not null")).cache()
    latest = clean["orders"].agg(F.max(F.try_to_date(F.left("order_date", F.lit(10)), "yyyy-MM-dd"))).first()[0]
    before = history.where(F.col("first_day") <= F.date_sub(F.lit(latest), PERIOD_DAYS)).select("customer_id", "product_id")

    assert found.groupBy("period", "customer_id", "rank").count().where("count > 1").isEmpty()
    assert found.groupBy("period", "customer_id", "product_id").count().where("count > 1").isEmpty()
    assert found.where("period = 'check'").join(before, ["customer_id", "product_id"]).isEmpty()
    assert found.where("period = 'next'").join(history, ["customer_id", "product_id"]).isEmpty()
    products = clean["products"].where("product_id is not null").count()
    bought = before.groupBy("customer_id").agg(F.least(F.lit(products) - F.count("*"), F.lit(OFFERS)).alias("wanted"))
    given = found.where("period = 'check'").groupBy("customer_id").agg(F.count("*").alias("given"), F.max("rank").alias("last"))
    wrong = bought.join(given, "customer_id", "full").fillna(0).where("wanted != given or last != given")
    assert wrong.isEmpty()

    popular = before.groupBy("product_id").agg(F.count("*").alias("buyers"))
    listed = clean["products"].where("product_id is not null").join(popular, "product_id", "left").fillna(0, "buyers")
    position = F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id"))
    plain = listed.select(F.lit("all").alias("taste"), "product_id", position.alias("position"))
    offers = first_new(before.withColumn("taste", F.lit("all")), plain)
    hits = offers.join(history, ["customer_id", "product_id"]).count()
    ours = found.where("bought").count()
    assert ours >= 0.9 * hits, (ours, hits)


def test_offers_skip_what_was_bought(spark):
    """Lists and purchases made up for the test."""
    lists = spark.createDataFrame([("t", f"P{i:02}", i) for i in range(1, 15)], "taste string, product_id string, position int")
    bought = {"none of them": [14], "the first": [1, 2, 4], "nearly all": [i for i in range(1, 15) if i not in (3, 9)], "all": list(range(1, 15))}
    rows = [(c, "t", f"P{i:02}") for c, positions in bought.items() for i in positions]
    buyers = spark.createDataFrame(rows, "customer_id string, taste string, product_id string")
    found = {}
    for row in first_new(buyers, lists).orderBy("customer_id", "rank").collect():
        found.setdefault(row.customer_id, []).append((row["rank"], row.product_id))
    for customer, positions in bought.items():
        new = [i for i in range(1, 15) if i not in positions][:OFFERS]
        assert found.get(customer, []) == [(rank, f"P{i:02}") for rank, i in enumerate(new, 1)]
