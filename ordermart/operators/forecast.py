"""Forecast of the units each product will sell, with a backtest on the latest days.

Time is cut into blocks of 28 days that end with the latest order day. What a product sold
in its latest blocks, in older ones and a year ago are the features of a linear model. The
model is fitted on earlier blocks, whose sales are known, so it learns by itself how far to
trust the latest block and how far the long run. The forecast for the latest block is made
in the same way as the one for the days to come, without any line of that block.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import leading_date
from ordermart.session import stage

BLOCK_DAYS = 28
#: Blocks back whose mean sales are features: the last one, the next two, and so on, up
#: to the same season of the year before.
SPANS = {"last": (1, 1), "recent": (2, 3), "quarter": (4, 6), "half": (7, 12), "year_ago": (13, 13)}
#: Blocks before the forecast on which the model is fitted.
TRAINING_BLOCKS = 6


def block_units(clean_lines: DataFrame) -> DataFrame:
    """Units per product and block; block 0 ends with the latest order day, 1 comes before."""
    days = clean_lines.select("product_id", "quantity", leading_date("order_date").alias("day")).where("day is not null")
    block = F.floor(F.datediff(days.agg(F.max("day")).scalar(), "day") / BLOCK_DAYS)
    return days.groupBy("product_id", block.cast("int").alias("block")).agg(F.sum("quantity").alias("units"))


def block_features(units: DataFrame, targets: range) -> DataFrame:
    """For each target block and each product sold before it: its units in the block, 0
    without sales, and the mean units in each of the spans before; block -1 lies ahead."""
    back = F.col("block") - F.col("target")
    means = [
        (F.coalesce(F.sum(F.when(back.between(first, last), F.col("units"))), F.lit(0)) / (last - first + 1)).alias(name)
        for name, (first, last) in SPANS.items()
    ]
    own = F.coalesce(F.sum(F.when(back == 0, F.col("units"))), F.lit(0)).alias("units")
    rows = units.withColumn("target", F.explode(F.array(*map(F.lit, targets)))).where(back >= 0)
    return rows.groupBy("target", "product_id").agg(own, F.max(back).alias("oldest"), *means).where("oldest > 0").drop("oldest")


def demand_forecast(clean_lines: DataFrame) -> DataFrame:
    """Expected units of each product in two periods of 28 days.

    Period ``check`` ends on the latest order day and carries the units really sold;
    ``next`` follows it, and its units are NULL. A product has a row for a period if it
    has a line before. No lines: no rows.
    """
    features = stage(block_features(stage(block_units(clean_lines), "units"), range(-1, TRAINING_BLOCKS + 1)), "features")
    rows = VectorAssembler(inputCols=list(SPANS), outputCol="features").transform(features)
    periods = []
    for name, target in (("check", 0), ("next", -1)):
        known = rows.where(F.col("target").between(target + 1, target + TRAINING_BLOCKS))
        wanted = rows.where(F.col("target") == target)
        if known.isEmpty():  # less than two blocks of history: the latest units go on
            guess = wanted.withColumn("forecast", F.col("last"))
        else:
            guess = LinearRegression(labelCol="units", predictionCol="forecast", regParam=1e-3).fit(known).transform(wanted)
        units = F.col("units") if name == "check" else F.lit(None)
        periods.append(guess.select(
            F.lit(name).alias("period"), "product_id", units.cast("bigint").alias("units"),
            F.greatest("forecast", F.lit(0.0)).alias("forecast"),
        ))
    return periods[0].unionByName(periods[1])
