"""Connected components of a graph that no machine holds as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import stage


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as (node, component).

    ``links`` has two columns of one ordered type, the ends of each link. Each pass hangs
    every node's larger neighbours, then its smaller ones, on its smallest neighbour. The
    components shrink to stars around their smallest nodes in a number of passes that
    grows with the logarithm of their size. Nodes without links are not returned.
    """
    a, b = links.columns
    edges = stage(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        hung = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(hung.union(least).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
