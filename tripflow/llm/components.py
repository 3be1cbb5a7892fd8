"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.rows import salted_join, stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for the nodes of ``links`` (a, b) that are not roots.

    Every node in turn hands its neighbours on to the smallest of them, first
    the larger neighbours, then the smaller ones, until each component is a
    star around its smallest node. The number of rounds grows with the
    logarithm of the longest chain. Links live in the shared folder between
    rounds; neither links nor neighbour lists are ever gathered. Loops and
    repeated links are allowed.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node > root").distinct(),
        "links",
    )
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = stored(
            salted_join(both.filter("root > node"), least, ["node"]).select(F.col("root").alias("node"), F.col("least").alias("root")).distinct(),
            "links",
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = salted_join(larger, least, ["node"]).select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(
            smaller.filter("node > root").unionByName(least.withColumnRenamed("least", "root")).distinct(), "links"
        )
    return links


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over them that changes when any link does."""
    mixed = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), mixed).first())
