"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.llm.tables import saved


def _hung_up(links: DataFrame) -> DataFrame:
    """Every link (low, high) hung on the smallest neighbour of one end: first
    each node's larger neighbours, then the node and its smaller ones. Neither
    step joins or parts components, and repeated they leave stars."""
    both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
    least = both.groupBy("low").agg(F.least("low", F.min("high")).alias("least"))
    links = both.where("high > low").join(least, "low").select(F.col("least").alias("low"), "high").distinct()
    links = saved(links, "links")
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    hung = links.join(least, "high")
    down = hung.where("low > least").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return saved(hung.select(F.col("least").alias("low"), "high").unionByName(down).distinct(), "links")


def connected(pairs: DataFrame) -> DataFrame:
    """node and class (its component's smallest node) for every node of
    ``pairs`` (a, b). A node's links are aggregated, never gathered, so one
    node may have any number of them."""
    links = saved(pairs.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where("low < high").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == seen:
            break
        seen, links = state, _hung_up(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("class")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("class")).unionByName(roots)
