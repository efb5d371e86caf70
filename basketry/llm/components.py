"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every node in ``links(a, b)``: node, component.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, on to the smallest.  Links only ever point
    to smaller nodes, and the rounds grow with the logarithm of a chain's length.
    Smallest neighbours are found before links are joined, so a node with very many
    links is no burden for one task.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(least, "a")
        smaller = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionAll(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct())
        links = stored(smaller, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
