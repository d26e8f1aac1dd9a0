"""Connected components of a link table, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it reaches) for each node of the links ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the least node it knows, then does so with its smaller
    ones. Links stay as many or fewer, and the rounds grow with the logarithm
    of the longest chain. Each round is written to the checkpoint folder, so
    a lost executor costs one round at most.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(smaller.union(least.select("a", "m")).distinct())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
