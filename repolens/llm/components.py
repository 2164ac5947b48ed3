"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.storage import save


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction: every node tells its neighbours (the larger ones, or
    itself and the smaller ones) the smallest id it knows."""
    if large:
        links = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    if large:
        told = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        told = (joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(least.select("a", F.col("least").alias("b"))))
    return told.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link, where the component is
    the smallest node reachable.

    ``links`` has the integer columns a and b; direction, repeats and self-links
    don't matter.  Large-star and small-star steps alternate until every link
    points to its component; the number of steps grows with the logarithm of
    the number of nodes.  Each step is a written table."""
    links = save(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if state == before:
            break
        before = state
        links = save(_star(_star(links, large=True), large=False), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b")).distinct())
