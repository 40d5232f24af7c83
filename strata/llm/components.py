"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import saved, stored
from strata.operators.grouping import with_group_values


def components(links: DataFrame) -> DataFrame:
    """(node, class_id) for every node of ``links`` (a, b), where class_id is the smallest
    node of its component.

    Each pass hangs the larger neighbours of every node, and then the node itself with its
    smaller ones, on the smallest neighbour. Only minima are grouped, so a node with very
    many links is no burden. The number of passes grows with the logarithm of the nodes.
    """
    links = stored(links.select("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = with_group_values(both, ["a"], F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = saved(lowest.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        small = with_group_values(large, ["a"], F.min("b").alias("low")).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        links = stored(small.select("l.a", "l.b").where("a != b").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("class_id")).union(links.select("b", "b").distinct())
