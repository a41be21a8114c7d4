"""Connected groups of a large graph, in a number of rounds that grows with the log of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` for each node of ``links`` (a, b): the smallest node it is connected with.

    Alternates two steps until nothing changes. In the first, each node links its larger
    neighbours to the smallest one near it; in the second, its smaller ones. Both keep the groups
    connected and turn them into stars around their smallest node. The minimum of a node's
    neighbours is aggregated before the shuffle and joined back, so a node with very many
    neighbours is never gathered in one task. Null ends are ignored, as are links from a node to
    itself but for giving that node a group.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    alone = links.where("a = b").select(F.col("a").alias("node")).distinct()
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while True:
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = (
            edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
            .join(near, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        large = stored(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), "low")
            .select("a", F.col("low").alias("b"))
            .distinct()
        )
        small = stored(small, "links")
        # Stars are the only shape that both steps leave as it is: no node is both an end and a centre.
        settled = small.select("a").join(small.select(F.col("b").alias("a")), "a", "left_semi").isEmpty()
        if settled and small.groupBy("a").count().where("count > 1").isEmpty():
            break
        edges = small
    stars = small.select(F.col("a").alias("node"), F.col("b").alias("group"))
    centres = stars.select(F.col("group").alias("node"), "group").distinct()
    rest = alone.join(stars.union(centres).select("node"), "node", "left_anti")
    return stars.union(centres).union(rest.select("node", F.col("node").alias("group")))
