"""Graph analyses of the route network: PageRank, connected components, hops from the hub.

Flights first collapse to one edge per directed route, so every iteration
works on the route table (airports squared at most), never on flights.
Iterations are DataFrame joins and aggregations; each round's state is
checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor recompute from the last round instead of the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.session import checkpoint_root

def weighted_edges(flights: DataFrame) -> DataFrame:
    """Operated flights as directed edges ``src -> dst`` with weight ``w`` (rows per route)."""
    return (
        flights.where(
            ~F.col("Cancelled")
            & F.col("OriginAirportID").isNotNull()
            & F.col("DestAirportID").isNotNull()
        )
        .groupBy(F.col("OriginAirportID").alias("src"), F.col("DestAirportID").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 1000
) -> DataFrame:
    """Weighted PageRank; nodes without out-edges spread their rank evenly over all nodes.

    Iterates ``r = (1-d)/N + d * (sum r(u) w(u,v)/W(u) + dangling/N)`` until
    the largest change of any rank is below ``tol``; if ``max_rounds`` don't get there, that is an
    error. Ranks add up to 1.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .checkpoint()
    )
    n = nodes.count()
    has_out = out_weight.select(F.col("src").alias("node")).checkpoint()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    for _ in range(max_rounds):
        # Each round reads the previous ranks twice (contributions and the
        # rank of nodes without out-edges), so the ranks are materialized every
        # round; that keeps the plan one round deep.
        dangling = (
            ranks.join(has_out, "node", "left_anti")
            .agg(F.coalesce(F.sum("rank"), F.lit(0.0)))
            .first()[0]
        )
        contrib = (
            trans.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        updated = (
            nodes.join(contrib, "node", "left")
            .join(ranks.withColumnRenamed("rank", "old"), "node")
            .select(
                "node",
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n))
                ).alias("rank"),
                "old",
            )
            .checkpoint()
        )
        change = updated.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = updated.select("node", "rank")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_rounds} rounds")
    return ranks.select(F.col("node").cast("int").alias("AirportID"), "rank")


def undirected_links(flights: DataFrame) -> DataFrame:
    """Distinct undirected links ``a - b`` between airports of flights with both ids known."""
    pairs = flights.where(
        F.col("OriginAirportID").isNotNull() & F.col("DestAirportID").isNotNull()
    ).select(F.col("OriginAirportID").alias("a"), F.col("DestAirportID").alias("b"))
    return pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each airport with the smallest airport id in its connected group.

    Min-label propagation: each round a node takes the smallest label among
    itself and its neighbours; rounds stop when no label changes, after at
    most the graph's diameter rounds.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    links = links.checkpoint()
    labels = (
        links.groupBy("a")
        .agg(F.min("b").alias("mb"))
        .select(F.col("a").alias("node"), F.least("a", "mb").alias("label"))
        .checkpoint()
    )
    while True:
        proposed = (
            links.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("nbr"))
        )
        updated = labels.join(proposed, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nbr"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = (
            updated.join(labels.withColumnRenamed("label", "old"), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    return labels.select(
        F.col("node").cast("int").alias("AirportID"), F.col("label").cast("int").alias("component")
    )


def busiest_origin(edges: DataFrame) -> F.Column:
    """The source with the most operated flights, ties to the smallest id, as a scalar."""
    per_src = edges.groupBy("src").agg(F.sum("w").alias("n"))
    return per_src.agg(F.min_by("src", F.struct(-F.col("n"), F.col("src")))).scalar()


def hops_from(edges: DataFrame, start: F.Column) -> DataFrame:
    """Fewest edges from ``start`` to every reachable node (breadth-first, one join per level)."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    arcs = edges.select("src", "dst").distinct().checkpoint()
    reached = arcs.select(start.alias("node")).limit(1).select("node", F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    level = 0
    while True:
        level += 1
        nxt = (
            frontier.join(arcs.withColumnRenamed("src", "node"), "node")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .select("node", F.lit(level).alias("hops"))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            break
        reached = reached.union(nxt).checkpoint()
        frontier = nxt
    return reached.select(F.col("node").cast("int").alias("AirportID"), F.col("hops").cast("int"))
