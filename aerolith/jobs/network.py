"""Jobs over the route network and approximate summaries of cleaned flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.jobs.cleaning import clean_flights, dedup_full_row
from aerolith.operators import approx, graph, rotations


def approx_distinct_routes_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct routes flown by each carrier."""
    return approx.approx_distinct_routes_by_carrier(clean_flights(spark, tables_dir))


def approx_delay_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of total delay per departure hour."""
    return approx.approx_delay_quantiles_by_hour(clean_flights(spark, tables_dir))


def approx_heavy_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least one percent of all flights."""
    return approx.heavy_routes(clean_flights(spark, tables_dir))


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of airports over operated flights."""
    return graph.pagerank(graph.weighted_edges(clean_flights(spark, tables_dir)))


def route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of airports linked by any flight."""
    return graph.connected_components(graph.undirected_links(clean_flights(spark, tables_dir)))


def hops_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest legs from the busiest origin airport to every reachable airport."""
    edges = graph.weighted_edges(clean_flights(spark, tables_dir))
    return graph.hops_from(edges, graph.busiest_origin(edges))


def aircraft_rotation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive legs of each aircraft with ground time and delay carried between them."""
    return rotations.rotation_gaps(rotations.operated_legs(dedup_full_row(spark, tables_dir)))
