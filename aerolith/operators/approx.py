"""Approximate aggregates: distinct routes, delay quantiles and heavy routes.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) merge in the partial-aggregation step, so each task ships one
small sketch per group whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.convert import any_not_null, delay_total, departure_hour
from aerolith.schemas import DELAY_COLUMNS


def route_code(origin: str = "OriginAirportID", dest: str = "DestAirportID") -> F.Column:
    """One 64-bit value per directed (origin, destination) pair."""
    return F.shiftleft(F.col(origin).cast("long"), 32) + F.col(dest).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))


def approx_distinct_routes_by_carrier(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct routes per carrier (relative standard deviation ``rsd``).

    Flights without one of their airports have no route; a carrier with only such flights has 0.
    """
    return (
        flights.where(F.col("Operating_Airline").isNotNull())
        .groupBy("Operating_Airline")
        .agg(F.approx_count_distinct(route_code(), rsd).alias("routes_estimate"))
    )


def approx_delay_quantiles_by_hour(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of total delay per departure hour.

    ``accuracy`` bounds the rank error by 1/accuracy of the group size.
    """
    delayed = flights.where(any_not_null(DELAY_COLUMNS)).select(
        departure_hour("DepTime").alias("DepTimeHour"),
        delay_total(DELAY_COLUMNS).alias("total"),
    )
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (
        delayed.where(F.col("DepTimeHour").isNotNull())
        .groupBy("DepTimeHour")
        .agg(F.count(F.lit(1)).alias("delayed_flights"), q.alias("q"))
        .select(
            "DepTimeHour",
            "delayed_flights",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def heavy_routes(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all flights with both airports known.

    Route counts come from one partial-then-final aggregation (one row per
    route and task before the shuffle), which is exact and no larger than a
    heavy-hitter sketch with the same guarantee. The total is a scalar
    subquery over the route counts, not a join.
    """
    routes = (
        flights.where(F.col("OriginAirportID").isNotNull() & F.col("DestAirportID").isNotNull())
        .groupBy("OriginAirportID", "DestAirportID")
        .agg(F.count(F.lit(1)).alias("flights_estimate"))
    )
    total = routes.agg(F.sum("flights_estimate")).scalar()
    return routes.where(F.col("flights_estimate") >= F.lit(share) * total)
