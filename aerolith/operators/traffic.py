"""Segment traffic analyses: monthly route totals, market share, passengers per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.schemas import DELAY_COLUMNS

ROUTE_MONTH = ["Year", "Month", "OriginAirportID", "DestAirportID", "UniqueCarrier"]


def route_traffic_monthly(traffic: DataFrame) -> DataFrame:
    """Rows, passengers, freight and mail per month, route and carrier, every row summed."""
    return traffic.groupBy(*ROUTE_MONTH).agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum(F.col("Passengers").cast("long")).alias("passengers"),
        F.sum(F.col("Freight").cast("long")).alias("freight"),
        F.sum(F.col("Mail").cast("long")).alias("mail"),
    )


def carrier_market_share(traffic: DataFrame) -> DataFrame:
    """Each carrier's passengers per month and its share of the month's passengers.

    The window runs over one row per month and carrier.
    """
    monthly = traffic.groupBy("Year", "Month", "UniqueCarrier").agg(
        F.sum(F.col("Passengers").cast("long")).alias("passengers")
    )
    total = F.sum("passengers").over(Window.partitionBy("Year", "Month"))
    return monthly.withColumn("share", F.when(total != 0, F.col("passengers") / total))


def passengers_per_flight(traffic: DataFrame, flights: DataFrame) -> DataFrame:
    """Passengers per operated flight for each month, route and carrier present on both sides.

    Both sides are aggregated to one row per month, route and carrier before
    they meet, so the join is between two small tables.
    """
    passengers = route_traffic_monthly(traffic).select(
        F.col("Year").alias("year"),
        F.col("Month").alias("month"),
        "OriginAirportID",
        "DestAirportID",
        F.col("UniqueCarrier").alias("carrier"),
        "passengers",
    )
    operated = (
        flights.where(~F.col("Cancelled") & F.col("FlightDate").isNotNull())
        .groupBy(
            F.year("FlightDate").alias("year"),
            F.month("FlightDate").alias("month"),
            "OriginAirportID",
            "DestAirportID",
            F.col("Operating_Airline").alias("carrier"),
        )
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    keys = ["year", "month", "OriginAirportID", "DestAirportID", "carrier"]
    joined = passengers.join(operated, keys, "inner").where(F.col("flights") > 0)
    return joined.select(
        *keys,
        "passengers",
        "flights",
        (F.col("passengers") / F.col("flights")).alias("passengers_per_flight"),
    )


def passenger_delay_minutes(traffic: DataFrame, flights: DataFrame) -> DataFrame:
    """Minutes that passengers lost to each delay cause, per month and carrier.

    A route's passengers each lose its average minutes per operated flight. Both sides are
    aggregated to a row per month, route and carrier before they meet.
    """
    keys = ["year", "month", "OriginAirportID", "DestAirportID", "carrier"]
    passengers = (
        route_traffic_monthly(traffic)
        .withColumnsRenamed({"Year": "year", "Month": "month", "UniqueCarrier": "carrier"})
        .select(*keys, "passengers")
    )
    delays = (
        flights.where(~F.col("Cancelled"))
        .groupBy(
            F.year("FlightDate").alias("year"),
            F.month("FlightDate").alias("month"),
            "OriginAirportID",
            "DestAirportID",
            F.col("Operating_Airline").alias("carrier"),
        )
        .agg(*[(F.sum(F.col(c).cast("long")) / F.count(F.lit(1))).alias(c) for c in DELAY_COLUMNS])
    )
    return (
        passengers.join(delays, keys)
        .groupBy("year", "month", "carrier")
        .agg(
            F.sum("passengers").alias("passengers"),
            *[
                F.coalesce(F.sum(F.col("passengers") * F.col(c)), F.lit(0.0)).alias(c.replace("Delay", "Minutes"))
                for c in DELAY_COLUMNS
            ],
        )
    )
