"""How punctual flights are, by several dimensions in one report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.convert import cancelled_flag, departure_hour, to_int
from aerolith.operators.reference import latest_airport_versions

# An arrival fewer minutes late than this counts as on time.
LATE_MINUTES = 15
COUNTS = ["flights", "cancelled", "arrived", "on_time"]


def airport_areas(airports: DataFrame, areas: DataFrame) -> DataFrame:
    """The area name of each airport's current version: one row per airport."""
    names = areas.groupBy(F.col("Wac").alias("AirportWac")).agg(
        F.max_by(F.struct("WacName"), F.struct("IsLatest", "WacSeqID2")).alias("area")
    )
    latest = latest_airport_versions(airports).select("AirportID", "AirportWac")
    return latest.join(names, "AirportWac", "left").select("AirportID", F.col("area.WacName").alias("area"))


def on_time_scorecard(lines: DataFrame, airports: DataFrame, areas: DataFrame) -> DataFrame:
    """Flights, cancellations, arrivals and arrivals on time: in all, by carrier, hour and area.

    ``lines`` are distinct raw flight lines. They are counted once per carrier, hour and origin
    airport; the four dimensions are summed from those counts, so each line counts once in each.
    Values that are missing or unlisted share the row with a NULL value.
    """
    cancelled = cancelled_flag("Cancelled")
    typed = lines.select(
        F.col("Operating_Airline").alias("carrier"),
        F.when(~cancelled, departure_hour(to_int("DepTime"))).cast("string").alias("hour"),
        to_int("OriginAirportID").alias("AirportID"),
        cancelled.alias("gone"),
        F.when(~cancelled, to_int("ArrDelay")).alias("late"),
    )
    counted = typed.groupBy("carrier", "hour", "AirportID").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if("gone").alias("cancelled"),
        F.count("late").alias("arrived"),
        F.count_if(F.col("late") < LATE_MINUTES).alias("on_time"),
    )
    dimensions = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("carrier", "hour", "area")],
    )
    return (
        counted.join(airport_areas(airports, areas), "AirportID", "left")
        .select(F.explode(dimensions).alias("by"), *COUNTS)
        .groupBy("by.dimension", "by.value")
        .agg(*[F.sum(c).alias(c) for c in COUNTS])
        .withColumn("on_time_share", F.when(F.col("arrived") > 0, F.col("on_time") / F.col("arrived")))
    )
