"""Aircraft rotations: consecutive legs of each aircraft, ground time and delay carried over.

Legs are ordered within one aircraft and flight day by a window partitioned
by (tail, day), so no task holds one aircraft's whole history. The first leg
of a day links to the last leg of the aircraft's previous flying day through
a per (tail, day) summary table, which has at most one row per calendar day
and aircraft.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.convert import cancelled_flag, parse_flight_date, to_int
from aerolith.schemas import SOURCE_COLUMN


DAY = 1440
OVERNIGHT = 360
LEG_KEY = ["tail", "FlightDate", "CRSDepTime", "OriginAirportID", "DestAirportID"]


def clock_minutes(hhmm: F.Column) -> F.Column:
    """Minutes after midnight of an ``hhmm`` clock time."""
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def moment(time: F.Column, after: F.Column) -> F.Column:
    """Minutes from a leg's flight date to ``time``, which follows ``after`` on that day or the next.

    A clock time that seems far earlier belongs to the next day; one a little earlier is an early
    departure, or an arrival in a time zone farther west.
    """
    return time + F.when(after - time > OVERNIGHT, DAY).otherwise(0)


def latest_deliveries(legs: DataFrame) -> DataFrame:
    """One row per scheduled leg: files may be delivered again, and the last name in order holds the revision.

    Legs move once, by aircraft and day, which also is how the rotations need them.
    """
    others = [c for c in legs.columns if c not in LEG_KEY]
    latest = legs.repartition("tail", "FlightDate").groupBy(*LEG_KEY).agg(
        F.max_by(F.struct(*others), F.struct(SOURCE_COLUMN, "DepTime", "ArrTime", "ArrDelay")).alias("x")
    )
    return latest.select(*LEG_KEY, "x.*").select(*legs.columns)


def operated_legs(lines: DataFrame) -> DataFrame:
    """Operated legs with a tail number, date and actual times, each once, converted from raw lines."""
    legs = lines.select(
        SOURCE_COLUMN,
        F.trim("Tail_Number").alias("tail"),
        parse_flight_date("FlightDate").alias("FlightDate"),
        to_int("OriginAirportID").alias("OriginAirportID"),
        to_int("DestAirportID").alias("DestAirportID"),
        to_int("CRSDepTime").alias("CRSDepTime"),
        to_int("DepTime").alias("DepTime"),
        to_int("ArrTime").alias("ArrTime"),
        to_int("DepDelay").alias("DepDelay"),
        to_int("ArrDelay").alias("ArrDelay"),
        cancelled_flag("Cancelled").alias("Cancelled"),
    ).where(
        ~F.col("Cancelled")
        & F.col("tail").isNotNull()
        & (F.col("tail") != "")
        & F.col("FlightDate").isNotNull()
        & F.col("DepTime").isNotNull()
        & F.col("ArrTime").isNotNull()
    ).drop("Cancelled")
    return latest_deliveries(legs)


def rotation_gaps(legs: DataFrame) -> DataFrame:
    """Each leg with the aircraft's previous leg: ground minutes, delay carried, station match.

    ``ground_minutes`` runs from the previous leg's actual arrival to this
    leg's actual departure, across days when the previous leg flew earlier, and past midnight when a
    leg leaves or lands on the day after its flight date.
    ``delay_carried`` is the previous leg's arrival delay; ``station_match``
    tells whether the aircraft departs from where it last landed.
    """
    order = [F.col("CRSDepTime").asc_nulls_last(), F.col("DepTime"), F.col(SOURCE_COLUMN)]
    day = Window.partitionBy("tail", "FlightDate").orderBy(*order)
    scheduled = clock_minutes(F.coalesce("CRSDepTime", "DepTime"))
    legs = legs.withColumn("dep_at", moment(clock_minutes(F.col("DepTime")), scheduled))
    late = F.when(F.col("dep_at") >= DAY, DAY).otherwise(0)
    arrived = moment(clock_minutes(F.col("ArrTime")) + late, F.col("dep_at"))
    ranked = legs.withColumn("arr_at", arrived).withColumn("leg", F.row_number().over(day))
    prev_cols = {
        "prev_date": F.col("FlightDate"),
        "prev_dest": F.col("DestAirportID"),
        "prev_arr": F.col("arr_at"),
        "prev_arr_delay": F.col("ArrDelay"),
    }
    within = ranked.select(
        "*",
        *[F.lag(expr).over(day).alias(name) for name, expr in prev_cols.items()],
    )
    last_of_day = ranked.groupBy("tail", "FlightDate").agg(
        F.max_by(
            F.struct(*[expr.alias(name) for name, expr in prev_cols.items()]),
            F.col("leg"),
        ).alias("last")
    )
    by_tail = Window.partitionBy("tail").orderBy("FlightDate")
    previous_day = last_of_day.select(
        "tail", "FlightDate", F.lag("last").over(by_tail).alias("carry")
    )
    linked = within.join(previous_day, ["tail", "FlightDate"], "left").select(
        *legs.columns,
        "leg",
        *[
            F.when(F.col("leg") == 1, F.col(f"carry.{name}")).otherwise(F.col(name)).alias(name)
            for name in prev_cols
        ],
    )
    day_gap = F.datediff(F.col("FlightDate"), F.col("prev_date"))
    ground = F.col("dep_at") + day_gap * DAY - F.col("prev_arr")
    return linked.where(F.col("prev_date").isNotNull()).select(
        F.col("tail").alias("Tail_Number"),
        "FlightDate",
        "leg",
        "OriginAirportID",
        "DestAirportID",
        F.col("prev_dest").alias("PrevDestAirportID"),
        ground.cast("int").alias("ground_minutes"),
        F.col("prev_arr_delay").alias("delay_carried"),
        "DepDelay",
        (F.col("prev_dest") == F.col("OriginAirportID")).alias("station_match"),
    )
