"""Delay analyses over cleaned fact rows.

Every analysis is a hash aggregation: Spark computes partial aggregates in
each map task before the shuffle, so a hot key (the hub airport, a large
carrier) sends one partial row per task, never its raw rows. Windows run
only over data already aggregated to one row per airport and day or per
carrier and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.convert import any_not_null, delay_total, departure_hour, to_int
from aerolith.schemas import DELAY_COLUMNS


def average_delays(delays: list[str] = DELAY_COLUMNS) -> list[Column]:
    """``avg`` of each cause, named ``Avg<cause>``; NULLs skipped, zeros counted."""
    return [F.avg(c).alias(f"Avg{c}") for c in delays]


def flight_counts() -> list[Column]:
    """Row count and cancelled row count."""
    return [
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("Cancelled"), 1)).alias("cancelled"),
    ]


def with_departure_hour(flights: DataFrame) -> DataFrame:
    return flights.withColumn("DepTimeHour", departure_hour("DepTime"))


def delay_by_distance(flights: DataFrame) -> DataFrame:
    """Average delay per cause for each exact distance; NULL distance is one group."""
    return flights.groupBy("Distance").agg(*average_delays())


def delay_by_hour(flights: DataFrame) -> DataFrame:
    """Average delay per cause for each actual departure hour (hour 24 kept apart)."""
    return with_departure_hour(flights).groupBy("DepTimeHour").agg(*average_delays())


def sort_by_distance(by_distance: DataFrame) -> DataFrame:
    """Order per-distance averages by ascending distance with NULL last, numbering rows.

    The range-partitioned sort spreads rows over all tasks; the position is a
    row number over that global order.
    """
    order = F.asc_nulls_last("Distance")
    numbered = by_distance.withColumn(
        "position", F.row_number().over(Window.orderBy(order)).cast("int")
    )
    return numbered.select("position", *by_distance.columns).orderBy("position")


def any_value_filter(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows where any of the five delays or Cancelled holds a value."""
    return df.where(any_not_null(columns or [*DELAY_COLUMNS, "Cancelled"]))


DELAY_SUMS = "series string, key_value int, " + ", ".join(f"sum_{c} bigint, n_{c} bigint" for c in DELAY_COLUMNS)


def delay_sums(facts: DataFrame) -> DataFrame:
    """Sum and number of each cause's minutes, per distance and per departure hour.

    Sums of separate loads add up to those of all their rows. Grouping sets compute both series in a
    single aggregation; ``grouping_id`` tells them apart, so a NULL key stays a real group of its series.
    """
    rows = any_value_filter(facts).select(
        "Distance", departure_hour("DepTime").alias("DepTimeHour"), *DELAY_COLUMNS
    )
    agg = rows.groupingSets(
        [["Distance"], ["DepTimeHour"]],
        "Distance",
        "DepTimeHour",
    ).agg(
        F.grouping_id().alias("gid"),
        *[x for c in DELAY_COLUMNS for x in (F.sum(c).cast("long").alias(f"sum_{c}"), F.count(c).alias(f"n_{c}"))],
    )
    return agg.select(
        F.when(F.col("gid") == 1, F.lit("distance")).otherwise(F.lit("hour")).alias("series"),
        F.when(F.col("gid") == 1, F.col("Distance")).otherwise(F.col("DepTimeHour")).alias("key_value"),
        *[f"{part}_{c}" for c in DELAY_COLUMNS for part in ("sum", "n")],
    )


def delay_report(sums: DataFrame) -> DataFrame:
    """Average minutes of each cause from :func:`delay_sums` of any number of loads.

    Rows come by series and ascending key, NULL last.
    """
    averages = [(F.sum(f"sum_{c}") / F.nullif(F.sum(f"n_{c}"), F.lit(0))).alias(f"Avg{c}") for c in DELAY_COLUMNS]
    return sums.groupBy("series", "key_value").agg(*averages).orderBy("series", F.asc_nulls_last("key_value"))


def delay_share_by_cause(flights: DataFrame) -> DataFrame:
    """Total minutes of each cause and its share of all cause minutes."""
    totals = flights.agg(*[F.sum(c).alias(c) for c in DELAY_COLUMNS])
    all_minutes = sum((F.coalesce(F.col(c), F.lit(0)) for c in DELAY_COLUMNS), F.lit(0))
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("cause"),
                F.col(c).cast("long").alias("total_minutes"),
                F.when(all_minutes != 0, F.col(c) / all_minutes).alias("share"),
            )
            for c in DELAY_COLUMNS
        ]
    )
    return totals.select(F.inline(entries))


def delay_trend_by_month(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and average delays per calendar month of FlightDate."""
    return (
        flights.where(F.col("FlightDate").isNotNull())
        .groupBy(F.year("FlightDate").alias("year"), F.month("FlightDate").alias("month"))
        .agg(*flight_counts(), *average_delays())
    )


def delay_by_origin_airport(flights: DataFrame) -> DataFrame:
    return flights.groupBy("OriginAirportID").agg(*flight_counts(), *average_delays())


def delay_by_carrier(flights: DataFrame) -> DataFrame:
    return flights.groupBy("Operating_Airline").agg(*flight_counts(), *average_delays())


def delay_by_day_of_week(flights: DataFrame) -> DataFrame:
    return flights.groupBy("DayOfWeek").agg(F.count(F.lit(1)).alias("flights"), *average_delays())


def delay_by_route(flights: DataFrame) -> DataFrame:
    """Flights, delayed flights and mean total delay of delayed flights per directed route."""
    delayed = any_not_null(DELAY_COLUMNS)
    return flights.groupBy("OriginAirportID", "DestAirportID").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(delayed, 1)).alias("delayed_flights"),
        F.avg(F.when(delayed, delay_total(DELAY_COLUMNS))).alias("avg_delay_minutes"),
    )


def cancellation_rate_by_carrier_month(flights: DataFrame) -> DataFrame:
    return (
        flights.where(F.col("FlightDate").isNotNull())
        .groupBy(
            "Operating_Airline",
            F.year("FlightDate").alias("year"),
            F.month("FlightDate").alias("month"),
        )
        .agg(*flight_counts())
        .withColumn("rate", F.col("cancelled") / F.col("flights"))
    )


def arrival_delay_distribution(distinct_lines: DataFrame, width: int = 15) -> DataFrame:
    """Histogram of converted ArrDelay in bins of ``width`` minutes (floor of the value)."""
    minutes = to_int("ArrDelay")
    return (
        distinct_lines.select(minutes.alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy((F.floor(F.col("m") / width) * width).cast("int").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def route_delay_totals(flights: DataFrame) -> DataFrame:
    """Delay minutes and flights per directed route with both airports known."""
    return (
        flights.where(F.col("OriginAirportID").isNotNull() & F.col("DestAirportID").isNotNull())
        .groupBy("OriginAirportID", "DestAirportID")
        .agg(
            F.sum(delay_total(DELAY_COLUMNS)).alias("delay_minutes"),
            F.count(F.lit(1)).alias("flights"),
        )
    )


def top_delayed_routes(flights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes with most delay minutes, ranked 1..n.

    Sort plus limit plans as a per-task top-n merged into one small result,
    so the full route table is never sorted or gathered.
    """
    order = [F.desc("delay_minutes"), F.asc("OriginAirportID"), F.asc("DestAirportID")]
    top = route_delay_totals(flights).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "OriginAirportID",
        "DestAirportID",
        "delay_minutes",
        "flights",
    )


def carrier_rank_by_month(flights: DataFrame) -> DataFrame:
    """Dense rank of carriers within each month by delay minutes per flight, worst first."""
    monthly = (
        flights.where(F.col("FlightDate").isNotNull() & F.col("Operating_Airline").isNotNull())
        .groupBy(
            F.year("FlightDate").alias("year"),
            F.month("FlightDate").alias("month"),
            "Operating_Airline",
        )
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(delay_total(DELAY_COLUMNS)).alias("minutes"),
        )
        .withColumn("delay_per_flight", F.col("minutes") / F.col("flights"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("delay_per_flight"))
    return monthly.select(
        "year",
        "month",
        "Operating_Airline",
        "flights",
        "delay_per_flight",
        F.dense_rank().over(w).cast("int").alias("rank"),
    )


def airport_days(flights: DataFrame) -> DataFrame:
    """Flights and delay minutes per origin airport and flight day."""
    return (
        flights.where(F.col("FlightDate").isNotNull() & F.col("OriginAirportID").isNotNull())
        .groupBy("OriginAirportID", "FlightDate")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(delay_total(DELAY_COLUMNS)).alias("delay_minutes"),
        )
    )


def rolling_delay_by_airport(flights: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day flights and delay minutes per origin airport and flight day.

    The window runs over one row per airport and day, so even the hub
    airport's partition holds at most one row per calendar day.
    """
    daily = airport_days(flights).withColumn("day_no", F.unix_date("FlightDate"))
    w = Window.partitionBy("OriginAirportID").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return daily.select(
        "OriginAirportID",
        "FlightDate",
        F.sum("flights").over(w).alias("flights_7d"),
        F.sum("delay_minutes").over(w).alias("delay_minutes_7d"),
    )


def delay_anomaly_days(flights: DataFrame, min_days: int = 30, threshold: float = 3.0) -> DataFrame:
    """Airport days whose delay per flight lies ``threshold`` deviations above the airport's mean."""
    daily = airport_days(flights).withColumn(
        "delay_per_flight", F.col("delay_minutes") / F.col("flights")
    )
    w = Window.partitionBy("OriginAirportID")
    scored = daily.select(
        "OriginAirportID",
        "FlightDate",
        "flights",
        "delay_per_flight",
        F.count(F.lit(1)).over(w).alias("n_days"),
        F.avg("delay_per_flight").over(w).alias("mean"),
        F.stddev_pop("delay_per_flight").over(w).alias("sd"),
    )
    return (
        scored.where((F.col("n_days") >= min_days) & (F.col("sd") > 0))
        .withColumn("z", (F.col("delay_per_flight") - F.col("mean")) / F.col("sd"))
        .where(F.col("z") >= threshold)
        .select("OriginAirportID", "FlightDate", "flights", "delay_per_flight", "z")
    )
