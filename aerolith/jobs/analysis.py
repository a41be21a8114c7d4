"""Delay analysis jobs: each reads the staged lines, cleans them and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.jobs.cleaning import clean_flights, dedup_full_row
from aerolith.operators import delays


def delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average delay per cause for each actual departure hour."""
    return delays.delay_by_hour(clean_flights(spark, tables_dir))


def delay_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average delay per cause for each exact distance in miles."""
    return delays.delay_by_distance(clean_flights(spark, tables_dir))


def sort_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-distance averages numbered in ascending distance order, NULL last."""
    return delays.sort_by_distance(delay_by_distance(spark, tables_dir))


def delay_share_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all delay minutes taken by each cause."""
    return delays.delay_share_by_cause(clean_flights(spark, tables_dir))


def delay_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly flights, cancellations and average delays."""
    return delays.delay_trend_by_month(clean_flights(spark, tables_dir))


def delay_by_origin_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations and average delays per origin airport."""
    return delays.delay_by_origin_airport(clean_flights(spark, tables_dir))


def delay_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, cancellations and average delays per operating carrier code."""
    return delays.delay_by_carrier(clean_flights(spark, tables_dir))


def delay_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights and mean delay minutes per directed route."""
    return delays.delay_by_route(clean_flights(spark, tables_dir))


def delay_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average delays per weekday as the files state it."""
    return delays.delay_by_day_of_week(clean_flights(spark, tables_dir))


def cancellation_rate_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation rate per operating carrier and calendar month."""
    return delays.cancellation_rate_by_carrier_month(clean_flights(spark, tables_dir))


def arrival_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of arrival delay in 15-minute bins over distinct staged lines."""
    return delays.arrival_delay_distribution(dedup_full_row(spark, tables_dir))


def top_delayed_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten routes with the most delay minutes."""
    return delays.top_delayed_routes(clean_flights(spark, tables_dir))


def carrier_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers ranked within each month by delay minutes per flight."""
    return delays.carrier_rank_by_month(clean_flights(spark, tables_dir))


def rolling_delay_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing flights and delay minutes per origin airport and day."""
    return delays.rolling_delay_by_airport(clean_flights(spark, tables_dir))


def delay_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport days with delay per flight three deviations above the airport's mean."""
    return delays.delay_anomaly_days(clean_flights(spark, tables_dir))
