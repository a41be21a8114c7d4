"""Jobs over staged flight lines: the cleaning steps, each runnable on its own.

Every job takes a session and the folder holding the stored tables, reads
the whole tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.convert import cancelled_flag as cancelled_expr
from aerolith.functions.convert import departure_hour as departure_hour_expr
from aerolith.functions.convert import parse_flight_date as parse_date_expr
from aerolith.functions.convert import to_int
from aerolith.operators import cleaning
from aerolith.operators.delays import any_value_filter
from aerolith.schemas import INT_COLUMNS, MASKED_COLUMNS, RAW_COLUMNS, SOURCE_COLUMN
from aerolith.sources.tables import raw_lines


def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fact rows from all staged lines, deduplicated within each file."""
    return cleaning.clean_flights(raw_lines(spark, tables_dir))


def dedup_full_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct staged line once per file (all columns, source file included)."""
    return cleaning.dedup_full_row(raw_lines(spark, tables_dir).select(SOURCE_COLUMN, *RAW_COLUMNS))


def dedup_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines equal in the 25 fact columns within one file, kept once, still raw."""
    return cleaning.dedup_projected(raw_lines(spark, tables_dir))


def cast_int_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 22 numeric fact columns of every line converted to int, repeats kept."""
    raw = raw_lines(spark, tables_dir).select(SOURCE_COLUMN, *INT_COLUMNS)
    return cleaning.cast_int_columns(raw)


def parse_flight_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's raw FlightDate text beside the date it names (or NULL)."""
    return raw_lines(spark, tables_dir).select(
        SOURCE_COLUMN,
        F.col("FlightDate").alias("FlightDate_raw"),
        parse_date_expr("FlightDate").alias("FlightDate"),
    )


def cancelled_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's raw Cancelled text beside its boolean flag."""
    return raw_lines(spark, tables_dir).select(
        SOURCE_COLUMN,
        F.col("Cancelled").alias("Cancelled_raw"),
        cancelled_expr("Cancelled").alias("Cancelled"),
    )


def mask_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted times and delays of every line, blanked where the flight was cancelled."""
    time_columns = ["CRSDepTime", "DepTime", "CRSArrTime", "ArrTime", "WheelsOff", "WheelsOn"]
    kept = time_columns + [c for c in MASKED_COLUMNS if c not in time_columns]
    raw = raw_lines(spark, tables_dir)
    converted = raw.select(
        SOURCE_COLUMN,
        cancelled_expr("Cancelled").alias("Cancelled"),
        *[to_int(c).alias(c) for c in kept],
    )
    return cleaning.mask_cancelled(converted)


def departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DepTime and its hour for every cleaned row."""
    facts = clean_flights(spark, tables_dir)
    return facts.select("DepTime", departure_hour_expr("DepTime").alias("DepTimeHour"))


def filter_any_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines holding a value in any cause delay or in Cancelled."""
    return any_value_filter(raw_lines(spark, tables_dir).select(SOURCE_COLUMN, *RAW_COLUMNS))


def project_exploration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 exploration columns of every line, raw."""
    return cleaning.project_exploration(raw_lines(spark, tables_dir))
