"""Loading the reference tables, flights and traffic as one warehouse whose keys and references hold.

Areas, airports and carriers keep one row per key. A row with a reference that no loaded row answers is
rejected, and since tables load in the order of their references, so are the rows that refer to it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.operators.reference import latest_airport_versions
from aerolith.schemas import DIMENSION_SCHEMAS, FACT_SCHEMA, T100_CARRIER_SCHEMA
from aerolith.sinks.tables import conform

AREAS, AIRPORTS, CARRIERS = "world_area_codes", "master_coordinates", "carrier_decode"
FLIGHTS, TRAFFIC = "on_time_performance", "t_100_carrier"


def current_areas(areas: DataFrame) -> DataFrame:
    """One row per area: the newest of those marked current, or of all if none is."""
    best = areas.groupBy("Wac").agg(F.max_by(F.struct(*areas.columns), F.struct("IsLatest", "WacSeqID2")).alias("row"))
    return best.select("row.*")


def first_carriers(carriers: DataFrame) -> DataFrame:
    """One row per carrier code: the smallest entity code, then the smallest area."""
    order = F.struct(F.col("UniqCarrierEntity").isNull(), "UniqCarrierEntity", "WAC")
    return carriers.groupBy("UniqueCarrier").agg(F.min_by(F.struct(*carriers.columns), order).alias("row")).select("row.*")


@dataclass
class Table:
    """A table's columns, and its references: column to (name of the reference, table, key)."""

    schema: T.StructType
    references: dict[str, tuple[str, str, str]] = field(default_factory=dict)


#: In the order of their references.
TABLES = {
    AREAS: Table(DIMENSION_SCHEMAS[AREAS]),
    AIRPORTS: Table(DIMENSION_SCHEMAS[AIRPORTS], {"AirportWac": ("airport_area", AREAS, "Wac")}),
    CARRIERS: Table(DIMENSION_SCHEMAS[CARRIERS], {"WAC": ("carrier_area", AREAS, "Wac")}),
    FLIGHTS: Table(
        FACT_SCHEMA,
        {
            "OriginAirportID": ("flight_origin", AIRPORTS, "AirportID"),
            "DestAirportID": ("flight_dest", AIRPORTS, "AirportID"),
            "Operating_Airline": ("flight_carrier", CARRIERS, "UniqueCarrier"),
        },
    ),
    TRAFFIC: Table(
        T100_CARRIER_SCHEMA,
        {
            "OriginAirportID": ("traffic_origin", AIRPORTS, "AirportID"),
            "DestAirportID": ("traffic_dest", AIRPORTS, "AirportID"),
            "UniqueCarrier": ("traffic_carrier", CARRIERS, "UniqueCarrier"),
        },
    ),
}
ONE_PER_KEY = {AREAS: current_areas, AIRPORTS: latest_airport_versions, CARRIERS: first_carriers}


def with_broken_references(rows: DataFrame, references: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """``rows`` with ``broken``, the names of their references that no parent row answers; NULL refers to nothing.

    ``references`` maps a column to the reference's name, the parent rows and their key, which is unique.
    """
    columns, broken = [rows[c] for c in rows.columns], []
    for i, (column, (name, parents, key)) in enumerate(references.items()):
        found = f"_parent_{i}"
        rows = rows.join(parents.select(F.col(key).alias(found)), F.col(column) == F.col(found), "left")
        broken.append(F.when(F.col(column).isNotNull() & F.col(found).isNull(), F.lit(name)))
    return rows.select(*columns, F.array_compact(F.array(*broken)).cast("array<string>").alias("broken"))


def load_warehouse(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the five tables under ``root``, a new folder, and report what became of their rows.

    ``sources`` holds the rows of each of ``TABLES``. Rejected rows go to the table ``rejects``, as JSON with
    the references that they break. Returns a row per table: ``input_rows``, and of these the ``loaded_rows``,
    the ``superseded_rows`` (others of the same key, repeats too) and the ``rejected_rows``.
    """
    root, loaded, counted = root.rstrip("/"), {}, []
    for name, table in TABLES.items():
        rows = conform(sources[name], table.schema)
        kept = ONE_PER_KEY[name](rows) if name in ONE_PER_KEY else rows
        parents = {c: (reference, loaded[parent], key) for c, (reference, parent, key) in table.references.items()}
        checked = with_broken_references(kept, parents)
        checked.where(F.size("broken") == 0).drop("broken").write.parquet(f"{root}/{name}")
        rejects = f"{root}/rejects/table_name={name}"
        checked.where(F.size("broken") > 0).select("broken", F.to_json(F.struct(*rows.columns)).alias("row")).write.parquet(rejects)
        loaded[name] = spark.read.schema(table.schema).parquet(f"{root}/{name}")
        for kind, part in (("input", rows), ("loaded", loaded[name]), ("rejected", spark.read.parquet(rejects))):
            counted.append(part.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n"))
    count = {kind: F.sum(F.when(F.col("kind") == kind, F.col("n"))) for kind in ("input", "loaded", "rejected")}
    return reduce(DataFrame.unionByName, counted).groupBy("table_name").agg(
        count["input"].alias("input_rows"),
        count["loaded"].alias("loaded_rows"),
        (count["input"] - count["loaded"] - count["rejected"]).alias("superseded_rows"),
        count["rejected"].alias("rejected_rows"),
    )
