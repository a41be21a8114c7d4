"""The fact table by flight, in which later deliveries replace earlier ones, and totals kept from it.

Flights lie in a partition per month of their date. The date is part of a flight's key, so a delivery can
only replace flights of the months that it holds, and a load rewrites those partitions and no others.
The totals of a month are summed anew from its flights, which takes back what a revised flight had added,
whatever group it was in. A load that dies may be repeated: a file's rows replace those that it left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.delays import flight_counts
from aerolith.operators.quality import CARRIED_COLUMNS, keyed_flights, newest_rows
from aerolith.schemas import DELAY_COLUMNS, FACT_COLUMNS, FACT_SCHEMA, SOURCE_COLUMN
from aerolith.session import work_path
from aerolith.sinks.tables import path_exists

NO_DATE = "none"
GROUP = ["year", "month", "Operating_Airline", "OriginAirportID"]


def _flight_schema() -> str:
    facts = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    return f"{SOURCE_COLUMN} string, Marketing_Airline_Network string, Flight_Number_Marketing_Airline int, {facts}, modified_at timestamp, flight_month string"


def delay_totals(flights: DataFrame) -> DataFrame:
    """Flights, cancellations, and each cause's minutes and number per month, carrier and origin airport."""
    causes = [c.removesuffix("Delay") for c in DELAY_COLUMNS]
    sums = [
        total
        for cause, c in zip(causes, DELAY_COLUMNS)
        for total in (F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"{cause}Minutes"), F.count(c).alias(f"{cause}Count"))
    ]
    dated = flights.where("FlightDate IS NOT NULL").withColumns({"year": F.year("FlightDate"), "month": F.month("FlightDate")})
    return dated.groupBy("flight_month", *GROUP).agg(*flight_counts(), *sums)


@dataclass
class RevisedFlights:
    """Flights by their latest delivery, their monthly totals and the files loaded, under ``root``."""

    spark: SparkSession
    root: str

    def _path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _replace_months(self, rows: DataFrame, table: str) -> None:
        writer = rows.hint("rebalance", "flight_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("flight_month").parquet(self._path(table))

    def stored_flights(self) -> DataFrame:
        if not path_exists(self.spark, self._path("flights")):
            return self.spark.createDataFrame([], _flight_schema())
        return self.spark.read.schema(_flight_schema()).parquet(self._path("flights"))

    def flights(self) -> DataFrame:
        return self.stored_flights().select(*CARRIED_COLUMNS, *FACT_COLUMNS)

    def loaded_files(self) -> DataFrame:
        if not path_exists(self.spark, self._path("files")):
            return self.spark.createDataFrame([], "file_path string")
        return self.spark.read.schema("file_path string").parquet(self._path("files"))

    def totals(self) -> DataFrame:
        if not path_exists(self.spark, self._path("totals")):
            return delay_totals(self.stored_flights()).drop("flight_month")
        return self.spark.read.parquet(self._path("totals")).drop("flight_month")

    def load(self, lines: DataFrame, files: DataFrame) -> int:
        """Merge the lines of those ``files`` (``file_path``, ``modified_at``) not loaded before; return their number."""
        new = files.select("file_path", "modified_at").join(self.loaded_files(), "file_path", "left_anti").checkpoint()
        count = new.count()
        if not count:
            return 0
        named = new.withColumnRenamed("file_path", SOURCE_COLUMN)
        month = F.coalesce(F.date_format("FlightDate", "yyyy-MM"), F.lit(NO_DATE))
        arrived = keyed_flights(lines.join(named.select(SOURCE_COLUMN), SOURCE_COLUMN, "left_semi")).join(named, SOURCE_COLUMN)
        arrived = self._stored(arrived.withColumn("flight_month", month), "arrived-flights")
        months = [r[0] for r in arrived.select("flight_month").distinct().collect()]
        known = self.stored_flights().where(F.col("flight_month").isin(months)).join(named.select(SOURCE_COLUMN), SOURCE_COLUMN, "left_anti")
        # Written aside first: a partition can't be replaced while it is read.
        merged = self._stored(newest_rows(known.unionByName(arrived)), "merged-flights")
        self._replace_months(merged, "flights")
        self._replace_months(delay_totals(merged), "totals")
        new.select("file_path").write.mode("append").parquet(self._path("files"))
        return count

    def _stored(self, rows: DataFrame, label: str) -> DataFrame:
        path = work_path(self.spark, label)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
