"""Loading the reference tables and segment traffic into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.schemas import DIMENSION_SCHEMAS, T100_CARRIER_SCHEMA
from aerolith.sinks.tables import conform, create_if_absent


def load_dimensions(
    spark: SparkSession, sources: dict[str, DataFrame], target_root: str
) -> DataFrame:
    """Write each reference table as it is into a typed table under ``target_root``.

    Tables are created only when missing; rows are neither dropped, merged
    nor corrected. Returns one row per table with the rows it holds.
    """
    counts = []
    for name, schema in DIMENSION_SCHEMAS.items():
        path = f"{target_root.rstrip('/')}/{name}"
        create_if_absent(sources[name], path, schema)
        counts.append(
            spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.col("rows").cast("long")
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_carrier_traffic(spark: SparkSession, traffic: DataFrame, target_root: str) -> DataFrame:
    """Write segment traffic into its typed table (created only when missing) and read it back."""
    path = f"{target_root.rstrip('/')}/t_100_carrier"
    create_if_absent(conform(traffic, T100_CARRIER_SCHEMA), path)
    return spark.read.schema(T100_CARRIER_SCHEMA).parquet(path)
