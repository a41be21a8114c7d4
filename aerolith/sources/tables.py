"""Reading the stored tables of the on-time data model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; later projections and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flight lines: the source file and 32 raw text columns bound by header name."""
    return read_table(spark, tables_dir, "ontime_raw")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the staging and input folders, with each CSV file's raw header line."""
    return read_table(spark, tables_dir, "landing_files")


def archive_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP deliveries as a binary-file listing: path, time, length and content."""
    return read_table(spark, tables_dir, "archive_blobs")
