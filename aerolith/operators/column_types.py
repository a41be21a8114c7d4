"""Which type each column of a folder's flight CSV files has, in all files together and in each alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.convert import ISO_DATE_TEXT, is_decimal_text, parse_flight_date, strip_ws
from aerolith.functions.headers import header_fields, header_names
from aerolith.schemas import SOURCE_COLUMN
from aerolith.sources.flight_csv import file_headers, lines_by_position
from aerolith.sources.folders import folder_files

WHOLE_TEXT = r"^\s*[+-]?[0-9]+\s*$"
#: From the narrowest; a column has the first that fits all its values, or else is text.
TYPES = {
    "int": lambda c: F.col(c).rlike(WHOLE_TEXT) & F.trim(c).try_cast("int").isNotNull(),
    "double": is_decimal_text,
    "date": lambda c: strip_ws(c).rlike(ISO_DATE_TEXT) & parse_flight_date(strip_ws(c)).isNotNull(),
}


def first_fitting() -> Column:
    """The first type whose flag is true; without any value the flags are NULL, and the type is text."""
    return F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in TYPES], F.lit("string"))


def column_types(fields: DataFrame) -> DataFrame:
    """A row per ``column_name``: its ``type`` over all files, and in how many files it has which.

    ``fields`` holds ``src_file``, ``column_name`` and ``value``, where a column without any value still has a
    row. Values are tested where they are read; only a row per task, file and column is shuffled.
    """
    fits = {name: F.when(F.col("value").isNotNull(), F.coalesce(test("value"), F.lit(False))) for name, test in TYPES.items()}
    by_file = fields.groupBy("column_name", SOURCE_COLUMN).agg(*[F.bool_and(fit).alias(name) for name, fit in fits.items()])
    counts = [F.count_if(F.col("own") == name).alias(f"{name}_files") for name in (*TYPES, "string")]
    together = [F.bool_and(name).alias(name) for name in TYPES]
    return (
        by_file.withColumn("own", first_fitting())
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("files"), *counts, *together)
        .select("column_name", first_fitting().alias("type"), "files", *[f"{name}_files" for name in (*TYPES, "string")])
    )


def waiting_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The data lines of CSV files with any header: ``src_file`` and ``columns``, an array of names and values.

    A later line that repeats the header is no data.
    """
    headers = file_headers(spark, paths).checkpoint()
    heads = headers.select(F.col("file_path").alias(SOURCE_COLUMN), header_names("header").alias("names"), header_fields("header").alias("head"))
    lines = lines_by_position(spark, headers).join(heads, SOURCE_COLUMN)
    own = F.slice("fields", F.lit(1), F.size("names"))
    repeated = F.transform(own, lambda v: F.coalesce(v, F.lit(""))) == F.col("head")
    column = F.transform("names", lambda name, i: F.struct(name.alias("column_name"), F.nullif(F.get("fields", i), F.lit("")).alias("value")))
    return lines.where(~repeated).select(SOURCE_COLUMN, column.alias("columns"))


def report_column_types(spark: SparkSession, folder: str, is_wanted: Callable[[str], bool] = lambda path: True) -> DataFrame:
    """The column types of the CSV files in ``folder`` that ``is_wanted`` (path to bool) accepts.

    Prints the combined schema and any five lines.
    """
    lines = waiting_lines(spark, [f.path for f in folder_files(spark, folder) if is_wanted(f.path)])
    fields = lines.select(SOURCE_COLUMN, F.inline("columns")).where("column_name <> ''")
    report = column_types(fields).checkpoint()
    report.select("column_name", "type").orderBy("column_name").show(report.count(), truncate=False)
    lines.show(5)
    return report
