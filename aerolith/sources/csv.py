"""Reading staged flight CSV files, binding values by header name.

Spark's CSV reader binds fields by position, so files whose headers list
columns in different orders would silently swap values if read together.
The reader here groups files by their header line, scans each group once
with an all-text schema in that header's order, renames the columns to
their trimmed names and unions the groups by name. The number of scans is
the number of distinct headers, not the number of files.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.schemas import RAW_COLUMNS, SOURCE_COLUMN


# Marks a quoted empty field while reading, so it becomes empty text instead of NULL.
_EMPTY_MARK = "\u0001"


def _normalized(path: F.Column) -> F.Column:
    """A path without its ``file:`` scheme, so given and scanned paths compare equal."""
    return F.regexp_replace(path, "^file:/*", "/")


def parse_header(line: str) -> list[str]:
    """Header names of one CSV header line: quotes removed, white space trimmed."""
    row = next(csv.reader(io.StringIO(line.rstrip("\r\n"))), [])
    return [name.strip() for name in row]


def first_lines(spark: SparkSession, paths: list[str]) -> dict[str, str | None]:
    """The first line of each file, read through the cluster's file system; None for empty files."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out: dict[str, str | None] = {}
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        stream = fs.open(hpath)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            out[p] = reader.readLine()
        finally:
            stream.close()
    return out


def read_staged_csv(
    spark: SparkSession,
    headers: dict[str, str | None],
    columns: list[str] = RAW_COLUMNS,
) -> DataFrame:
    """All data lines of the given files as raw text, bound by header name.

    ``headers`` maps each file path to its header line (None for an empty
    file, which contributes nothing). Columns a header lacks are NULL; names
    not in ``columns`` are dropped; an empty field is NULL and a quoted empty
    field is empty text. ``src_file`` holds the path as given.
    """
    groups: dict[str, list[str]] = defaultdict(list)
    for path, header in headers.items():
        if header is not None:
            groups[header].append(path)
    parts = []
    for header, paths in sorted(groups.items()):
        names = parse_header(header)
        positional = [f"_c{i}" for i in range(len(names))]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in positional])
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", True)
            .option("mode", "PERMISSIVE")
            .option("emptyValue", _EMPTY_MARK)
            .csv(paths)
        )
        by_name = {}
        for pos, name in zip(positional, names):
            if name in columns and name not in by_name:
                by_name[name] = pos
        selected = [
            (
                F.when(F.col(by_name[c]) == _EMPTY_MARK, F.lit("")).otherwise(F.col(by_name[c]))
                if c in by_name
                else F.lit(None).cast("string")
            ).alias(c)
            for c in columns
        ]
        path_map = spark.createDataFrame([(p,) for p in paths], "given string").withColumn(
            "__key", _normalized(F.col("given"))
        )
        read_path = _normalized(
            F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
        )
        part = df.select(read_path.alias("__key"), *selected).join(
            F.broadcast(path_map), "__key", "left"
        )
        parts.append(part.select(F.coalesce("given", "__key").alias(SOURCE_COLUMN), *columns))
    if not parts:
        schema = T.StructType([T.StructField(SOURCE_COLUMN, T.StringType())] + [T.StructField(c, T.StringType()) for c in columns])
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_csv_files(spark: SparkSession, paths: list[str], columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Read staged CSV files, discovering each file's header first."""
    return read_staged_csv(spark, first_lines(spark, paths), columns)
