"""Operators over file listings and CSV header lines.

A listing is a DataFrame with one row per folder entry: ``file_path``,
``file_size``, ``modified_at``, ``is_dir`` and ``header`` (the raw first line
of a CSV file, NULL otherwise). The same shape comes from a real folder
(:func:`aerolith.sources.files.list_folder`) or from a stored listing table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.convert import strip_ws
from aerolith.functions.headers import (
    base_name,
    extension,
    header_fields,
    header_names,
    holds_all,
    missing_names,
    parent_dir,
    stem,
)
from aerolith.schemas import FACT_COLUMNS, RAW_COLUMNS


def glob_to_regex(pattern: str) -> str:
    """A file-name glob (``*``, ``?``, ``[...]``) as an anchored regular expression.

    Neither ``*`` nor ``?`` crosses a ``/``.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def header_columns(listing: DataFrame) -> DataFrame:
    """One row per field of each header: position (from 1), raw name and trimmed name."""
    return listing.where(F.col("header").isNotNull()).select(
        "file_path",
        F.posexplode(header_fields("header")).alias("pos", "raw_name"),
    ).select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        strip_ws("raw_name").alias("name"),
    )


def schema_drift(listing: DataFrame, expected: list[str] = RAW_COLUMNS) -> DataFrame:
    """Compare each header with the expected names.

    ``missing`` and ``extra`` are sorted; ``padded`` flags names with
    surrounding white space; ``reordered`` flags expected names out of their
    expected relative order; ``trailing_comma`` flags an empty last field.
    """
    exp = F.array(*[F.lit(c) for c in expected])
    fields = header_fields("header")
    names = header_names("header")
    present_in_header_order = F.filter(names, lambda n: F.array_contains(exp, n))
    present_in_expected_order = F.filter(exp, lambda n: F.array_contains(names, n))
    return listing.where(F.col("header").isNotNull()).select(
        "file_path",
        missing_names(names, expected).alias("missing"),
        F.array_sort(
            F.array_except(F.filter(names, lambda n: n != F.lit("")), exp)
        ).alias("extra"),
        F.exists(fields, lambda f: f != strip_ws(f)).alias("padded"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
        (strip_ws(F.element_at(fields, -1)) == F.lit("")).alias("trailing_comma"),
    )


def manifest(
    listing: DataFrame,
    folder: str,
    pattern: str = "*",
    extensions: list[str] | tuple[str, ...] = ("csv",),
) -> DataFrame:
    """Files directly in ``folder`` whose base name matches ``pattern`` and whose
    extension (after the last dot) is one of ``extensions``, compared exactly.

    A pattern that matches nothing gives an empty result.
    """
    folder = folder if folder.endswith("/") else folder + "/"
    return listing.where(
        (~F.col("is_dir"))
        & (parent_dir("file_path") == F.lit(folder))
        & base_name("file_path").rlike(glob_to_regex(pattern))
        & extension("file_path").isin(list(extensions))
    ).select(
        F.col("file_path").alias("path"),
        stem("file_path").alias("name"),
        extension("file_path").alias("extension"),
        F.col("file_size").alias("size"),
        F.col("modified_at").alias("modified"),
    )


def with_header_check(listing: DataFrame, required: list[str] = FACT_COLUMNS) -> DataFrame:
    """Add ``has_required`` (the trimmed header names hold every required column)
    and ``missing`` (the required names absent, sorted)."""
    names = header_names("header")
    return listing.withColumns(
        {
            "has_required": F.coalesce(holds_all(names, required), F.lit(False)),
            "missing": F.when(
                F.col("header").isNotNull(), missing_names(names, required)
            ).otherwise(F.array(*[F.lit(r) for r in sorted(required)])),
        }
    )


def eligible_flight_files(
    listing: DataFrame,
    staging_dir: str = "/staging/",
    name_prefix: str = "OnTime_Reporting_",
    ext: str = "csv",
    required: list[str] = FACT_COLUMNS,
) -> DataFrame:
    """Staged flight CSV files the ingest loads.

    Eligible: not a folder, under ``staging_dir``, base name starting with
    ``name_prefix``, extension exactly ``ext`` and a header holding every
    required column once names are trimmed.
    """
    return with_header_check(listing, required).where(
        (~F.col("is_dir"))
        & F.col("file_path").startswith(staging_dir)
        & base_name("file_path").startswith(name_prefix)
        & (extension("file_path") == F.lit(ext))
        & F.col("has_required")
    )
