"""Cleaning raw flight lines into typed fact rows.

The chain is: trim header names, keep the 25 fact columns, remove lines
repeated within one file, convert text to typed values, blank the actual
times and delays of cancelled flights. Each step is a DataFrame-to-DataFrame
function, so callers can run the steps alone or compose them with
``DataFrame.transform``.

Per-file deduplication is the one shuffle of the chain. Lines move before they
are compared: few of them repeat, so comparing them where they are read first
would hold nearly every line of a split in memory and save no traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.convert import (
    cancelled_flag,
    parse_flight_date,
    to_int,
)
from aerolith.schemas import (
    EXPLORATION_COLUMNS,
    FACT_COLUMNS,
    INT_COLUMNS,
    MASKED_COLUMNS,
    SOURCE_COLUMN,
)


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing white space from every column name.

    ``toDF`` renames by position, so names holding dots or spaces need no
    escaping.
    """
    return df.toDF(*[c.strip() for c in df.columns])


def project_flights(df: DataFrame, columns: list[str] = FACT_COLUMNS, keep_source: bool = True) -> DataFrame:
    """Keep the fact columns in table order (and the source file when present)."""
    lead = [SOURCE_COLUMN] if keep_source and SOURCE_COLUMN in df.columns else []
    return df.select(*lead, *columns)


def project_exploration(df: DataFrame, columns: list[str] = EXPLORATION_COLUMNS) -> DataFrame:
    """Keep the exploration columns, raw and uncleaned."""
    return df.select(*columns)


def dedup_full_row(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column; NULLs compare equal, text exactly.

    Equal rows first meet in one shuffle partition, so a task holds the distinct rows of a partition
    and never those of the whole split that it reads.
    """
    return df.repartition(*df.columns).distinct()


def dedup_projected(df: DataFrame, columns: list[str] = FACT_COLUMNS) -> DataFrame:
    """Keep one line per source file and distinct raw text of the fact columns."""
    return dedup_full_row(df.select(SOURCE_COLUMN, *columns))


def converted_columns(
    int_columns: list[str] = INT_COLUMNS,
) -> dict[str, Column]:
    """The typed value of every fact column, keyed by column name."""
    out: dict[str, Column] = {}
    for c in FACT_COLUMNS:
        if c == "FlightDate":
            out[c] = parse_flight_date(c)
        elif c == "Cancelled":
            out[c] = cancelled_flag(c)
        elif c in int_columns:
            out[c] = to_int(c)
        else:
            out[c] = F.col(c)
    return out


def cast_int_columns(df: DataFrame, columns: list[str] = INT_COLUMNS) -> DataFrame:
    """Convert the numeric columns from text to int in one projection."""
    return df.withColumns({c: to_int(c) for c in columns})


def mask_cancelled(df: DataFrame, flag: str = "Cancelled", columns: list[str] = MASKED_COLUMNS) -> DataFrame:
    """Set the actual times and delays to NULL where ``flag`` is true."""
    return df.withColumns({c: F.when(~F.col(flag), F.col(c)) for c in columns})


def convert_and_mask(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Convert every fact column and blank masked columns of cancelled flights.

    One projection: the flag is computed once per row by the code generator's
    common-subexpression elimination, and all conversions fuse into the scan's
    code-generated stage. ``keep`` lists extra columns carried through before
    the fact columns.
    """
    conv = converted_columns()
    flag = conv["Cancelled"]
    cols = []
    for c in FACT_COLUMNS:
        expr = conv[c]
        if c in MASKED_COLUMNS:
            expr = F.when(~flag, expr)
        cols.append(expr.alias(c))
    return df.select(*(keep or []), *cols)


def clean_flights(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Raw flight lines to typed fact rows.

    Lines equal in their source file and the raw text of all 25 fact columns
    collapse to one; deduplication never spans two files. Output columns
    follow the fact table order, with ``src_file`` first when ``keep_source``.
    """
    distinct = dedup_projected(trim_headers(raw))
    return convert_and_mask(distinct, keep=[SOURCE_COLUMN] if keep_source else None)
