"""Column expressions over raw CSV header lines and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolith.functions.convert import strip_ws


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header_fields(header: str | Column) -> Column:
    """Split a header line at commas and remove the double quotes around each field.

    The result keeps the white space inside the quotes, so it holds the raw
    names; a trailing comma gives a last, empty field.
    """
    line = F.regexp_replace(_col(header), r"[\r\n]+$", "")
    return F.transform(F.split(line, ",", -1), lambda f: F.regexp_replace(f, r'^"|"$', ""))


def header_names(header: str | Column) -> Column:
    """Header fields with leading and trailing white space removed."""
    return F.transform(header_fields(header), strip_ws)


def base_name(path: str | Column) -> Column:
    """The path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def extension(path: str | Column) -> Column:
    """The text after the last dot of the base name; NULL when the name has no dot."""
    name = base_name(path)
    return F.when(name.contains("."), F.substring_index(name, ".", -1))


def stem(path: str | Column) -> Column:
    """The base name up to its first dot."""
    return F.substring_index(base_name(path), ".", 1)


def parent_dir(path: str | Column) -> Column:
    """The path up to and including its last ``/``."""
    return F.regexp_extract(_col(path), r"^(.*/)", 1)


def holds_all(names: Column, required: list[str]) -> Column:
    """True when the array ``names`` contains every name of ``required``."""
    return F.size(F.array_except(F.array(*[F.lit(r) for r in required]), names)) == 0


def missing_names(names: Column, required: list[str]) -> Column:
    """The names of ``required`` absent from ``names``, sorted."""
    return F.array_sort(F.array_except(F.array(*[F.lit(r) for r in required]), names))
