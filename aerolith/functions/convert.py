"""Text-to-value conversions for raw flight fields.

All conversions are built-in column expressions, so they stay inside
whole-stage code generation and never raise on bad input: a value that does
not convert becomes NULL (or false for the cancellation flag), whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional surrounding white space: sign, digits, optional fraction.
# Group 1 is the signed whole part, which is the value truncated toward zero.
DECIMAL_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"

# A decimal number equal to one: optional plus sign, leading zeros, a fraction of zeros.
EQUALS_ONE_TEXT = r"^\s*\+?0*1(\.0+)?\s*$"

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
COMPACT_DATE_TEXT = r"^[0-9]{8}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: str | Column) -> Column:
    """True when the text, trimmed of white space, is a decimal number; NULL for NULL."""
    return _col(c).rlike(DECIMAL_TEXT)


def to_int(c: str | Column) -> Column:
    """Text to int, truncating any fraction toward zero.

    ``0005`` gives 5, ``922.47`` gives 922, ``-3.00`` gives -3. Text that is
    not a decimal number, or whose whole part is outside the int range,
    gives NULL. Truncation drops the fraction textually, so no rounding can
    push a value such as ``2147483647.9999999`` out of range.
    """
    # No match extracts empty text, whose int cast is NULL; one regex pass per value.
    return F.regexp_extract(_col(c), DECIMAL_TEXT, 1).try_cast("int")


def cancelled_flag(c: str | Column) -> Column:
    """True exactly when the trimmed text is a decimal number equal to 1; never NULL."""
    return F.coalesce(_col(c).rlike(EQUALS_ONE_TEXT), F.lit(False))


def parse_flight_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyyMMdd`` text naming a real day to a date, else NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd")).when(
        text.rlike(COMPACT_DATE_TEXT), F.try_to_date(text, "yyyyMMdd")
    )


def departure_hour(dep_time: str | Column) -> Column:
    """Hour of an ``hhmm`` clock time: the value divided by 100, truncated toward zero.

    2400 stays hour 24; NULL stays NULL.
    """
    # Casting the quotient to int truncates toward zero; int / 100 is exact enough
    # in double precision for every int value.
    return (_col(dep_time) / F.lit(100)).cast("int")


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line ends)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def delay_total(delays: list[str]) -> Column:
    """Sum of the non-NULL values among ``delays``; 0 when all are NULL."""
    return sum((F.coalesce(F.col(d), F.lit(0)).cast("long") for d in delays), F.lit(0).cast("long"))


def any_not_null(columns: list[str]) -> Column:
    """True when at least one of ``columns`` holds a value."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return cond
