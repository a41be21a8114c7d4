"""Selecting rows by a set of keys without shuffling the rows that have none of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 16


def _word_and_bit(column: str) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_WORDS * 64))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    return F.shiftright(place, 6).alias("word"), bit.alias("bit")


def may_have(rows: DataFrame, keys: DataFrame, column: str, absent: bool = False) -> DataFrame:
    """Rows whose ``column`` may be among ``keys``, or with ``absent`` all the others.

    Tests a bit table of fixed size, so that it can be broadcast whatever the number of keys. It
    keeps most rows that a join would drop from its shuffle.
    """
    word, bit = _word_and_bit(column)
    table = keys.select(word, bit).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    tested = rows.withColumns({"word": word, "bit": bit}).join(F.broadcast(table), "word", "left")
    hit = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))
    return tested.where(~hit if absent else hit).select(rows.columns)


def without(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` but for those whose ``column`` is in ``keys``; null keys match nothing."""
    keys = keys.select(column)
    tested = may_have(rows, keys, column).join(keys, column, "left_anti").select(rows.columns)
    return tested.unionByName(may_have(rows, keys, column, absent=True))
