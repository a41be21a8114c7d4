"""Judging URLs by a list of hosts and path prefixes.

The listed entries fill a blocked Bloom filter: each sets a few bits in one 256-bit block. A URL
fits an entry if one of its own parents (its host or a parent domain, with a leading part of its
path) is listed, so each parent is looked up in its block, and those that may be listed go on to an
exact join. The filter has a fixed number of blocks at most, so it can be broadcast whatever the
length of the list; a full filter passes more parents to the join and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.exact_dedup import UPPER

MAX_BLOCKS = 1 << 16
PROBES = 6


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> Column:
    """The bits of an entry within its block, as four 64-bit words."""
    places = [F.pmod(F.shiftrightunsigned(key, 9 * i), F.lit(256)) for i in range(PROBES)]

    def word(w: int) -> Column:
        out = F.lit(0).cast("long")
        for p in places:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), (p % 64).cast("int"))
            out = out.bitwiseOR(F.when((p / 64).cast("int") == w, bit).otherwise(F.lit(0).cast("long")))
        return out

    return F.array(*[word(w) for w in range(4)])


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). An entry fits its host
    and all subdomains if the URL's path starts with the entry's path; the longest that fits wins,
    the one with the longer host among equally long ones, and ``block`` if one is listed both ways.
    URLs that no entry fits have a null ``rule`` and are allowed; so are null URLs and those without
    ``://``, whose host and path are ''. Columns of these names are replaced, others stay.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))}
    )
    listed = (
        rules.select(
            F.translate(F.coalesce("host", F.lit("")), UPPER, UPPER.lower()).alias("rule_host"),
            F.coalesce("path", F.lit("")).alias("rule_path"),
            "verdict",
        )
        .groupBy("rule_host", "rule_path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", F.xxhash64("rule_host", "rule_path"))
    )
    # Distinct lengths of listed paths: no more than the longest URL has characters.
    lengths = [n for (n,) in listed.select(F.char_length("rule_path")).distinct().collect()]
    block = F.pmod(F.xxhash64("key"), F.lit(MAX_BLOCKS))
    words = [F.bit_or(F.col("bits")[w]).alias(f"w{w}") for w in range(4)]
    blocks = listed.select(block.alias("block"), _bits(F.col("key")).alias("bits")).groupBy("block").agg(*words)

    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    starts = F.array_distinct(
        F.transform(
            F.filter(F.lit(sorted(lengths)).cast("array<int>"), lambda n: n <= F.char_length("path")),
            lambda n: F.substring(F.col("path"), F.lit(1), n),
        )
    )
    parent = (
        pages.select("host", "path")
        .distinct()
        .withColumn("rule_host", F.explode(parents))
        .withColumn("rule_path", F.explode(starts))
        .withColumn("key", F.xxhash64("rule_host", "rule_path"))
        .withColumns({"block": block, "bits": _bits(F.col("key"))})
    )
    in_block = F.lit(True)
    for w in range(4):
        in_block &= F.col("bits")[w].bitwiseAND(F.col(f"w{w}")) == F.col("bits")[w]
    possible = parent.join(F.broadcast(blocks), "block").where(in_block)
    length = F.char_length("rule_host") + F.char_length("rule_path")
    fits = (
        possible.select("host", "path", "rule_host", "rule_path")
        .join(listed.drop("key"), ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(
            F.max_by(
                F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"),
                F.struct(length, F.char_length("rule_host")),
            ).alias("best")
        )
        .select("host", "path", "best.rule", "best.verdict")
    )
    return pages.join(fits, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit("allow"))
    )
