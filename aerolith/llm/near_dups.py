"""Near duplicates: a similarity join on sets of word shingles, found by MinHash banding.

1. Every text gives a set of shingles. Texts with the same set form a class, and only one text of
   each class goes on, so copies cost nothing further.
2. Each class has a MinHash signature, cut into bands. Band and row counts follow from the recall
   that is asked for at the least similarity that counts.
3. Classes that share a band are linked with the smallest one there. This takes a row per class and
   band, not a row per pair, and puts any two candidates into one connected cluster.
4. Clusters are compared on the full shingle sets. A cluster with many shingles is cut into blocks,
   and each pair of blocks is a group of its own, so no task holds more than two blocks. A group
   returns a row per class: how many texts are similar to it, and one link that keeps similar
   classes connected.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.components import connected_groups
from aerolith.llm.keys import without
from aerolith.llm.storage import stored
from aerolith.llm.workers import bytes_array
from aerolith.llm.words import MIX, mixed, shingles, word_hashes

SIMILARITY = 0.8
RECALL = 0.999
HASHES = 128
BLOCK_SHINGLES = 1 << 19
PART = 1 << 14


def bands_for(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """The most selective (bands, rows) of at most ``hashes`` hashes with that recall.

    Two sets of similarity s share a band of r rows with probability ``s ** r``, hence one of b
    bands with ``1 - (1 - s ** r) ** b``.
    """
    for rows in range(hashes, 1, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def signature(found: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash values of a set of shingles."""
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * MIX) | np.uint64(1)
    lows = np.full(len(seeds), np.iinfo(np.uint64).max)
    for at in range(0, len(found), PART):
        part = found[at : at + PART]
        for i, seed in enumerate(seeds):
            lows[i] = min(lows[i], ((part ^ (part >> np.uint64(31))) * seed).min())
    out = np.arange(bands, dtype=np.uint64)
    for values in lows.reshape(bands, rows).T:
        out = mixed(out * MIX + values)
    return out


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingles(word_hashes(text)))


def set_key(found: np.ndarray) -> bytes:
    """128 bits that stand for a set of shingles."""
    return np.array([mixed(found * MIX).sum(), mixed(found + MIX).sum()], np.uint64).tobytes()


def similar_within(
    ids: np.ndarray, weights: np.ndarray, sets: list[np.ndarray], first: np.ndarray, crossing: bool, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the weight of those similar to it, and the smallest id it is connected with.

    ``first`` marks the sets of the first block; with ``crossing``, only pairs of sets from
    different blocks count. Sets are taken by size, since the smaller of two similar sets has at
    least ``similarity`` times the size of the larger.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, weights, first = ids[order], weights[order], first[order]
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    links, group = np.zeros(len(sets), np.int64), np.arange(len(sets))
    marks = np.zeros(len(values), np.int64)
    for i in range(len(sets) - 1):
        end = np.searchsorted(sizes, sizes[i] / similarity + 1e-9, "right")
        if end <= i + 1:
            continue
        own = places[starts[i] : starts[i + 1]]
        marks[own] = 1
        common = np.add.reduceat(marks[places[starts[i + 1] : starts[end]]], starts[i + 1 : end] - starts[i + 1])
        marks[own] = 0
        near = common >= similarity * (sizes[i] + sizes[i + 1 : end] - common) - 1e-9
        if crossing:
            near &= first[i + 1 : end] != first[i]
        near = i + 1 + np.flatnonzero(near)
        if len(near):
            links[i] += weights[near].sum()
            links[near] += weights[i]
            joined = np.unique(group[np.append(near, i)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    lowest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, ids)
    back = np.argsort(order)
    return links[back], lowest[group][back]


def near_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` and ``n_links``.

    Two texts are linked if the Jaccard similarity of their sets of five-word shingles is at least
    ``similarity``; a text of fewer words is one shingle. ``n_links`` counts the other rows a text is
    linked with, copies included. ``class_id`` is the smallest id among all rows connected by links.
    A text without words has no links and is its own class, and so has a null id, which takes no
    part. Rows that share an id are one document to the classes. An empty table gives an empty one.
    """
    bands, rows = bands_for(similarity, recall)

    @F.arrow_udf("key binary, size long, bands array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for found in (shingle_set(text.as_py()) for text in texts):
            known = {"key": set_key(found), "bands": signature(found, bands, rows).view(np.int64)} if len(found) else {}
            out.append({"size": len(found)} | known)
        return pa.array(out, pa.struct({"key": pa.binary(), "size": pa.int64(), "bands": pa.list_(pa.int64())}))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.select("id", sign("text").alias("s")).select("id", "s.*"), "signatures")
    classes = stored(
        signed.where("key IS NOT NULL AND id IS NOT NULL")
        .groupBy("key")
        .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.max("size").alias("size")),
        "classes",
    )

    # The bands of one text of each class; classes that share a band meet at the smallest one.
    banded = (
        signed.where("key IS NOT NULL AND id IS NOT NULL")
        .join(classes.select(F.col("rep").alias("id"), "key"), ["id", "key"], "left_semi")
        .select("id", F.posexplode("bands").alias("band", "value"))
    )
    centres = (
        banded.groupBy("band", "value")
        .agg(F.min("id").alias("centre"), F.max("id").alias("other"))
        .where("centre <> other")
        .select("band", "value", "centre")
    )
    met = banded.join(centres, ["band", "value"]).select(F.col("id").alias("a"), F.col("centre").alias("b"))
    clusters = connected_groups(met.where("a <> b").distinct())

    members = stored(clusters.join(classes, clusters["node"] == classes["rep"]).drop("node"), "clusters")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, "block").alias("low"), F.greatest(other, "block").alias("high")),
    )
    dealt = (
        members.join(blocks, "group")
        .withColumn("block", block)
        .withColumn("pair", F.explode(others))
        .select("rep", "copies", "group", "block", "pair.low", "pair.high")
    )

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        low, high = int(batch["low"].iloc[0]), int(batch["high"].iloc[0])
        links, near = similar_within(
            batch["rep"].to_numpy(),
            batch["copies"].to_numpy(),
            [np.frombuffer(s, np.uint64) for s in batch["shingles"]],
            batch["block"].to_numpy() == low,
            low != high,
            similarity,
        )
        return pd.DataFrame({"rep": batch["rep"], "links": links, "near": near})

    @F.arrow_udf("binary")
    def packed_shingles(texts: pa.Array) -> pa.Array:
        return bytes_array(shingle_set(text.as_py()).tobytes() for text in texts)

    sets = (
        texts.join(members.select(F.col("rep").alias("id")), "id", "left_semi")
        .groupBy("id")
        .agg(F.min("text").alias("text"))
        .select(F.col("id").alias("rep"), packed_shingles("text").alias("shingles"))
    )
    compared = stored(
        dealt.join(sets, "rep").groupBy("group", "low", "high").applyInPandas(compare, "rep long, links long, near long"),
        "compared",
    )
    linked = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_groups(compared.where("rep <> near").select(F.col("rep").alias("a"), F.col("near").alias("b")))
    found = (
        classes.join(linked, "rep", "left")
        .join(groups.select(F.col("node").alias("rep"), "group"), "rep", "left")
        .select("key", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("group", "rep").alias("group"))
    )
    return signed.join(found, "key", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("group", "id")).alias("class_id"),
        F.when(F.col("id").isNotNull(), F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)))
        .otherwise(0)
        .alias("n_links"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id."""
    groups = near_groups(docs, id_col, text_col)
    return without(docs, stored(groups.where(F.col(id_col) != F.col("class_id")).select(id_col), "near-copies"), id_col)
